"""CLI entry point for `python -m playstats` and `spark-submit`."""

from playstats.cli import main

if __name__ == "__main__":
    main()
