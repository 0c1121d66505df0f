"""Independently written DuckDB reference queries that tests compare with plan results.

`<plan>.sql` reads the input tables as views of the same names. A `${name}` placeholder expands to the
contents of `shared/<name>.sql`. Plans with approximate results or multiple valid results have no reference query.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_plans() -> list[str]:
    """Return the sorted names of plans that have a reference query."""
    return sorted(
        item.name.removesuffix(".sql")
        for item in _SQL_DIR.iterdir()
        if item.name.endswith(".sql")
    )


def load_statement(plan_name: str) -> str:
    """Load a plan's reference query with its shared fragments expanded."""
    return expand_fragments((_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8"))


def expand_fragments(sql: str) -> str:
    """Replace each `${name}` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(f"shared/{match[1]}").strip(), sql
    )
