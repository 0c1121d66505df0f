"""Catalog snapshots stored as directories of JSON array files: `<root>/<snapshot>/*.json`."""

from collections.abc import Mapping
from fnmatch import fnmatch
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from playstats.locations import Location
from playstats.schemas import CATALOG_ENTRY, SNAPSHOT_ENTRY, to_ddl
from playstats.scratch import materialized

_SNAPSHOT_KEYS = ["root_rank", "snapshot_name"]
# Matches files written by an exporter and by `write_snapshots`.
_FILE_PATTERNS = ("*.json", "part-*.txt")
# Spark's directory name for an empty partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_snapshots(
    entries_df: DataFrame, path: str, entries_per_file: int = 20_000
) -> dict[int, str]:
    """Write catalog entries to a new directory and return the root paths keyed by rank.

    A JSON array cannot be split across tasks, so each snapshot is bucketed into files of
    roughly `entries_per_file` entries.
    """
    file_counts_df = entries_df.groupBy(*_SNAPSHOT_KEYS).agg(
        ceil(count("*") / entries_per_file).alias("files")
    )
    with materialized(file_counts_df) as file_counts_df:
        json_df = (
            entries_df.join(file_counts_df, _SNAPSHOT_KEYS)
            .withColumn("file", pmod(xxhash64("entry_id"), col("files")))
            .groupBy(*_SNAPSHOT_KEYS, "file")
            .agg(
                to_json(sort_array(collect_list(struct(*SNAPSHOT_ENTRY)))).alias(
                    "value"
                )
            )
        )
        json_df.drop("file").write.option("maxRecordsPerFile", 1).partitionBy(
            *_SNAPSHOT_KEYS
        ).text(path)
    output_dir = Location(entries_df.sparkSession, path)
    root_names = [name for name in output_dir.names() if name.startswith("root_rank=")]
    return {
        int(name.removeprefix("root_rank=")): (output_dir / name).path
        for name in root_names
    }


def read_newest_snapshots(spark: SparkSession, roots: Mapping[int, str]) -> DataFrame:
    """Read the entries of the latest snapshot under each root.

    Snapshots are ordered lexicographically by name, not by modification time. Older snapshots are never
    opened, and a root that is missing or has no snapshot contributes no rows.
    """
    dfs = [
        spark.range(0).select(
            *(
                lit(None).cast(dtype).alias(name)
                for name, dtype in CATALOG_ENTRY.items()
            )
        )
    ]
    for rank, path in roots.items():
        root = Location(spark, path)
        newest_first = sorted(root.names(), key=_snapshot_name, reverse=True)
        latest_name = next(
            (name for name in newest_first if _is_snapshot(root / name)), None
        )
        if latest_name is not None:
            lineage_columns = {
                "root_rank": lit(rank),
                "snapshot_name": lit(_snapshot_name(latest_name)),
            }
            dfs.append(_read_snapshot(root / latest_name).withColumns(lineage_columns))
    return reduce(DataFrame.unionByName, dfs)


def _snapshot_name(folder_name: str) -> str:
    """Parse the snapshot name from a plain directory name or a partition written by `write_snapshots`."""
    if not folder_name.startswith("snapshot_name="):
        return folder_name
    name = unquote(folder_name.removeprefix("snapshot_name="))
    return "" if name == _DEFAULT_PARTITION else name


def _is_snapshot(location: Location) -> bool:
    names = [] if location.is_file() else location.names()
    return any(fnmatch(name, pattern) for name in names for pattern in _FILE_PATTERNS)


def _read_snapshot(snapshot_dir: Location) -> DataFrame:
    """Read a snapshot, generating IDs in file order for entries that have no `entry_id`."""
    reader = snapshot_dir.spark.read.schema(to_ddl(SNAPSHOT_ENTRY))
    file_glob = "{" + ",".join(_FILE_PATTERNS) + "}"
    entries_df = reader.json(
        snapshot_dir.path, multiLine=True, mode="FAILFAST", pathGlobFilter=file_glob
    )
    return entries_df.withColumn(
        "entry_id", coalesce("entry_id", monotonically_increasing_id())
    )
