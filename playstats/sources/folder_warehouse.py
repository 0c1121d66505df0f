"""File-based warehouse, laid out as `<root>/<layer>/<table>/version=<number>/[<partition>=../][load_id=../]`.

An append adds partitions to the table's latest version. Any other change is written alongside the old files
as a new version, and is committed atomically by that version's marker file. The marker lists the partitions
of earlier versions that are still active, so a change rewrites only the partitions it affects.
"""

import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    nullif,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playstats.functions.times import timestamp_literal, in_time_range
from playstats.locations import Location
from playstats.operators.relational import first_per_group, join_null_safe
from playstats.schemas import to_ddl
from playstats.scratch import materialized
from playstats.sources.base_warehouse import TableData, Warehouse
from playstats.sources.tables import Table

_FIRST_VERSION = "version=000000"
_SCHEMA_FILE = "_SCHEMA"
_READY_MARKER = "_READY"
_COMPACTED_PREFIX = "compacted-"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderWarehouse(Warehouse):
    """A `Warehouse` on any file system that Spark can write to, in any of its file formats."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self._root = Location(spark, path)
        self._format = file_format
        self._options = options or {}
        self._refillable: set[tuple[Table, str]] = set()

    def create_layer(self, layer: str) -> None:
        (self._root / layer).make_folder()

    def exists(self, table: Table) -> bool:
        return (self._home(table) / _SCHEMA_FILE).exists()

    def create(self, table: Table) -> None:
        if not self.exists(table):
            (self._home(table) / _FIRST_VERSION).make_folder()
            (self._home(table) / _SCHEMA_FILE).write_text(to_ddl(table.columns))
        elif not self._versions(table):
            raise ValueError(
                f"{table} has the layout of an earlier release, whose rows a write would hide"
            )

    def location(self, table: Table) -> Location:
        """Return the directory of the table's latest committed version."""
        table_dir = self._home(table)
        committed = (
            name
            for name in self._versions(table)
            if (table_dir / name / _READY_MARKER).exists()
        )
        return table_dir / next(committed, _FIRST_VERSION)

    def folders(self, table: Table) -> list[str]:
        """List the active leaf directories, relative to the table root. A retention policy may remove all others."""
        table_dir, paths = self._home(table), [self.location(table).name]
        for column in _partition_columns(table):
            children = (
                f"{path}/{name}"
                for path in paths
                for name in (table_dir / path).names()
            )
            paths = [child for child in children if f"/{column}=" in child]
        return self._inherited(table) + paths

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table. A filter on the partition column enables partition pruning."""
        df = self._scan(table)
        if _keeps_revisions(table):
            df = first_per_group(df, table.key, [desc("revision")])
        return (df if where is None else df.filter(where)).select(*table.columns)

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Append a load in its own partitions. A rerun is written alongside them and replaces them atomically.

        If the table has no partition spec, later reruns overwrite the directory this instance created for the first
        rerun, so a load that is rewritten with every batch does not accumulate versions. The rows are not shuffled.
        """
        if not table.appendable:
            raise ValueError(f"{table} is not appendable")
        self.create(table)
        load_df = _with_partition_columns(table, df, load_id or uuid.uuid4().hex)
        existing_paths = self._folders_of_load(table, load_id) if load_id else []
        if not existing_paths:
            self._put_folders(table, load_df, self.location(table))
        elif (table, existing_paths[0]) in self._refillable:
            self._put_folders(
                table, load_df, self._home(table) / existing_paths[0].partition("/")[0]
            )
        else:
            self._swap(table, load_df, existing_paths)
            if not table.split:
                self._refillable.update(
                    (table, path) for path in self._folders_of_load(table, load_id)
                )

    def replace(self, table: Table, df: DataFrame) -> None:
        _mark_ready(self._stage_whole(table, df))

    def replace_splits(self, table: Table, df: DataFrame) -> None:
        if table.appendable or not table.split:
            raise ValueError(f"{table} must be split and not appendable")
        version = self._stage(
            table, table.clustered(_with_partition_columns(table, df))
        )
        written_partitions = set(version.names())
        _mark_ready(
            version,
            [
                path
                for path in self.folders(table)
                if path.split("/")[1] not in written_partitions
            ],
        )

    def replace_windows(
        self, table: Table, df: DataFrame, start: datetime, end: datetime
    ) -> None:
        """Replace the windows that start in the time range, rewriting only the partitions that contain them."""
        self.create(table)
        in_period = in_time_range(col("window_start"), start, end)
        date_filter = col(table.split.name).between(
            *(to_date(timestamp_literal(bound)) for bound in (start, end))
        )
        affected_paths = self._holding(
            table, self._scan(table).filter(date_filter & in_period)
        )
        retained_df = (
            self._scan(table, affected_paths).filter(~in_period).drop("version")
        )
        backfill_df = _with_partition_columns(table, df, f"backfill-{uuid.uuid4().hex}")
        self._swap(
            table, table.clustered(retained_df.unionByName(backfill_df)), affected_paths
        )

    def upsert(self, table: Table, df: DataFrame, where: Column | None = None) -> None:
        """Upsert by key. With a partition spec, affected partitions are rewritten and updated rows keep their load ID.

        Otherwise the rows are added as a revision, and readers take the latest per key until `compact` merges them.
        """
        if not table.key:
            raise ValueError(f"{table} needs a key")
        self.create(table)
        source_df = _with_partition_columns(table, df, f"upsert-{uuid.uuid4().hex}")
        if _keeps_revisions(table):
            revision_df = source_df.withColumn(
                "revision", lit(len(self.folders(table)))
            )
            self._put_folders(table, revision_df, self.location(table))
            return
        if not self.folders(table):
            self._swap(table, table.clustered(source_df), [])
            return

        target_df = self._scan(table).filter(lit(True) if where is None else where)
        locations_df = target_df.select(
            *table.key, struct("version", *_partition_columns(table)).alias("home")
        )
        with materialized(
            join_null_safe(source_df, locations_df, table.key, "left")
        ) as updates_df:
            paths = self._holding(table, updates_df.select("home.*"))
            retained_df = join_null_safe(
                self._scan(table, paths),
                updates_df.select(*table.key),
                table.key,
                "left_anti",
            )
            if table.appendable:
                updates_df = updates_df.withColumn(
                    "load_id", coalesce("home.load_id", "load_id")
                )
            self._swap(
                table,
                table.clustered(
                    retained_df.drop("version").unionByName(updates_df.drop("home"))
                ),
                paths,
            )

    def upsert_splits(self, table: Table, df: DataFrame, where: Column) -> None:
        """Replace whole partitions without a join or shuffle, unless each row must keep its load ID."""
        if table.appendable or not table.split:
            super().upsert_splits(table, df, where)
            return
        self.create(table)
        self._swap(
            table,
            _with_partition_columns(table, df),
            self._holding(table, self._listing(table).filter(where)),
        )

    def distribute(self, df: DataFrame, conditions: Mapping[Table, Column]) -> None:
        """Route rows to tables by condition.

        Appendable tables without a partition spec are written in one pass, then moved into place.
        """
        if not all(table.appendable and not table.split for table in conditions):
            super().distribute(df, conditions)
            return
        target = coalesce(
            *(when(condition, str(table)) for table, condition in conditions.items())
        )
        owners = defaultdict(list)
        for table in conditions:
            for column in table.columns.items():
                owners[column].append(str(table))
        cols = (
            when(target.isin(tables), df[name]).cast(dtype).alias(name)
            for (name, dtype), tables in owners.items()
        )
        routed_df = df.select(
            *cols, target.alias("target"), lit("rebuild").alias("load_id")
        )
        temp_dir = (self._root / "_distributed").draft()
        self._writer(routed_df, ["target", "load_id"]).save(temp_dir.path)
        for table in conditions:
            version = self._next_version(table)
            partition_dir = temp_dir / f"target={table}"
            partition_dir.make_folder()
            partition_dir.move_to(version)
            _mark_ready(version)

    def replace_if_sound(
        self, table_data: TableData, validate: Callable[[TableData], None]
    ) -> None:
        """Stage new table versions, validate them in place, and commit them only if validation passes."""
        staged = {
            table: self._stage_whole(table, df) for table, df in table_data.items()
        }
        validate(
            {
                table: self._scan(table, [version.name]).select(*table.columns)
                for table, version in staged.items()
            }
        )
        for version in staged.values():
            _mark_ready(version)

    def compact(self, table: Table, quiet: timedelta) -> None:
        """Compact the table. Merged loads lose their IDs, so they must not be rerun afterwards."""
        if _keeps_revisions(table):
            if len(self.folders(table)) > 1:
                self.replace(table, self.read(table))
            return
        by_partition = defaultdict(list)
        table_dir = self._home(table)
        cutoff = time.time() - quiet.total_seconds()
        for path in self.folders(table):
            by_partition[path.split("/")[1] if table.split else None].append(path)
        to_compact = []
        for paths in by_partition.values():
            is_fragmented = (
                len(paths) > 1
                or table.appendable
                and f"/load_id={_COMPACTED_PREFIX}" not in paths[0]
            )
            if is_fragmented and not any(
                (table_dir / path).changed_since(cutoff) for path in paths
            ):
                to_compact += paths
        if to_compact:
            df = _with_partition_columns(
                table,
                self._scan(table, to_compact),
                f"{_COMPACTED_PREFIX}{uuid.uuid4().hex}",
            )
            self._swap(table, table.clustered(df), to_compact)

    def stream_into(self, table: Table, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for a table with no other writers. Spark's file sink log makes it exactly-once."""
        self.create(table)
        writer = (
            _with_partition_columns(table, stream_df)
            .writeStream.format(self._format)
            .options(**self._options)
        )
        return writer.partitionBy(*_partition_columns(table)).option(
            "path", self.location(table).path
        )

    def stream_from(self, table: Table) -> DataFrame:
        """Read the output of `stream_into` as a stream that consumes that writer's micro-batches whole."""
        self.create(table)
        reader = self._root.spark.readStream.format(self._format).options(
            **self._options
        )
        stream_df = reader.schema(
            to_ddl(table.columns | _partition_columns(table))
        ).load(self.location(table).path)
        return stream_df.select(*table.columns)

    def _home(self, table: Table) -> Location:
        return self._root / table.layer / table.name

    def _versions(self, table: Table) -> list[str]:
        """List the table's version directories, latest first, including uncommitted ones."""
        return [
            name
            for name in reversed(self._home(table).names())
            if re.fullmatch(r"version=\d{6}", name)
        ]

    def _next_version(self, table: Table) -> Location:
        self.create(table)
        return (
            self._home(table) / f"version={int(self._versions(table)[0][-6:]) + 1:06d}"
        )

    def _inherited(self, table: Table) -> list[str]:
        marker = self.location(table) / _READY_MARKER
        return marker.read_text().splitlines() if marker.exists() else []

    def _folders_of_load(self, table: Table, load_id: str) -> list[str]:
        """Return a load's partition paths. Nearly every load is new, which a glob detects without a full listing."""
        pattern = re.sub(r"[^A-Za-z0-9_-]+", "*", load_id)
        in_latest = self.location(table).holds(
            f"*/load_id={pattern}" if table.split else f"load_id={pattern}"
        )
        return _matching_partitions(
            self.folders(table) if in_latest else self._inherited(table),
            ["load_id"],
            [[load_id]],
        )

    def _scan(self, table: Table, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given paths, or the whole table by default, including the version and partition columns."""
        table_dir = self._home(table)
        columns = table.columns | {"version": "string"} | _partition_columns(table)
        if paths is None:
            paths = [self.location(table).name, *self._inherited(table)]
        reader = table_dir.spark.read.format(self._format).options(
            **self._options, basePath=table_dir.path
        )
        return reader.schema(to_ddl(columns)).load(
            [(table_dir / path).path for path in paths]
        )

    def _listing(self, table: Table) -> DataFrame:
        """Return one row of version and partition values per leaf directory, without opening any data files."""
        columns = {"version": "string"} | _partition_columns(table)
        partitions = [
            dict(unquote(part).split("=", 1) for part in path.split("/"))
            for path in self.folders(table)
        ]
        arrow_table = pa.Table.from_pylist(
            partitions, pa.schema(dict.fromkeys(columns, pa.string()))
        )
        cols = (
            nullif(name, lit(_NULL_PARTITION)).cast(dtype).alias(name)
            for name, dtype in columns.items()
        )
        return self._root.spark.createDataFrame(arrow_table).select(*cols)

    def _holding(self, table: Table, df: DataFrame) -> list[str]:
        """Return the partition paths of the rows in `df`, which must come from `_scan` or `_listing`."""
        columns = ["version", *_partition_columns(table)]
        return _matching_partitions(
            self.folders(table), columns, df.select(*columns).distinct().collect()
        )

    def _writer(
        self, df: DataFrame, partition_columns: Iterable[str]
    ) -> DataFrameWriter:
        return (
            df.write.format(self._format)
            .options(**self._options)
            .partitionBy(*partition_columns)
        )

    def _put_folders(self, table: Table, df: DataFrame, version: Location) -> None:
        """Write partitions that are new or safe to overwrite. Spark commits them once every task has succeeded."""
        writer = self._writer(df, _partition_columns(table)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(version.path)

    def _stage(self, table: Table, df: DataFrame) -> Location:
        """Write an uncommitted version that is not yet visible to readers."""
        version = self._next_version(table)
        self._writer(df, _partition_columns(table)).save(version.path)
        return version

    def _stage_whole(self, table: Table, df: DataFrame) -> Location:
        return self._stage(
            table, table.clustered(_with_partition_columns(table, df, "rebuild"))
        )

    def _swap(self, table: Table, df: DataFrame, replaced_paths: Sequence[str]) -> None:
        _mark_ready(
            self._stage(table, df),
            sorted(set(self.folders(table)).difference(replaced_paths)),
        )


def _mark_ready(version: Location, inherited_paths: Sequence[str] = ()) -> None:
    temp_marker = (version / _READY_MARKER).draft()
    temp_marker.write_text("\n".join(inherited_paths))
    temp_marker.move_to(version / _READY_MARKER)


def _matching_partitions(
    paths: Sequence[str], columns: Sequence[str], rows: Iterable[Sequence]
) -> list[str]:
    """Return the paths whose partition values for `columns` match one of `rows`."""
    targets = {
        tuple(_NULL_PARTITION if value is None else str(value) for value in row)
        for row in rows
    }
    partitions = (
        (path, dict(part.split("=", 1) for part in path.split("/"))) for path in paths
    )
    return [
        path
        for path, values in partitions
        if tuple(unquote(values[column]) for column in columns) in targets
    ]


def _keeps_revisions(table: Table) -> bool:
    return bool(table.key) and not table.split


def _partition_columns(table: Table) -> dict[str, str]:
    if _keeps_revisions(table):
        return {"revision": "int"}
    columns = {table.split.name: table.split.kind} if table.split else {}
    return columns | ({"load_id": "string"} if table.appendable else {})


def _with_partition_columns(
    table: Table, df: DataFrame, load_id: str | None = None
) -> DataFrame:
    values = {"load_id": lit(load_id), "revision": lit(0)}
    return table.with_split(table.conform(df)).withColumns(
        {
            name: value
            for name, value in values.items()
            if name in _partition_columns(table)
        }
    )
