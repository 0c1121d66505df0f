"""Temporary storage for intermediate results that survives executor loss.

Results are written as Parquet tables to new directories under `spark.checkpoint.dir`. These directories
are the only paths that the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playstats.locations import Location
from playstats.session import is_local, temporary_settings

# A task only sorts by partition once this many files are open. A boolean partition column stays below the limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playstats-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/playstats/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory, to be deleted on application exit."""
    temp_dir = Location(spark, new_scratch_path(spark, prefix))
    temp_dir.make_folder()
    fs, path = temp_dir.resolve()
    fs.deleteOnExit(path)
    return temp_dir.path


class _TempTable:
    """A temporary Parquet table in its own directory, deleted on `discard` or application exit."""

    def __init__(self, rows: DataFrame, split_by: str | None = None):
        spark = rows.sparkSession
        table_dir = Location(spark, new_scratch_path(spark, "step"))
        with temporary_settings(spark, _CONCURRENT_WRITER_SETTINGS if split_by else {}):
            rows.write.parquet(table_dir.path, partitionBy=split_by)
        self._system, self._path = table_dir.resolve()
        self._system.deleteOnExit(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(table_dir.path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary table that lasts until application exit, and read it back.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a join broadcasts
    the table only if it is small. It also leaves a plain shuffle under the join, which adaptive
    query execution needs in order to split skewed partitions on the other side.
    """
    return _TempTable(rows).rows


@contextmanager
def materialized(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the temporary table when the block exits.

    `split_by` names a boolean column to partition by, so that filters on it benefit from partition pruning.
    """
    temp_table = _TempTable(rows, split_by)
    try:
        yield temp_table.rows
    finally:
        temp_table.discard()


class IterationState:
    """Materializes the state of an iterative job, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._latest: _TempTable | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. The previous state is deleted only after the write succeeds."""
        previous, self._latest = self._latest, _TempTable(rows)
        if previous:
            previous.discard()
        return self._latest.rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
