"""Read and write directories of binary files directly from Spark tasks.

Each task attempt writes uniquely named files and returns one row per file. Spark commits those
rows as the directory's manifest, and readers open only the files it lists. Files from failed or
speculative attempts are therefore never read, and a directory without a manifest is incomplete.
"""

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from playstats.locations import Location

_MANIFEST = "_manifest"
_BUFFER_BYTES = 2**20

TaskWriter = Callable[[str, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def new_file_name(file_index: int, suffix: str) -> str:
    """Return a unique name for a task's next file. Names sort by partition ID and then by `file_index`."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI. Arrow accepts only `s3`, not `s3a` or `s3n`."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create_file(directory_uri: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(f"{directory_uri}/{name}")
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def write_files(
    df: DataFrame, directory: str, writer: TaskWriter, manifest_schema: str
) -> None:
    """Write each partition to a new or empty `directory` using `writer`, which must return each file's `name`."""
    location = Location(df.sparkSession, directory)
    if location.names():
        raise FileExistsError(f"{directory} is not empty")
    location.make_folder()
    uri = location.uri()
    manifest = df.mapInArrow(lambda batches: writer(uri, batches), manifest_schema)
    manifest.hint("rebalance").write.parquet((location / _MANIFEST).path)


def read_manifest(
    spark: SparkSession, directory: str, manifest_schema: str
) -> DataFrame:
    """Return one row per committed file in `directory`, with its `uri`."""
    location = Location(spark, directory)
    manifest = spark.read.schema(manifest_schema).parquet((location / _MANIFEST).path)
    return manifest.withColumn("uri", concat(lit(f"{location.uri()}/"), "name"))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition manifest rows by file. Otherwise Spark would assign such small rows to a single task."""
    return files.repartitionByRange(max(files.count(), 1), "uri")
