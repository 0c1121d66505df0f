"""Batch and streaming readers for Parquet files and directories with an explicit schema."""

from pyspark.sql import DataFrame

from playstats.locations import Location
from playstats.schemas import Columns, to_ddl


def read_parquet(location: Location, columns: Columns) -> DataFrame:
    """Read a Parquet directory or file without schema inference."""
    return location.spark.read.schema(to_ddl(columns)).parquet(location.path)


def stream_parquet(
    location: Location, columns: Columns, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet directory or file as a stream, with up to `max_files` files per micro-batch."""
    reader = location.spark.readStream.schema(to_ddl(columns))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source rejects the path of a single file, but accepts a glob that matches it.
    parent_dir, separator, file_name = location.path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
