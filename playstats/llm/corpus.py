"""Shared helpers for jobs that read a directory of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from playstats.llm.batches import SLICE_BYTES
from playstats.shipping import ship_library

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship the library to the executors and default to small Arrow batches for text processing."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Prepare the session and read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return prepare_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def held_out() -> Column:
    """Return a predicate for the third of documents held out from training. False for a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
