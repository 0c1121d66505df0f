"""Message log backed by a Kafka broker or a directory of Parquet files."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, unix_micros, when

from playstats.functions.times import utc_now
from playstats.locations import Location
from playstats.schemas import MESSAGE
from playstats.sources.parquet import read_parquet, stream_parquet

logger = logging.getLogger(__name__)

BROKER_SCHEME = "kafka://"

_MESSAGES_PER_TASK = 250_000

# Producer settings: durable, compressed, briefly batched, and kept in order across retries.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "10",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "200",
    "kafka.enable.idempotence": "true",
}


@dataclass(frozen=True)
class Intake:
    """Starting position for a stream with no checkpoint, and micro-batch size limits.

    Kafka limits a batch by message count. The file source reads whole files and limits it by file count; to
    split files too, see `arrivals.drain_backlog`. Data over the limit is deferred to the next batch.
    """

    start: str = "latest"
    max_messages: int | None = 1000
    max_files: int | None = 64

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )


UNCAPPED = Intake("earliest", max_messages=None, max_files=None)


class Topics(Protocol):
    """A log of keyed messages in topics, read as rows of `schemas.MESSAGE`."""

    spark: SparkSession

    def read(self, *topics: str) -> DataFrame:
        """Read all retained messages from the given topics."""

    def stream(self, topic: str, config: Intake, checkpoint: str) -> DataFrame:
        """Read the topic as a stream, for the query that stores its offsets in `checkpoint`."""

    def publish(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Publish rows of `topic`, `msg_key`, `msg_value` and `sequence`, a number that orders a key's messages.

        Messages with the same key go to the same topic partition. The file backend is idempotent per
        `batch_id`. Kafka appends a republished batch again, under new offsets.
        """


def open_topics(spark: SparkSession, address: str) -> Topics:
    """Open the message log at `kafka://host:port[,host:port]`. Any other address is treated as a directory.

    Connector options may follow the broker address, as in `?kafka.security.protocol=SSL`.
    """
    if address.startswith(BROKER_SCHEME):
        servers, _, query_string = address.removeprefix(BROKER_SCHEME).partition("?")
        return BrokerTopics(spark, servers, dict(parse_qsl(query_string)))
    return FolderTopics(spark, address)


class BrokerTopics:
    """`Topics` backed by a Kafka cluster. Requires the `spark-sql-kafka-0-10` package."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._connection = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self, *topics: str) -> DataFrame:
        options = self.read_options(",".join(topics), UNCAPPED)
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def stream(self, topic: str, config: Intake, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. The connector itself saves the starting offsets in the query's checkpoint."""
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(topic, config))
            .load()
        )

    def publish(self, df: DataFrame, batch_id: str | None = None) -> None:
        to_kafka_records(df).write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()

    def read_options(self, topic: str, config: Intake) -> dict[str, str]:
        """Build the Kafka source options.

        Tasks are sized by message count, so a large batch uses many cores and a small one writes few files.
        """
        options = {
            "subscribe": topic,
            "startingOffsets": config.start,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if config.max_messages:
            options["maxOffsetsPerTrigger"] = str(config.max_messages)
        return options | self._connection

    def write_options(self) -> dict[str, str]:
        return PRODUCER_OPTIONS | self._connection


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return df.select(
        col("partition").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").cast("timestamp_ntz").alias("logged_at"),
        "topic",
    )


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, repartitioned by topic and key and sorted by sequence.

    Kafka preserves order only per producer. Messages with a null key need no ordering, so they are salted across tasks.
    """
    null_key_salt = when(col("msg_key").isNull(), col("sequence"))
    sorted_df = df.repartition("topic", "msg_key", null_key_salt).sortWithinPartitions(
        "sequence"
    )
    return sorted_df.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


class FolderTopics:
    """`Topics` backed by Parquet files, used as a Kafka archive or in place of a broker."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 3):
        self.spark = spark
        self.folder = Location(spark, path)
        self._partitions = partitions

    def read(self, *topics: str) -> DataFrame:
        return read_parquet(self.folder, MESSAGE).filter(col("topic").isin(*topics))

    def stream(self, topic: str, config: Intake, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. Starting from `latest` skips the files that exist when the query first starts."""
        if not self.folder.exists():
            raise FileNotFoundError(f"No topic folder at {self.folder.path}")
        if config.max_messages:
            logger.warning(
                "A folder is read in whole files, so only max_files (%s) caps a batch",
                config.max_files,
            )
        messages_df = stream_parquet(self.folder, MESSAGE, config.max_files)
        checkpoint_dir = Location(self.spark, checkpoint)
        start_marker = checkpoint_dir / "newest_at_start"
        if (
            config.start == "latest"
            and not start_marker.exists()
            and not (checkpoint_dir / "offsets").exists()
        ):
            self._note_newest_files(start_marker)
        if start_marker.exists():
            messages_df = _arrived_after(
                messages_df, self.spark.read.parquet(start_marker.path)
            )
        return messages_df.filter(col("topic") == topic).select(*MESSAGE)

    def _note_newest_files(self, target: Location) -> None:
        """Record the most recently modified files as the log's high-water mark, without opening them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.folder.path)
            .select("_metadata.file_path", "_metadata.file_modification_time")
        )
        max_mtime = files_df.agg(F.max("file_modification_time")).scalar()
        temp_dir = target.draft()
        files_df.filter(col("file_modification_time") == max_mtime).write.parquet(
            temp_dir.path
        )
        temp_dir.move_to(target)

    def publish(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Publish with `sequence` as the offset, which orders a partition without a shuffle but may leave gaps."""
        metadata_cols = {
            "partition_id": pmod(F.hash("msg_key"), lit(self._partitions)),
            "msg_offset": col("sequence"),
            "logged_at": utc_now(),
        }
        self.append(
            df.withColumns(metadata_cols).sortWithinPartitions(
                "topic", "partition_id", "msg_offset"
            ),
            batch_id,
        )

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append messages that already have a partition, an offset and a log timestamp.

        With a `batch_id`, files are written to a hidden staging directory and then moved into place. A retry
        moves only the remaining files, so neither the log nor a stream that reads it gets duplicates.
        """
        writer = df.select(*MESSAGE).write.partitionBy("topic")
        if batch_id is None:
            writer.mode("append").parquet(self.folder.path)
            return
        staging_dir = self.folder / "_batches" / batch_id
        if not staging_dir.exists():
            temp_dir = staging_dir.draft()
            writer.parquet(temp_dir.path)
            temp_dir.move_to(staging_dir)
        for topic_dir in (
            name for name in staging_dir.names() if name.startswith("topic=")
        ):
            (self.folder / topic_dir).make_folder()
            for name in (staging_dir / topic_dir).names():
                (staging_dir / topic_dir / name).move_to(self.folder / topic_dir / name)


def _arrived_after(messages_df: DataFrame, start_files_df: DataFrame) -> DataFrame:
    """Keep messages from files written after those in `start_files_df`. Older files are never opened."""
    cutoff_us = start_files_df.select(
        unix_micros(F.max("file_modification_time"))
    ).first()[0]
    if cutoff_us is None:
        return messages_df
    recent_df = messages_df.filter(
        col("_metadata.file_modification_time") >= timestamp_micros(lit(cutoff_us))
    )
    return recent_df.withColumn("file_path", col("_metadata.file_path")).join(
        start_files_df, "file_path", "left_anti"
    )
