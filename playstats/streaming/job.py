"""Shared setup for streaming queries: sources, triggers, checkpoints, state and idempotent sinks."""

import itertools
import logging
import math
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playstats.functions.times import format_interval
from playstats.operators.payloads import decode_plays
from playstats.operators.rollups import ALLOWED_LATENESS, WINDOW
from playstats.schemas import EVENT_FIELDS, PLAY_TOPIC
from playstats.scratch import cached
from playstats.session import is_local, temporary_settings
from playstats.sources.base_warehouse import Warehouse
from playstats.sources.folder_warehouse import FolderWarehouse
from playstats.sources.tables import TYPED_EVENTS, Table
from playstats.sources.topics import UNCAPPED, Intake, Topics

logger = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    # Exact listener counts keep a state row per listener, which may not fit on the heap.
    _STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join commits one state store per partition rather than four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# Spark's initial watermark is the Unix epoch. Timestamps are shifted forward so that pre-1970 events do not start out late.
_MIN_CLOCK_LEAD = timedelta(days=366 * 1970)
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class StreamSettings:
    """Read and trigger settings for a query. Without an `interval`, it processes its backlog and stops.

    A failed write is retried after each delay in `retry_pauses` before it fails the query.
    `state_partitions` is the number of state store partitions, which is fixed by the checkpoint. Every
    `compact_every` batches, a query compacts the date partitions of its table that have been idle for `quiet`.
    """

    intake: Intake = Intake()
    interval: timedelta | None = timedelta(seconds=30)
    window: timedelta = WINDOW
    lateness: timedelta = ALLOWED_LATENESS
    retry_pauses: tuple[timedelta, ...] = (timedelta(seconds=2), timedelta(seconds=30))
    state_partitions: int | None = None
    compact_every: int = 120
    quiet: timedelta = timedelta(hours=1)


LIVE = StreamSettings()
# Read everything from the earliest offset in a single batch, so no event is late.
BACKLOG = StreamSettings(UNCAPPED, interval=None)


def state_settings(spark: SparkSession, partitions: int | None) -> dict[str, str]:
    """Return stateful query defaults for unset keys, plus any `partitions` override. Checkpoints keep their initial values."""
    # Merge sessions locally before the shuffle, so that a very active account does not skew one task.
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if spark.conf.get(_STATE_STORE_KEY, None) in (
        None,
        _ROCKSDB_SETTINGS[_STATE_STORE_KEY],
    ):
        defaults |= _ROCKSDB_SETTINGS
    # Every batch commits each state partition. One per core is only a safe default in local mode, as a cluster may grow.
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return settings | ({_SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {})


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique name for a batch. It includes the query id because batch ids restart with a new checkpoint."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@dataclass(frozen=True)
class StreamJob:
    """Connects queries to topics and a warehouse. Each query is named after its target table.

    `after_batch`, if given, is called after each batch is written. If `typed` is set, queries read
    plays from that warehouse's typed events table, so that the topic is decoded only once.
    """

    topics: Topics
    warehouse: Warehouse
    checkpoints: str
    settings: StreamSettings = LIVE
    after_batch: Callable[[], None] | None = None
    typed: FolderWarehouse | None = None

    def messages(self, table: Table, topic: str = PLAY_TOPIC) -> DataFrame:
        """Stream a topic's messages, resuming from the checkpoint of the query for `table`."""
        return self.topics.stream(
            topic, self.settings.intake, self._checkpoint(str(table))
        )

    def plays(
        self,
        table: Table,
        topic: str = PLAY_TOPIC,
        fields: Iterable[str] = EVENT_FIELDS,
    ) -> DataFrame:
        """Stream a topic's decoded plays with their event time."""
        if self.typed and topic == PLAY_TOPIC:
            return self.typed.stream_from(TYPED_EVENTS)
        return decode_plays(self.messages(table, topic), fields=fields)

    def watermarked(self, df: DataFrame, time_column: str = "event_time") -> DataFrame:
        """Set a watermark on `time_column`, so that state is evicted after the allowed lateness.

        The column is shifted forward by a whole number of windows; `in_true_time` reverses the shift.
        """
        shifted = df.withColumn(
            time_column, (col(time_column) + self._clock_lead()).cast("timestamp_ltz")
        )
        return shifted.withWatermark(
            time_column, format_interval(self.settings.lateness)
        )

    def in_true_time(self, df: DataFrame) -> DataFrame:
        """Reverse the `watermarked` shift on every timestamp column. All of them must derive from a shifted column."""
        time_columns = (
            name for name, dtype in df.dtypes if dtype.startswith("timestamp")
        )
        return df.withColumns(
            {
                name: col(name).cast("timestamp_ntz") - self._clock_lead()
                for name in time_columns
            }
        )

    def _clock_lead(self) -> Column:
        return lit(
            math.ceil(_MIN_CLOCK_LEAD / self.settings.window) * self.settings.window
        )

    def append(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Append each batch to the table as it is computed. A retried batch replaces its own rows."""
        return self.write_batches(
            stream.writeStream, table, partial(self.append_batch, table)
        )

    def append_closed(
        self,
        stream: DataFrame,
        table: Table,
        finish: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Like `append`, but write `watermarked` windows or sessions as they close, applying `finish` to each batch.

        Most batches close no windows, so each is counted first and skipped if empty.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self.in_true_time(finish(batch_df))) as output_df:
                if row_count := output_df.count():
                    self.append_batch(
                        table,
                        output_df.coalesce(math.ceil(row_count / _ROWS_PER_FILE)),
                        batch_id,
                    )
                    logger.info(
                        "%s: batch %d wrote %d rows", table, batch_id, row_count
                    )

        return self.write_batches(stream.writeStream, table, write_batch)

    def upsert(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Upsert the aggregates that each batch updates. They are running totals, so retries are idempotent."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self._with_retries(partial(self.warehouse.upsert, table, batch_df), table)

        return self.write_batches(
            stream.writeStream.outputMode("update"), table, write_batch
        )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a writer with the job's trigger and its own checkpoint."""
        interval = self.settings.interval
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": format_interval(interval)}
        )
        spark = self.topics.spark
        with temporary_settings(
            spark, state_settings(spark, self.settings.state_partitions)
        ):
            return writer.trigger(**trigger).start(
                queryName=name, checkpointLocation=self._checkpoint(name)
            )

    def write_batches(
        self,
        writer: DataStreamWriter,
        table: Table,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the query for `table` with a `foreachBatch` sink. `write_batch` must be idempotent."""
        batch_counter = itertools.count()

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Skip compaction on the first batch: only it can be a retry, whose earlier attempt must keep its load id.
            if (
                batch_index := next(batch_counter)
            ) and batch_index % self.settings.compact_every == 0:
                self._with_retries(
                    partial(self.warehouse.compact, table, self.settings.quiet), table
                )
            write_batch(batch_df, batch_id)
            if self.after_batch:
                self.after_batch()

        self.warehouse.create(table)
        return self.start(writer.foreachBatch(on_batch), str(table))

    def append_batch(self, table: Table, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch, replacing any rows that the running query already wrote with the same `batch_id`."""
        self._with_retries(
            partial(
                self.warehouse.append, table, batch_df, batch_name(batch_df, batch_id)
            ),
            table,
        )

    def _checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def _with_retries(self, write: Callable[[], None], table: Table) -> None:
        for delay in self.settings.retry_pauses:
            try:
                return write()
            except (Py4JJavaError, PySparkException, OSError) as error:
                logger.warning(
                    "%s could not be written, retrying in %s: %s", table, delay, error
                )
                time.sleep(delay.total_seconds())
        return write()
