"""Replay an archived log as micro-batches, since the file source can only batch by whole files."""

import logging
import uuid
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, zeroifnull

from playstats.functions.numbers import truncating_div
from playstats.functions.times import time_bucket_index
from playstats.locations import Location
from playstats.operators.ordered import with_row_number
from playstats.operators.relational import join_null_safe, shuffle_partitions
from playstats.schemas import MESSAGE, PLAY_TOPIC
from playstats.scratch import materialize
from playstats.sources import tables
from playstats.sources.topics import UNCAPPED, FolderTopics, Intake
from playstats.streaming import queries
from playstats.streaming.job import StreamJob
from playstats.streaming.supervision import QueryStarter, log_progress, run, running

logger = logging.getLogger(__name__)

_POSITION_COLUMNS = ["partition_id", "msg_offset"]


def batch_by_log_time(messages: DataFrame, period: timedelta) -> DataFrame:
    """Add a `delivery` batch index per `period` of log time, so a replay drops the same late rows as a live query."""
    return messages.withColumn("delivery", time_bucket_index(col("logged_at"), period))


def batch_by_count(messages: DataFrame, size: int) -> DataFrame:
    """Add a `delivery` batch index that groups messages into batches of `size`.

    As with Kafka, each batch takes the next messages from every partition in proportion to its backlog.
    """
    offset = col("msg_offset").cast("double")
    offset_ranges = messages.groupBy("partition_id").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    progress = zeroifnull(
        (offset - col("first")) / (col("last") - col("first") + 1)
    ).alias("progress")
    joined = join_null_safe(
        messages, materialize(offset_ranges), ["partition_id"], "inner"
    )
    bucket = floor(col("place.progress") * 4 * shuffle_partitions(messages))
    numbered = with_row_number(
        joined.withColumn("place", struct(progress, *_POSITION_COLUMNS)),
        "place",
        bucket,
        "number",
    )
    return numbered.withColumn("delivery", truncating_div(col("number") - 1, size))


class MessageReplayer:
    """Stages messages and publishes them to `topics` one whole batch at a time. A batch may span several files."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._held: list[Location] = []
        self.topics = FolderTopics(spark, (self._folder / "released").path)
        self.topics.folder.make_folder()

    def hold(self, messages: DataFrame) -> None:
        """Stage messages partitioned by `delivery` and queue the batches in ascending order."""
        staging_dir = self._folder / f"held-{uuid.uuid4().hex}"
        batched = messages.select(*MESSAGE, "delivery").hint("rebalance", "delivery")
        batched.write.partitionBy("delivery").parquet(staging_dir.path)
        names = [name for name in staging_dir.names() if name.startswith("delivery=")]
        self._held += [
            staging_dir / name
            for name in sorted(
                names, key=lambda name: int(name.removeprefix("delivery="))
            )
        ]

    def release_next(self) -> bool:
        """Publish the next staged batch. Return False if none is left."""
        if not self._held:
            return False
        self._held.pop(0).move_to(
            self.topics.folder / f"delivery={len(self.topics.folder.names())}"
        )
        return True

    def feed(self, job: StreamJob, starter: QueryStarter) -> None:
        """Run a query over the staged batches, fully processing each one and emitting closed windows before the next."""
        self.release_next()
        settings = replace(job.settings, intake=UNCAPPED, interval=timedelta(0))
        with running(
            replace(job, topics=self.topics, settings=settings), [starter]
        ) as [query]:
            last_batch_id, has_batch = -1, True
            while has_batch:
                query.processAllAvailable()
                last_batch_id, has_batch = (
                    log_progress(query, last_batch_id),
                    self.release_next(),
                )


def drain_backlog(job: StreamJob, max_messages: int, path: str) -> None:
    """Backfill the job's typed table from the whole play topic, in batches of at most `max_messages`.

    A broker source limits the batch size itself. Messages from a folder are staged in batches under `path`;
    a rerun with the same path finishes any interrupted batch, then loads the messages missing from the table.
    """
    backlog_settings = replace(
        job.settings, interval=None, intake=Intake("earliest", max_messages)
    )
    if not isinstance(job.topics, FolderTopics):
        run(replace(job, settings=backlog_settings), [queries.typed_events])
        return

    replayer = MessageReplayer(job.topics.spark, path)
    replay_job = replace(
        job, topics=replayer.topics, settings=replace(backlog_settings, intake=UNCAPPED)
    )
    job.typed.create(tables.TYPED_EVENTS)
    if replayer.topics.folder.names():
        run(replay_job, [queries.typed_events])
    missing = join_null_safe(
        job.topics.read(PLAY_TOPIC),
        job.typed.read(tables.TYPED_EVENTS),
        _POSITION_COLUMNS,
        "left_anti",
    )
    pending_count = missing.count()
    replayer.hold(batch_by_count(missing, max_messages))
    while replayer.release_next():
        run(replay_job, [queries.typed_events])
        pending_count = max(pending_count - max_messages, 0)
        logger.info(
            "%s: %d messages are still waiting", tables.TYPED_EVENTS, pending_count
        )
