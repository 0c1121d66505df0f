"""Audit event delivery from player to warehouse for data loss, duplicates, ordering and latency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from playstats.functions.numbers import floor_div
from playstats.functions.text import decode_utf8
from playstats.functions.times import (
    epoch_micros,
    hour_start,
    timedelta_to_micros,
    time_bucket_index,
)
from playstats.operators.ordered import preceding_rows, with_running_max
from playstats.operators.payloads import decode_events, decode_plays
from playstats.operators.percentiles import exact_percentiles
from playstats.operators.rollups import ALLOWED_LATENESS, WINDOW
from playstats.scratch import materialize

_PARTITION_KEYS = ["topic", "partition_id"]
# Offsets are unique within a partition, so this limits how many messages are sorted together.
_OFFSETS_PER_BLOCK = 2**15


def get_earliest_messages(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` messages by partition and offset, with key and payload decoded as UTF-8."""
    earliest = messages.orderBy("partition_id", "msg_offset").limit(count)
    decoded_cols = (
        decode_utf8(col(name)).alias(name) for name in ("msg_key", "msg_value")
    )
    return earliest.select("partition_id", "msg_offset", *decoded_cols, "logged_at")


def partition_health(messages: DataFrame) -> DataFrame:
    """Report volume, missing offsets and key skew for each topic partition."""
    has_key = col("msg_key").isNotNull()
    partition_stats = (
        messages.groupBy(*_PARTITION_KEYS, "msg_key")
        .agg(
            F.count("*").alias("sent"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(zeroifnull(octet_length("msg_value"))).alias("payload_bytes"),
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.sum("sent").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.sum(when(has_key, 0).otherwise(col("sent"))).alias("null_keys"),
            F.count("msg_key").alias("distinct_keys"),
            F.max(when(has_key, col("sent")).otherwise(0)).alias("top_key_messages"),
        )
    )
    missing_count = col("last_offset") - col("first_offset") - col("messages") + 1
    return partition_stats.join(
        _find_longest_offset_gaps(messages), _PARTITION_KEYS
    ).select(
        *_PARTITION_KEYS,
        *(
            "messages",
            "first_offset",
            "last_offset",
            missing_count.alias("missing_offsets"),
            "longest_gap",
        ),
        *("payload_bytes", "null_keys", "distinct_keys", "top_key_messages"),
    )


def _find_longest_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find each partition's longest offset gap, checking within offset blocks and then between them."""
    offset = col("msg_offset")
    block_window = Window.partitionBy(*_PARTITION_KEYS, "block").orderBy(offset)
    partition_window = Window.partitionBy(*_PARTITION_KEYS).orderBy("block")
    return (
        messages.select(
            *_PARTITION_KEYS,
            offset,
            floor_div(offset, _OFFSETS_PER_BLOCK).alias("block"),
        )
        .withColumn("step", offset - lag(offset).over(block_window))
        .groupBy(*_PARTITION_KEYS, "block")
        .agg(
            F.max("step").alias("step"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
        .withColumn(
            "step",
            greatest("step", col("first") - lag("last").over(partition_window), lit(1)),
        )
        .groupBy(*_PARTITION_KEYS)
        .agg((F.max("step") - 1).alias("longest_gap"))
    )


def check_key_ordering(messages: DataFrame) -> DataFrame:
    """Check that each message key maps to one partition, is in event-time order and matches the payload's `user_id`."""
    plays = decode_plays(
        messages.filter(col("msg_key").isNotNull()), fields=["user_id"]
    )
    user_key = decode_utf8(col("msg_key"))
    keyed_plays = materialize(
        plays.select(
            user_key.alias("user_key"),
            "partition_id",
            "msg_offset",
            "event_time",
            (col("user_id") != user_key).alias("misfiled"),
        )
    )
    block = floor_div(col("msg_offset"), _OFFSETS_PER_BLOCK)
    return (
        with_running_max(
            keyed_plays,
            ["user_key", "partition_id"],
            "msg_offset",
            block,
            "event_time",
            "latest",
        )
        .groupBy("user_key")
        .agg(
            F.count("*").alias("messages"),
            count_distinct("partition_id").alias("partition_count"),
            count_if(col("event_time") < col("latest")).alias("out_of_order"),
            count_if("misfiled").alias("wrong_user"),
        )
        .withColumn(
            "healthy",
            expr("partition_count = 1 and out_of_order = 0 and wrong_user = 0"),
        )
    )


def reconcile_raw(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Return topic events whose row count in the raw table differs from their message count, with a `status`.

    A missing event is `pending` if it was logged since the last load, and `lost` otherwise.
    """
    topic_events = decode_events(messages, fields=["event_id"]).select(
        "event_id", "logged_at"
    )
    raw_events = decode_events(raw, "raw_data", ["event_id"]).select(
        "event_id", "consumed_at"
    )
    is_missing = col("raw_copies") == 0
    status = (
        when(
            is_missing
            & (col("first_logged_at") >= raw.agg(F.max("consumed_at")).scalar()),
            "pending",
        )
        .when(is_missing, "lost")
        .when(col("raw_copies") < col("topic_copies"), "short")
        .otherwise("doubled")
    )
    return (
        topic_events.unionByName(raw_events, allowMissingColumns=True)
        .filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count("logged_at").alias("topic_copies"),
            F.count("consumed_at").alias("raw_copies"),
            F.min("logged_at").alias("first_logged_at"),
        )
        .filter("topic_copies > 0 and topic_copies != raw_copies")
        .withColumn("status", status)
    )


def reconcile_skips(play_messages: DataFrame, skip_messages: DataFrame) -> DataFrame:
    """Return events whose count on the skip topic differs from their skip count on the play topic."""
    expected = decode_events(play_messages, fields=["event_id", "skipped"]).filter(
        "skipped"
    )
    actual = decode_events(skip_messages, fields=["event_id"])
    status = (
        when(col("skip_copies") == 0, "lost")
        .when(col("expected_copies") == 0, "orphan")
        .otherwise("uneven")
    )
    return (
        expected.select("event_id", lit(False).alias("is_copy"))
        .unionByName(actual.select("event_id", lit(True).alias("is_copy")))
        .filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count_if(~col("is_copy")).alias("expected_copies"),
            count_if("is_copy").alias("skip_copies"),
        )
        .filter("expected_copies != skip_copies")
        .withColumn("status", status)
    )


def estimate_watermark_losses(
    messages: DataFrame,
    delays_minutes: Sequence[int],
    batch_interval: timedelta,
    window_duration: timedelta = WINDOW,
) -> DataFrame:
    """Estimate how many events would be late, and how many dropped, for each watermark delay.

    Messages are batched by log time. A batch's `frontier` is the maximum event time of all earlier
    batches, so the global sort handles only one row per batch. Events are counted by how many whole
    minutes they and their windows lag the frontier, and each delay is evaluated against those counts.
    """
    plays = decode_plays(messages, fields=[]).filter(col("event_time").isNotNull())
    events = materialize(
        plays.select(
            time_bucket_index(col("logged_at"), batch_interval).alias("batch"),
            "event_time",
        )
    )
    frontiers = materialize(
        events.groupBy("batch")
        .agg(F.max("event_time").alias("latest"))
        .select(
            "batch",
            epoch_micros(
                F.max("latest").over(preceding_rows(Window.orderBy("batch")))
            ).alias("frontier"),
        )
    )
    minute_micros = timedelta_to_micros(timedelta(minutes=1))
    frontier = col("frontier")
    delay = col("delay_minutes")
    window_end = (
        time_bucket_index(col("event_time"), window_duration) + 1
    ) * timedelta_to_micros(window_duration)
    window_counts = (
        events.join(frontiers, "batch")
        .groupBy(
            window_end.alias("window_end"),
            floor_div(
                frontier - epoch_micros(col("event_time")) - 1, minute_micros
            ).alias("event_lag"),
            floor_div(frontier - window_end, minute_micros).alias("window_lag"),
        )
        .count()
        .withColumn("delay_minutes", explode(lit(list(delays_minutes))))
        .groupBy("delay_minutes", "window_end")
        .agg(
            F.sum("count").alias("event_count"),
            F.sum(when(col("event_lag") >= delay, col("count"))).alias("behind"),
            F.sum(when(col("window_lag") >= delay, col("count"))).alias("dropped"),
        )
    )
    all_delays = messages.sparkSession.range(1).select(
        explode(lit(list(delays_minutes))).alias("delay_minutes")
    )
    return (
        window_counts.unionByName(all_delays, allowMissingColumns=True)
        .groupBy("delay_minutes")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("event_count", "behind", "dropped")
            ),
            count_if(col("dropped") > 0).alias("windows_hit"),
        )
    )


def ingestion_latency_percentiles(raw: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per load hour, in microseconds from play start to ingestion."""
    plays = decode_plays(raw, "raw_data", fields=[]).filter(
        col("event_time").isNotNull()
    )
    latency = epoch_micros(col("consumed_at")) - epoch_micros(col("event_time"))
    latencies = materialize(
        plays.select(
            hour_start(col("consumed_at")).alias("load_hour"), latency.alias("delay")
        )
    )
    percentile_levels = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    totals = latencies.groupBy("load_hour").agg(
        F.count("*").alias("event_count"),
        F.max("delay").alias("max_us"),
        count_if(col("delay") > timedelta_to_micros(ALLOWED_LATENESS)).alias(
            "over_two_minutes"
        ),
    )
    percentiles = exact_percentiles(
        latencies,
        "load_hour",
        "delay",
        percentile_levels,
        timedelta_to_micros(timedelta(seconds=1)),
    )
    return totals.join(percentiles, "load_hour").select(
        "load_hour", "event_count", *percentile_levels, "max_us", "over_two_minutes"
    )
