"""Listener activity, retention, device and concurrency metrics.

Windows partitioned by listener run on one row per active day, so high-volume accounts do not cause skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    to_date,
    when,
    zeroifnull,
)

from playstats.functions.numbers import floor_div, positive_part
from playstats.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from playstats.operators.events import with_play_date
from playstats.operators.ordered import preceding_rows, with_running_sum
from playstats.scratch import materialize

_VOLUME_COLUMNS = ("play_count", "skip_count", "listened_ms")


def _volume_aggregates() -> list[Column]:
    totals = count("*"), count_if("skipped"), F.sum(positive_part(col("played_ms")))
    return [total.alias(name) for name, total in zip(_VOLUME_COLUMNS, totals)]


def listener_totals(plays: DataFrame) -> DataFrame:
    """Compute each listener's running totals and latest play. Streaming queries require update output mode."""
    latest = F.max(
        when(col("event_time").isNotNull(), struct("event_time", "track_id"))
    )
    return (
        plays.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *_volume_aggregates(),
            latest["event_time"].alias("last_play_at"),
            latest["track_id"].alias("last_track_id"),
        )
    )


def listener_profiles(plays: DataFrame) -> DataFrame:
    """Compute each listener's totals, distinct artists, active days, first and last play, and top artist and device.

    Grouping sets aggregate each listener by artist, by device and by day in one pass. Every play is
    counted once per grouping set, so totals are summed over the daily set only to avoid double counting.
    """
    dimensions = ("artist_id", "device", "play_date")
    subtotals = (
        plays.filter(col("user_id").isNotNull())
        .withColumn("play_date", to_date("event_time"))
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            *_volume_aggregates(),
            F.min("event_time").alias("first_play_at"),
            F.max("event_time").alias("last_play_at"),
            (grouping("play_date") == 0).alias("by_day"),
        )
    )

    def most_frequent(dimension: str) -> Column:
        return F.min(
            when(col(dimension).isNotNull(), struct(-col("play_count"), dimension))
        )[dimension]

    return subtotals.groupBy("user_id").agg(
        *(
            F.sum(when(col("by_day"), col(name))).alias(name)
            for name in _VOLUME_COLUMNS
        ),
        count("artist_id").alias("distinct_artists"),
        count("play_date").alias("active_days"),
        F.min("first_play_at").alias("first_play_at"),
        F.max("last_play_at").alias("last_play_at"),
        most_frequent("artist_id").alias("top_artist_id"),
        most_frequent("device").alias("top_device"),
    )


def _active_days(plays: DataFrame) -> DataFrame:
    return (
        with_play_date(plays.filter(col("user_id").isNotNull()))
        .select("user_id", "play_date")
        .distinct()
    )


def active_listeners(plays: DataFrame) -> DataFrame:
    """Compute exact daily, rolling seven-day and new listener counts for every day with a play.

    An active day counts towards the weekly total until the listener's next active day, for at most
    seven days. Rows are pre-aggregated by that span, so only the counts are exploded across days.
    """
    user_window = Window.partitionBy("user_id").orderBy("play_date")
    span_days = least(
        datediff(lead("play_date").over(user_window), "play_date"), lit(7)
    )
    is_same_day = col("age") == 0
    return (
        _active_days(plays)
        .select(
            "play_date",
            span_days.alias("span"),
            lag("play_date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("play_date", "span", "is_new")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("play_date", "age").alias("play_date"))
        .agg(
            F.sum(when(is_same_day, col("count"))).alias("daily_listeners"),
            F.sum("count").alias("weekly_listeners"),
            F.sum(when(is_same_day & col("is_new"), col("count")).otherwise(0)).alias(
                "new_listeners"
            ),
        )
        .filter(col("daily_listeners") > 0)
    )


def retention_cohorts(plays: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of listeners grouped by first play date."""
    day_zero_listeners = when(col("day_offset") == 0, col("active_listeners"))
    return (
        _active_days(plays)
        .withColumn(
            "cohort_date", F.min("play_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", datediff("play_date", "cohort_date").alias("day_offset")
        )
        .agg(count("*").alias("active_listeners"))
        .withColumn(
            "cohort_size",
            F.max(day_zero_listeners).over(Window.partitionBy("cohort_date")),
        )
        .select("cohort_date", "day_offset", "cohort_size", "active_listeners")
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )


def device_country_totals(plays: DataFrame) -> DataFrame:
    """Count daily plays, exact distinct users and skips by device and country, by each alone and overall.

    Plays are pre-aggregated per listener before the grouping sets expand them to the four grains.
    """
    per_listener = (
        with_play_date(plays)
        .groupBy("play_date", "device", "country", "user_id")
        .agg(count("*").alias("plays"), count_if("skipped").alias("skips"))
    )
    grains = {
        "device_country": ["device", "country"],
        "device": ["device"],
        "country": ["country"],
        "total": [],
    }
    grouping_sets = [["play_date", *columns] for columns in grains.values()]
    grain = lit(list(grains))[grouping("device") * 2 + grouping("country")]
    return (
        per_listener.groupingSets(grouping_sets, "play_date", "device", "country")
        .agg(
            grain.alias("grain"),
            F.sum("plays").alias("play_count"),
            count_distinct("user_id").alias("unique_users"),
            F.sum("skips").alias("skip_count"),
        )
        .select(
            "play_date",
            "grain",
            "device",
            "country",
            "play_count",
            "unique_users",
            "skip_count",
        )
    )


def peak_concurrency(
    plays: DataFrame, block_duration: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Compute each hour's peak concurrent plays, measured at play starts, and when the peak first occurred.

    Uses a sweep line: each play emits +1 at its start and -1 at its end, and a block-wise running sum
    accumulates these deltas within each hour. Only one total per hour goes through the single-partition
    window that computes the number of plays already in progress at the start of each hour.
    """
    start_micros = epoch_micros(col("event_time"))
    end_micros = start_micros + col("played_ms").cast("bigint") * 1000
    hour_micros = timedelta_to_micros(timedelta(hours=1))
    deltas = materialize(
        plays.filter(col("event_time").isNotNull() & (col("played_ms") > 0))
        .select(
            stack(lit(2), start_micros, lit(1), end_micros, lit(-1)).alias(
                "time", "step"
            )
        )
        .groupBy("time")
        .agg(F.sum("step").alias("change"), count_if(col("step") == 1).alias("started"))
    ).withColumn("hour", floor_div(col("time"), hour_micros))

    peak = F.max(
        when(col("started") > 0, struct("gain", (-col("time")).alias("earliness")))
    )
    initial_concurrency = zeroifnull(
        F.sum("change").over(preceding_rows(Window.orderBy("hour")))
    )
    return (
        with_running_sum(
            deltas,
            ["hour"],
            "time",
            floor_div(col("time"), timedelta_to_micros(block_duration)),
            "change",
            "gain",
        )
        .groupBy("hour")
        .agg(
            F.sum("started").alias("plays_started"),
            F.sum("change").alias("change"),
            peak.alias("peak"),
        )
        .select(
            from_epoch_micros(col("hour") * hour_micros).alias("hour_start"),
            "plays_started",
            (initial_concurrency + col("peak.gain")).alias("peak_plays"),
            from_epoch_micros(-col("peak.earliness")).alias("peak_at"),
        )
        .filter(col("plays_started") > 0)
    )
