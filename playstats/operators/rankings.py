"""Track and artist rankings, trending tracks and drop-off curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playstats.functions.times import epoch_micros, hour_start
from playstats.operators.events import with_play_date
from playstats.operators.relational import top_per_group
from playstats.scratch import materialize

_HOUR_MICROS = 3_600_000_000


def daily_track_chart(plays: DataFrame, size: int = 50) -> DataFrame:
    """Rank each day's most played tracks, with their previous day's rank and cumulative days on the chart."""
    counts = (
        with_play_date(plays.filter(col("track_id").isNotNull()))
        .groupBy("play_date", "track_id")
        .agg(
            count("*").alias("play_count"),
            count_distinct("user_id").alias("unique_listeners"),
        )
    )
    chart = top_per_group(
        counts, ["play_date"], [desc("play_count"), "track_id"], size, "chart_rank"
    )
    track_window = Window.partitionBy("track_id").orderBy("play_date")
    charted_previous_day = lag("play_date").over(track_window) == date_sub(
        "play_date", 1
    )
    return chart.select(
        *("play_date", "chart_rank", "track_id", "play_count", "unique_listeners"),
        when(charted_previous_day, lag("chart_rank").over(track_window)).alias(
            "previous_rank"
        ),
        count("*").over(track_window).alias("days_on_chart"),
    )


def country_top_artists(events: DataFrame, size: int = 10) -> DataFrame:
    """Return each country's top artists by unique listeners.

    `lift` is the artist's share of the country's plays divided by their share of all plays.
    """
    counts = materialize(
        events.dropna(subset=["country", "artist_id"])
        .groupBy("country", "artist_id")
        .agg(
            count_distinct("user_id").alias("unique_listeners"),
            count("*").alias("play_count"),
        )
    )
    sort_order = [desc("unique_listeners"), desc("play_count"), "artist_id"]
    country_share = col("play_count") / col("country_plays")
    global_share = col("artist_plays") / counts.agg(F.sum("play_count")).scalar()
    return (
        top_per_group(counts, ["country"], sort_order, size, "artist_rank")
        .join(
            counts.groupBy("country").agg(F.sum("play_count").alias("country_plays")),
            "country",
        )
        .join(
            counts.groupBy("artist_id").agg(F.sum("play_count").alias("artist_plays")),
            "artist_id",
        )
        .select(
            *("country", "artist_rank", "artist_id", "unique_listeners", "play_count"),
            country_share.alias("country_share"),
            (country_share / global_share).alias("lift"),
        )
    )


def trending_tracks(
    plays: DataFrame, min_plays: int = 5, min_surge: int = 3, lookback_hours: int = 24
) -> DataFrame:
    """Return the hours in which a track had at least `min_surge` times its mean hourly plays over the lookback window."""
    lookback_window = (
        Window.partitionBy("track_id")
        .orderBy(epoch_micros(col("hour_start")))
        .rangeBetween(-lookback_hours * _HOUR_MICROS, -1)
    )
    scaled_plays = lookback_hours * col("play_count")
    return (
        plays.dropna(subset=["track_id", "event_time"])
        .groupBy("track_id", hour_start(col("event_time")).alias("hour_start"))
        .agg(count("*").alias("play_count"))
        .withColumn(
            "prior_plays", zeroifnull(F.sum("play_count").over(lookback_window))
        )
        .filter(
            (col("play_count") >= min_plays)
            & (scaled_plays >= min_surge * col("prior_plays"))
        )
        .withColumn("surge", try_divide(scaled_plays, "prior_plays"))
    )


def dropoff_curves(events: DataFrame) -> DataFrame:
    """Count the plays of each track that reached each tenth of its duration."""
    played_ms, duration_ms = (
        col(name).cast("bigint") for name in ("played_ms", "duration_ms")
    )
    curve_points = [
        struct(
            lit(tenth).alias("tenth"),
            count_if(10 * played_ms >= tenth * duration_ms).alias("reached"),
        )
        for tenth in range(1, 11)
    ]
    return (
        events.filter(
            col("track_id").isNotNull() & (duration_ms > 0) & (played_ms >= 0)
        )
        .groupBy("track_id")
        .agg(count("*").alias("play_count"), array(*curve_points).alias("curve"))
        .select("track_id", "play_count", inline("curve"))
        .select("track_id", "tenth", "play_count", "reached")
        .withColumn("reached_share", col("reached") / col("play_count"))
    )
