"""Hourly play volume forecasts per device."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    sqrt,
    try_divide,
    weekday,
    when,
)

from playstats.functions.times import hour_start, timestamp_literal
from playstats.schemas import DEVICES

_HOUR = timedelta(hours=1)


def count_hourly_plays(plays: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count `actual_plays` per known device and hour from `start` until `end`, filling gaps with zero."""
    hour = hour_start(timestamp_literal(start)) + col("id") * lit(_HOUR)
    hours = plays.sparkSession.range((end - start) // _HOUR, numPartitions=1)
    grid = hours.select(
        explode(lit(list(DEVICES))).alias("device"), hour.alias("hour_start")
    )
    counts = (
        plays.filter(col("device").isin(*DEVICES))
        .groupBy("device", hour_start(col("event_time")).alias("hour_start"))
        .agg(count("*").alias("actual_plays"))
    )
    return grid.join(counts, ["device", "hour_start"], "left").fillna(
        {"actual_plays": 0}
    )


def forecast_plays(
    plays: DataFrame, start: datetime, cutoff: datetime, hours: int = 48
) -> DataFrame:
    """Return forecast and actual plays for the `hours` starting at `cutoff`, using the history since `start`.

    The forecast is an hour-of-day profile, pooled over all devices, times each device's weekday or weekend
    scale factor. Outliers far above the median for their hour of day, such as release spikes, are excluded
    from both. All window functions run on data already aggregated to one row per device and hour.
    """
    is_history = col("hour_start") < timestamp_literal(cutoff)
    hour_of_day_window = Window.partitionBy(F.hour("hour_start"))
    is_baseline = is_history & (
        col("total") <= 2 * col("typical") + 4 * sqrt(col("typical") + 1)
    )

    def estimate_scale(*keys: Column | str) -> Column:
        window = Window.partitionBy(*keys)
        actual, expected = (
            F.sum(when(is_baseline, col(name))).over(window)
            for name in ("actual_plays", "profile")
        )
        return try_divide(actual, expected)

    device_scale = coalesce(
        estimate_scale("device", weekday("hour_start") >= 5), estimate_scale("device")
    )
    return (
        count_hourly_plays(plays, start, cutoff + hours * _HOUR)
        .withColumn(
            "total", F.sum("actual_plays").over(Window.partitionBy("hour_start"))
        )
        .withColumn(
            "typical", median(when(is_history, col("total"))).over(hour_of_day_window)
        )
        .withColumn(
            "profile", avg(when(is_baseline, col("total"))).over(hour_of_day_window)
        )
        .withColumn("forecast_plays", coalesce(col("profile") * device_scale, lit(0.0)))
        .filter(~is_history)
        .select("device", "hour_start", "actual_plays", "forecast_plays")
    )
