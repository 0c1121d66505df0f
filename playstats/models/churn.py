"""Listener churn prediction."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, log1p, when

from playstats.functions.numbers import floor_div
from playstats.functions.times import (
    epoch_micros,
    timedelta_to_micros,
    timestamp_literal,
)
from playstats.models import logistic
from playstats.scratch import materialize

_MICROS_PER_DAY = timedelta_to_micros(timedelta(days=1))


def predict_churn(
    plays: DataFrame, cutoff: datetime, horizon_days: int = 4, lookback_days: int = 6
) -> DataFrame:
    """Predict the probability that each listener active before `cutoff` has no plays in the next `horizon_days`.

    The model is trained on a snapshot from one horizon earlier, whose labels are known at the
    cutoff. Later plays are used only to compute `churned`, the ground truth for evaluation.
    """
    micros_since_cutoff = epoch_micros(col("event_time")) - epoch_micros(
        timestamp_literal(cutoff)
    )
    daily_activity = materialize(
        plays.dropna(subset=["user_id", "event_time"])
        .groupBy(
            "user_id", floor_div(micros_since_cutoff, _MICROS_PER_DAY).alias("day")
        )
        .agg(count("*").alias("plays"), F.max("event_time").alias("last_play_at"))
    )

    def build_snapshot(day_offset: int) -> DataFrame:
        days_ago = day_offset - col("day")
        is_recent = days_ago.between(1, lookback_days)
        snapshot_micros = epoch_micros(
            timestamp_literal(cutoff + timedelta(days=day_offset))
        )
        return (
            daily_activity.groupBy("user_id")
            .agg(
                F.sum(when(days_ago > 0, col("plays"))).alias("prior_plays"),
                F.max(when(days_ago > 0, col("last_play_at"))).alias("last_play_at"),
                (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
                F.sum(when(is_recent, col("plays")).otherwise(0)).alias("recent_plays"),
                count_if(is_recent).alias("recent_days"),
            )
            .filter(col("prior_plays") > 0)
            .withColumn(
                "idle_days",
                (snapshot_micros - epoch_micros(col("last_play_at"))) / _MICROS_PER_DAY,
            )
        )

    features = _build_features(lookback_days)
    model = logistic.fit(build_snapshot(-horizon_days), features, col("churned"))
    probability = logistic.predict_probability(model, features).alias(
        "churn_probability"
    )
    return build_snapshot(0).select(
        "user_id", "prior_plays", "last_play_at", "churned", probability
    )


def _build_features(lookback_days: int) -> list[Column]:
    capped_idle_days = least(col("idle_days"), lit(2.0 * lookback_days))
    return [
        log1p(capped_idle_days),
        log1p("recent_plays"),
        col("recent_days") / lookback_days,
    ]
