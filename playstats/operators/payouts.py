"""Revenue allocation to artists based on billable plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playstats.functions.numbers import truncating_div
from playstats.functions.rates import EARLY_SKIP_MS
from playstats.operators.events import dedupe_events
from playstats.scratch import materialize

# Listener shares use fixed-point arithmetic (billionths), so payouts do not depend on row order.
_SHARE_SCALE = 10**9


def payout_shares(events: DataFrame) -> DataFrame:
    """Compute each artist's revenue share under the pro-rata and user-centric models. Each model's shares sum to 1.

    Plays are deduplicated by event id, and are billable if they have a listener and an artist and exceed the early
    skip threshold. `pro_rata_share` weights all billable plays equally, so one high-volume account can skew payouts.
    `listener_share` weights all listeners equally and splits each listener's share in proportion to their plays.
    """
    billable = (
        dedupe_events(events)
        .dropna(subset=["user_id", "artist_id"])
        .filter(col("played_ms") > EARLY_SKIP_MS)
    )
    play_counts = materialize(
        billable.groupBy("user_id", "artist_id").agg(count("*").alias("plays"))
    )
    listeners = materialize(
        play_counts.groupBy("user_id").agg(F.sum("plays").alias("own_plays"))
    )
    total_plays, total_listeners = (
        listeners.agg(expr).scalar() for expr in (F.sum("own_plays"), count("*"))
    )
    return (
        play_counts.join(listeners, "user_id")
        .groupBy("artist_id")
        .agg(
            F.sum("plays").alias("billable_plays"),
            count("*").alias("listeners"),
            F.sum(
                truncating_div(
                    col("plays").cast("decimal(19, 0)") * _SHARE_SCALE, col("own_plays")
                )
            ).alias("listener_parts"),
        )
        .withColumn("pro_rata_share", col("billable_plays") / total_plays)
        .withColumn(
            "listener_share", col("listener_parts") / _SHARE_SCALE / total_listeners
        )
        .drop("listener_parts")
    )
