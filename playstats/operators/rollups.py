"""Event-time rollups for both batch DataFrames and watermarked streams."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count_if,
    desc,
    hll_sketch_estimate,
    struct,
    try_divide,
    zeroifnull,
)

from playstats.functions.rates import (
    EARLY_SKIP_MS,
    mean_rate,
    rate_sum_aggregates,
    rounded_ratio,
)
from playstats.functions.times import format_interval, time_bucket_index
from playstats.operators.relational import ascending, join_null_safe, top_per_group
from playstats.operators.sketches import listener_sketch

WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=2)

ARTIST_KEYS = ("artist_id", "artist_name")
TRACK_KEYS = ("track_id", "track_name", "artist_name")
DEVICE_KEYS = ("device", "country")


def event_window(
    duration: timedelta = WINDOW, slide: timedelta | None = None
) -> Column:
    """Return epoch-aligned, start-inclusive windows over `event_time`. Rows with a null event time are dropped."""
    return F.window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )


def window_bounds() -> list[Column]:
    """Return the start and end of the `window` struct as top-level columns."""
    return [
        col(f"window.{bound}").cast("timestamp_ntz").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


@dataclass(frozen=True)
class Rollup:
    """A two-stage aggregation by window and `keys` with exact distinct listener counts.

    Plays are pre-aggregated per group and listener, and the partial aggregates are then merged per group. This
    avoids skew by spreading a popular artist across tasks and state rows by listener. A stream needs state only
    for the first stage, because all partial aggregates of a window are emitted in the same micro-batch.

    `sums` returns count and sum expressions over the event fields in `inputs`. `measures` returns the output
    columns derived from those aggregates and `unique_listeners`.
    """

    keys: Sequence[str]
    inputs: Sequence[str]
    sums: Callable[[], dict[str, Column]]
    measures: Callable[[], list[Column | str]]

    @property
    def fields(self) -> list[str]:
        """The event fields that the rollup reads, excluding the event time."""
        return [*self.keys, "user_id", *self.inputs]

    def tally(self, plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
        """Compute partial aggregates by window, grouping keys and listener."""
        agg_exprs = (expr.alias(name) for name, expr in self.sums().items())
        return plays.groupBy(event_window(window), *self.keys, "user_id").agg(
            *agg_exprs
        )

    def combine(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge per-listener partial aggregates into the final rollup rows."""
        agg_exprs = (
            F.sum(name).alias(name)
            for name in partial_aggs.drop("window", *self.keys, "user_id").columns
        )
        totals = partial_aggs.groupBy("window", *self.keys).agg(
            F.count("user_id").alias("unique_listeners"), *agg_exprs
        )
        return totals.select(*window_bounds(), *self.keys, *self.measures())

    def of(self, plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
        """Apply both aggregation stages to `plays`."""
        return self.combine(self.tally(plays, window))


def _play_sums() -> dict[str, Column]:
    return {
        "play_count": F.count("*"),
        "skip_count": count_if("skipped"),
        **rate_sum_aggregates(col("completion_rate")),
    }


def _play_measures() -> list[Column | str]:
    return [
        "play_count",
        "unique_listeners",
        mean_rate().alias("avg_completion_rate"),
        "skip_count",
    ]


def _skip_sums() -> dict[str, Column]:
    return {
        "skip_count": F.count("*"),
        "early_skips": count_if(col("played_ms") <= EARLY_SKIP_MS),
        "timed_skips": F.count("played_ms"),
        "played_sum": F.sum("played_ms"),
    }


def _skip_measures() -> list[Column | str]:
    avg_played_ms = try_divide("played_sum", "timed_skips")
    return [
        "skip_count",
        "unique_listeners",
        "early_skips",
        avg_played_ms.alias("avg_played_ms"),
    ]


def _skip_rate() -> Column:
    return rounded_ratio(col("skip_count"), col("play_count")).alias("skip_rate")


BY_ARTIST = Rollup(
    ARTIST_KEYS,
    ("skipped", "completion_rate"),
    _play_sums,
    lambda: [*_play_measures(), _skip_rate()],
)
BY_TRACK = Rollup(
    TRACK_KEYS, ("skipped", "completion_rate"), _play_sums, _play_measures
)
BY_DEVICE = Rollup(
    DEVICE_KEYS,
    inputs=(),
    sums=lambda: {"play_count": F.count("*")},
    measures=lambda: ["play_count", col("unique_listeners").alias("unique_users")],
)
# Assumes every input row is a skip. Reports skips, distinct listeners, early skips and mean time played.
SKIPS_BY_TRACK = Rollup(("track_id",), ("played_ms",), _skip_sums, _skip_measures)


def artist_plays(plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Aggregate plays, listeners, mean completion rate, skips and skip rate per window and artist."""
    return BY_ARTIST.of(plays, window)


def track_plays(plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Aggregate plays, listeners, mean completion rate and skips per window and track."""
    return BY_TRACK.of(plays, window)


def device_stats(plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Count plays and distinct users per window, device and country."""
    return BY_DEVICE.of(plays, window)


def with_skip_rate(rollup: DataFrame) -> DataFrame:
    """Add `skip_rate` to rows with `skip_count` and `play_count`."""
    return rollup.select("*", _skip_rate())


def track_play_counts(plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Count plays per window and track. Without listener counts, this needs only one shuffle and far less state."""
    counts = plays.groupBy(event_window(window), *TRACK_KEYS).agg(
        F.count("*").alias("play_count")
    )
    return counts.select(*window_bounds(), *TRACK_KEYS, "play_count")


def sliding_skip_rates(
    plays: DataFrame,
    duration: timedelta = timedelta(minutes=15),
    slide: timedelta = WINDOW,
) -> DataFrame:
    """Aggregate plays, skips and skip rate per track over sliding windows."""
    counts = plays.groupBy(event_window(duration, slide), "track_id").agg(
        F.count("*").alias("play_count"), count_if("skipped").alias("skip_count")
    )
    return counts.select(
        *window_bounds(), "track_id", "play_count", "skip_count", _skip_rate()
    )


def approx_artist_listeners(plays: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Count plays and estimate distinct listeners per window and artist, using a bounded HLL sketch per group."""
    estimates = plays.groupBy(event_window(window), *ARTIST_KEYS).agg(
        F.count("*").alias("play_count"),
        hll_sketch_estimate(listener_sketch()).alias("approx_listeners"),
    )
    return estimates.select(
        *window_bounds(), *ARTIST_KEYS, "play_count", "approx_listeners"
    )


def top_tracks_per_window(track_rollup: DataFrame, count: int = 10) -> DataFrame:
    """Return the most played tracks in each window, ranked in `track_rank`."""
    order_by = [desc("play_count"), *ascending(*TRACK_KEYS)]
    return top_per_group(track_rollup, ["window_start"], order_by, count, "track_rank")


def stream_losses(streamed: DataFrame, replayed: DataFrame) -> DataFrame:
    """Reconcile a stored artist rollup with a replay of its messages, returning mismatched windows and losses."""
    keys = ["window_start", "window_end", *ARTIST_KEYS]
    measures = struct(*replayed.drop(*keys).columns)
    combined = streamed.select(*keys, measures.alias("streamed")).unionByName(
        replayed.select(*keys, measures.alias("replayed")), allowMissingColumns=True
    )
    comparison = combined.groupBy(*keys).agg(
        *(F.max(source).alias(source) for source in ("streamed", "replayed"))
    )

    def sum_measure(source: str, measure: str) -> Column:
        return zeroifnull(F.sum(col(source)[measure]))

    loss_measures = {
        "lost_plays": "play_count",
        "lost_listeners": "unique_listeners",
        "lost_skips": "skip_count",
    }
    window_diffs = comparison.groupBy("window_start", "window_end").agg(
        *(
            sum_measure(source, "play_count").alias(f"{source}_plays")
            for source in ("streamed", "replayed")
        ),
        *(
            (sum_measure("replayed", measure) - sum_measure("streamed", measure)).alias(
                name
            )
            for name, measure in loss_measures.items()
        ),
        count_if(col("streamed").isNull()).alias("missing_rows"),
        count_if(col("streamed") != col("replayed")).alias("changed_rows"),
        bool_and(col("streamed").eqNullSafe(col("replayed"))).alias("agrees"),
    )
    return window_diffs.filter(~col("agrees")).drop("agrees")


def get_latest_rows(artist_rollup: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` artist rollup rows with the latest windows."""
    return artist_rollup.orderBy(desc("window_start"), *ascending(*ARTIST_KEYS)).limit(
        count
    )


def get_most_played_rows(track_rollup: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` track rollup rows with the most plays."""
    return track_rollup.orderBy(
        desc("play_count"), *ascending("window_start", *TRACK_KEYS)
    ).limit(count)


def latest_artist_plays(
    plays: DataFrame, count: int = 10, window: timedelta = WINDOW
) -> DataFrame:
    """Return the latest artist rollup rows. They fall in the last `count` windows, so only those are aggregated."""
    bucket = time_bucket_index(col("event_time"), window)
    latest_buckets = (
        plays.select(bucket.alias("slot")).distinct().orderBy(desc("slot")).limit(count)
    )
    return get_latest_rows(
        artist_plays(
            plays.filter(bucket >= latest_buckets.agg(F.min("slot")).scalar()), window
        ),
        count,
    )


def top_track_plays(
    plays: DataFrame, count: int = 10, window: timedelta = WINDOW
) -> DataFrame:
    """Return the top track rollup rows by play count, counting distinct listeners only for those groups."""
    top_groups = broadcast(
        get_most_played_rows(track_play_counts(plays, window), count).select(
            "window_start", *TRACK_KEYS
        )
    )
    return get_most_played_rows(
        track_plays(plays_in_groups(plays, top_groups, window), window), count
    )


def plays_in_groups(
    plays: DataFrame, groups: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return the plays that match a row of `groups`, whose columns are `window_start` and a rollup's keys."""
    windowed_plays = plays.withColumn("window_start", event_window(window)["start"])
    return join_null_safe(windowed_plays, groups, groups.columns, "left_semi").select(
        *plays.columns
    )
