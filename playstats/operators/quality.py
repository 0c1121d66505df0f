"""Data quality checks for payloads, typed play events and stored rollups."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from playstats.functions.numbers import finite_or_null
from playstats.functions.rates import completion_rate, is_full_listen
from playstats.functions.text import is_null_or_empty
from playstats.functions.times import hour_start
from playstats.operators.events import with_event_time
from playstats.operators.payloads import missing_keys, payload_keys, unknown_keys
from playstats.operators.relational import with_column_computed_once
from playstats.schemas import DEVICES
from playstats.scratch import materialize


def find_rate_mismatches(events: DataFrame) -> DataFrame:
    """Return the events whose reported completion rate or skip flag is inconsistent with the time played."""
    played_ms = col("played_ms")
    duration_ms = col("duration_ms")
    skip_mismatch = (duration_ms > 0) & (
        col("skipped") == is_full_listen(played_ms, duration_ms)
    )
    return (
        events.withColumn("sent_rate", finite_or_null(col("completion_rate")))
        .withColumn("fresh_rate", completion_rate(played_ms, duration_ms))
        .withColumn("rate_differs", ~col("sent_rate").eqNullSafe(col("fresh_rate")))
        .withColumn("skip_differs", skip_mismatch.eqNullSafe(True))
        .filter("rate_differs or skip_differs")
    )


def quality_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per check of required values, uniqueness, accepted values, ranges and referential integrity.

    All checks share one pass over the events, except uniqueness, which scans and shuffles only the ids.
    """
    played_ms = col("played_ms")
    duration_ms = col("duration_ms")
    violations = {
        **{
            f"{name}_missing": is_null_or_empty(col(name))
            for name in ("event_id", "user_id", "track_id", "artist_id")
        },
        "event_time_missing": col("event_time").isNull(),
        "device_unknown": _not_true(col("device").isin(*DEVICES)),
        "country_malformed": _not_true(col("country").rlike(r"\A[A-Z]{2}\z")),
        "duration_invalid": _not_true(duration_ms > 0),
        "played_out_of_range": _not_true(played_ms >= 0) | (played_ms > duration_ms),
    }
    id_counts = events.groupBy("event_id").count()
    is_duplicate = col("event_id").isNotNull() & (col("count") > 1)
    catalog_tracks = catalog.select("track_id", lit(True).alias("listed"))
    violation_aggregates = (
        count_if(condition).alias(name) for name, condition in violations.items()
    )
    track_counts = (
        with_event_time(events)
        .groupBy("track_id")
        .agg(F.count("*").alias("count"), *violation_aggregates)
    )
    unmatched_count = when(
        col("track_id").isNotNull() & col("listed").isNull(), col("count")
    )
    failure_counts = {name: col(name) for name in violations} | {
        "track_not_in_catalog": unmatched_count
    }
    report = _sum_failures(
        track_counts.join(catalog_tracks, "track_id", "left"), failure_counts
    )
    return report.unionByName(
        _count_violations(id_counts, {"event_id_repeated": is_duplicate})
    )


def rollup_report(rollup: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per check of a stored rollup: key uniqueness, count consistency and rate ranges."""
    listeners_col = (
        "unique_listeners" if "unique_listeners" in rollup.columns else "unique_users"
    )
    violations = {"listeners_exceed_plays": col(listeners_col) > col("play_count")}
    if "skip_count" in rollup.columns:
        violations["skips_exceed_plays"] = col("skip_count") > col("play_count")
    if "avg_completion_rate" in rollup.columns:
        violations["completion_out_of_range"] = ~col("avg_completion_rate").between(
            0, 1
        )
    uniqueness_report = _count_violations(
        rollup.groupBy(*key_cols).count(), {"key_repeated": col("count") > 1}
    )
    return uniqueness_report.unionByName(
        _count_violations(rollup.withColumn("count", lit(1)), violations)
    )


def window_total_report(rollups: Mapping[str, DataFrame]) -> DataFrame:
    """Return one reconciliation check per rollup, which fails for each window where another rollup has more plays.

    Rollups of the same events must agree, so a failure means a batch is missing from this one or duplicated in another.
    """
    play_counts = (
        df.select("window_start", col("play_count").alias(name))
        for name, df in rollups.items()
    )
    window_totals = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            play_counts,
        )
        .groupBy("window_start")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in rollups),
            lit(1).alias("count"),
        )
    )
    violations = {name: col(name) < array_max(array(*rollups)) for name in rollups}
    report = _count_violations(window_totals, violations).withColumnRenamed(
        "check_name", "table_name"
    )
    return report.withColumn("check_name", lit("window_total_short"))


def _not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _count_violations(groups: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Return one row per violation condition, counted in one pass over groups that each represent `count` rows."""
    return _sum_failures(
        groups,
        {name: when(condition, col("count")) for name, condition in violations.items()},
    )


def _sum_failures(groups: DataFrame, failure_counts: Mapping[str, Column]) -> DataFrame:
    """Return one row per check, summing the failure counts of groups that each represent `count` rows."""
    failure_sums = (
        zeroifnull(F.sum(count)).alias(name) for name, count in failure_counts.items()
    )
    totals = groups.agg(zeroifnull(F.sum("count")).alias("checked_rows"), *failure_sums)
    unpivoted = totals.unpivot(
        "checked_rows", list(failure_counts), "check_name", "failed_rows"
    )
    return unpivoted.select(
        "check_name",
        "checked_rows",
        "failed_rows",
        (col("failed_rows") == 0).alias("passed"),
    )


def rejection_causes(messages: DataFrame) -> DataFrame:
    """Count validated or quarantined messages that have a `reject_reason` by log hour, cause and payload key.

    A message counts once for each missing or unknown key. The partition and offset of the first
    message in each group are included, so that it can be looked up.
    """

    def tag_keys(cause: str, keys: Column) -> Column:
        return transform(
            keys, lambda key: struct(lit(cause).alias("cause"), key.alias("key_name"))
        )

    keys = col("keys")
    key_causes = concat(
        tag_keys("missing_key", missing_keys(keys)),
        tag_keys("unknown_key", unknown_keys(keys)),
    )
    non_object_causes = tag_keys("not_object", array(lit(None).cast("string")))
    first_message = F.min(struct("logged_at", "partition_id", "msg_offset"))
    return (
        with_column_computed_once(
            messages.filter(col("reject_reason").isNotNull()), "keys", payload_keys()
        )
        .select(
            "*",
            inline(
                when(col("reject_reason") == "not_object", non_object_causes).otherwise(
                    key_causes
                )
            ),
        )
        .groupBy(hour_start(col("logged_at")).alias("log_hour"), "cause", "key_name")
        .agg(
            F.count("*").alias("messages"),
            first_message["partition_id"].alias("first_partition"),
            first_message["msg_offset"].alias("first_offset"),
        )
    )


def artist_name_variants(events: DataFrame) -> DataFrame:
    """Return all name variants for artist ids that have several, with the most frequent as `canonical_name`."""
    name_counts = materialize(
        events.dropna(subset=["artist_id", "artist_name"])
        .groupBy("artist_id", "artist_name")
        .agg(F.count("*").alias("play_count"))
    )
    most_frequent_name = F.min(struct(-col("play_count"), "artist_name"))["artist_name"]
    ambiguous_artists = (
        name_counts.groupBy("artist_id")
        .agg(
            most_frequent_name.alias("canonical_name"), F.count("*").alias("spellings")
        )
        .filter(col("spellings") > 1)
    )
    return name_counts.join(materialize(ambiguous_artists), "artist_id")
