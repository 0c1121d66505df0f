"""Clean and enrich typed play events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from playstats.functions.numbers import finite_or_null
from playstats.functions.rates import completion_rate, listen_depth
from playstats.functions.text import hash_columns, is_null_or_empty
from playstats.functions.times import parse_event_time
from playstats.operators.relational import (
    fill_blank_ids,
    first_per_group,
    with_column_computed_once,
)
from playstats.schemas import EVENT_FIELDS


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `event_ts`. Invalid timestamps become null."""
    return with_column_computed_once(
        events, "event_time", parse_event_time(col("event_ts"))
    )


def with_play_date(plays: DataFrame) -> DataFrame:
    """Add `play_date` from `event_time`, dropping plays without an event time."""
    return plays.filter(col("event_time").isNotNull()).withColumn(
        "play_date", to_date("event_time")
    )


def with_completion_rate(events: DataFrame) -> DataFrame:
    """Recompute `completion_rate` from the time played, overwriting the producer's value."""
    return events.withColumn(
        "completion_rate", completion_rate(col("played_ms"), col("duration_ms"))
    )


def with_listen_depth(events: DataFrame) -> DataFrame:
    """Add `listen_depth`, derived from the time played rather than the producer's `skipped` flag."""
    return events.withColumn(
        "listen_depth", listen_depth(col("played_ms"), col("duration_ms"))
    )


def filter_skipped(events: DataFrame) -> DataFrame:
    """Return the events that the producer flagged as skipped."""
    return events.filter(col("skipped"))


def _normalized_event_fields() -> list[Column]:
    """Return the event columns with `completion_rate` normalized: NaN and infinities to null, -0 to 0."""
    rate = (finite_or_null(col("completion_rate")) + 0.0).alias("completion_rate")
    return [
        rate if field == "completion_rate" else col(field) for field in EVENT_FIELDS
    ]


def event_fingerprint() -> Column:
    """Return a content hash that two events share only if all their normalized fields are equal."""
    return hash_columns(*_normalized_event_fields())


def fill_event_ids(events: DataFrame) -> DataFrame:
    """Fill missing event ids from a content hash, so duplicates and reruns get the same id.

    Adds `sent_id` (the original id) and `id_generated`.
    """
    filled = fill_blank_ids(
        events.withColumns(
            {
                "sent_id": col("event_id"),
                "id_generated": is_null_or_empty(col("event_id")),
            }
        ),
        given="sent_id",
        filled="event_id",
        digest=event_fingerprint(),
    )
    return filled.select(*events.columns, "sent_id", "id_generated")


def dedupe_events(
    events: DataFrame,
    order: Sequence[Column | str] | None = None,
    keep_unidentified: bool = True,
) -> DataFrame:
    """Deduplicate by `event_id`, keeping the first row per id and all null-id rows, which cannot be matched.

    By default, rows are ordered by load time, with ties broken by the event fields in ascending order.
    Keeping null-id rows requires a second scan of `events`; set `keep_unidentified` to False to drop them.
    """
    if order is None:
        rate = col("completion_rate")
        order = [
            "consumed_at",
            *(field.asc_nulls_last() for field in [*_normalized_event_fields(), rate]),
        ]
    has_id = col("event_id").isNotNull()
    deduplicated = first_per_group(events.filter(has_id), ["event_id"], order)
    return (
        deduplicated.unionByName(events.filter(~has_id))
        if keep_unidentified
        else deduplicated
    )
