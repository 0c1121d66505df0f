"""The play fact table: one row per event, joined to the catalog version in effect on its play date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from playstats.operators.events import dedupe_events, with_play_date
from playstats.operators.relational import ascending
from playstats.schemas import EVENT_FIELDS, TRACK_DETAILS

_PLAY_COLUMNS = (
    "event_id",
    "play_date",
    "event_time",
    "user_id",
    "track_id",
    "played_ms",
    "skipped",
    "device",
    "country",
)
# The tie-breakers used by `dedupe_events`, except the last two, which do not affect the fact row.
_TIE_BREAKERS = [
    field for field in EVENT_FIELDS if field not in ("source", "completion_rate")
]


def invalid_play_reason() -> Column:
    """Return the rejection reason for a play with no event id or event time, or null for a valid play."""
    return when(col("event_id").isNull(), "no_event_id").when(
        col("event_time").isNull(), "no_event_time"
    )


def play_facts(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Join the first loaded row of each valid event to the track version in effect on its play date.

    Snapshots are named by date. Track details are null if the track is missing from the effective snapshot.
    """
    valid_plays = plays.filter(invalid_play_reason().isNull())
    order = ["consumed_at", *ascending(*_TIE_BREAKERS)]
    deduplicated = with_play_date(
        dedupe_events(valid_plays, order, keep_unidentified=False)
    ).select(*_PLAY_COLUMNS)
    play_date = col("play_date").cast("string")
    is_effective = (play_date >= col("valid_from")) & (
        col("valid_to").isNull() | (play_date < col("valid_to"))
    )
    versions = versions.withColumnRenamed("track_id", "listed_id")
    facts = deduplicated.join(
        versions, (col("track_id") == col("listed_id")) & is_effective, "left"
    )
    return facts.select(*_PLAY_COLUMNS, "valid_from", *TRACK_DETAILS)


def validate_facts(facts: DataFrame, versions: DataFrame) -> None:
    """Raise ValueError if event ids are duplicated or a fact references a missing track version."""
    if duplicate_count := facts.groupBy("event_id").count().filter("count > 1").count():
        raise ValueError(f"{duplicate_count} event ids have more than one fact")
    join_keys = ["track_id", "valid_from"]
    if (
        missing_count := facts.select(*join_keys)
        .dropna()
        .distinct()
        .join(versions, join_keys, "left_anti")
        .count()
    ):
        raise ValueError(
            f"Facts refer to {missing_count} track versions that do not exist"
        )
