"""Enrichment of player reports into play events, and routing of those events to topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from playstats.functions.text import stable_uuid
from playstats.functions.times import format_iso_timestamp
from playstats.operators.catalog import DETAIL_DEFAULTS
from playstats.operators.events import with_completion_rate
from playstats.operators.payloads import DEFAULT_SOURCE, encode_events
from playstats.schemas import PLAY_TOPIC, SKIP_TOPIC, TRACK_DETAILS
from playstats.scratch import materialize


def enrich_listens(
    listens: DataFrame, catalog: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Add track details, a `matched` flag and the completion rate to a batch or stream of player reports.

    Tracks missing from the catalog get the default details. The catalog must be unique by `track_id`.
    It is materialized first, so streams do not recompute it for every micro-batch, and Spark broadcasts it
    only if its measured size allows. If `buckets` is set, it is also cached in that many partitions, sorted
    by track, so that a long-running stream does not shuffle a large catalog for every micro-batch.
    """
    track_details = materialize(
        catalog.select("track_id", lit(True).alias("matched"), *TRACK_DETAILS)
    )
    if buckets:
        track_details = (
            track_details.repartition(buckets, "track_id")
            .sortWithinPartitions("track_id")
            .persist()
        )
    defaults = DETAIL_DEFAULTS | {"matched": False}
    return with_completion_rate(
        listens.join(track_details, "track_id", "left").fillna(defaults)
    )


def events_from_listens(
    listens: DataFrame, catalog: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Build a full play event for each report. Event ids are derived from `listen_id`, so they are stable across reruns."""
    return enrich_listens(listens, catalog, buckets).withColumns(
        {
            "event_id": stable_uuid("listen_id"),
            "event_ts": format_iso_timestamp(col("played_at")),
            "source": lit(DEFAULT_SOURCE),
        }
    )


def route_events(events: DataFrame, sequence_col: str) -> DataFrame:
    """Build one message per event for the play topic, plus a copy for the skip topic if the play was skipped.

    `sequence_col` defines the order of each listener's messages.
    """
    topics = when(col("skipped"), lit([PLAY_TOPIC, SKIP_TOPIC])).otherwise(
        lit([PLAY_TOPIC])
    )
    return encode_events(events).select(
        explode(topics).alias("topic"),
        "msg_key",
        "msg_value",
        col(sequence_col).alias("sequence"),
    )
