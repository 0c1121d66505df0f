"""Idempotent batch loads that keep warehouse tables up to date."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unhex,
    when,
)

from playstats.functions.numbers import positive_part
from playstats.functions.times import time_bucket_start, in_time_range
from playstats.operators import catalog, charts, facts, rollups
from playstats.operators.events import (
    event_fingerprint,
    with_event_time,
    with_play_date,
)
from playstats.operators.payloads import decode_events, decode_plays, validate_events
from playstats.operators.relational import join_null_safe
from playstats.schemas import ADDED_FIELDS, AddedField
from playstats.scratch import materialize, materialized
from playstats.session import run_concurrently
from playstats.sources import tables
from playstats.sources.base_warehouse import TableData, Warehouse

logger = logging.getLogger(__name__)

ROLLUPS = {
    tables.AGG_ARTIST_PLAYS: rollups.BY_ARTIST,
    tables.AGG_TRACK_PLAYS: rollups.BY_TRACK,
    tables.AGG_DEVICE_STATS: rollups.BY_DEVICE,
}


def append_rollups(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
    """Append the artist, track and device rollups of a batch of plays to their tables."""

    def append_rollup(table: tables.Table) -> None:
        warehouse.append(table, table.clustered(ROLLUPS[table].of(plays)), load_id)

    run_concurrently(plays.sparkSession, append_rollup, ROLLUPS)


def rebuild_rollups(
    warehouse: Warehouse,
    raw_df: DataFrame,
    end: datetime | None = None,
    window: timedelta = rollups.WINDOW,
) -> None:
    """Rebuild the three rollup tables from raw payloads, decoding each payload once.

    If a streaming job will resume afterwards, `end` must be the start of its first open window, or the
    job would write that window a second time.
    """

    def overwrite_rollup(table: tables.Table) -> None:
        warehouse.replace(table, ROLLUPS[table].of(plays, window))

    with materialized(_prepare_rollup_input(raw_df, None, end, window)) as plays:
        run_concurrently(raw_df.sparkSession, overwrite_rollup, ROLLUPS)


def backfill_rollups(
    warehouse: Warehouse,
    raw_df: DataFrame,
    start: datetime,
    end: datetime,
    window: timedelta = rollups.WINDOW,
) -> None:
    """Recompute the windows starting in [`start`, `end`) to include late or missed events.

    All existing rows for those windows are overwritten, including stale and duplicate rows. Other windows
    are unchanged. `raw_df` is scanned in full, since an event can arrive at any time.
    """

    def overwrite_windows(table: tables.Table) -> None:
        warehouse.replace_windows(table, ROLLUPS[table].of(plays, window), start, end)

    with materialized(_prepare_rollup_input(raw_df, start, end, window)) as plays:
        run_concurrently(raw_df.sparkSession, overwrite_windows, ROLLUPS)


def _prepare_rollup_input(
    raw_df: DataFrame, start: datetime | None, end: datetime | None, window: timedelta
) -> DataFrame:
    """Decode the columns the rollups need, filtering by window start so that no window is partially included."""
    fields = sorted({field for rollup in ROLLUPS.values() for field in rollup.fields})
    plays = decode_plays(raw_df, "raw_data", fields).select("event_time", *fields)
    return plays.filter(
        in_time_range(time_bucket_start(col("event_time"), window), start, end)
    )


def validate_and_load_messages(
    warehouse: Warehouse, messages: DataFrame, added_fields: Sequence[AddedField] = ()
) -> None:
    """Overwrite the valid events and rejected messages tables, validating each payload once."""
    is_rejected = col("reject_reason").isNotNull()
    routes = {
        tables.VALID_EVENTS.widened(added_fields): ~is_rejected,
        tables.REJECTED_MESSAGES: is_rejected,
    }
    warehouse.distribute(validate_events(messages, added_fields), routes)


def reprocess_quarantined_messages(
    warehouse: Warehouse, added_fields: Sequence[AddedField] = ADDED_FIELDS
) -> None:
    """Revalidate quarantined messages against the schema extended with `added_fields`.

    Messages that now pass move to the valid events table, whose existing rows are not rewritten. They are
    removed from quarantine only after being written, and never written twice, so an interrupted run is safe to retry.
    """
    valid_table = tables.VALID_EVENTS.widened(added_fields)
    quarantine = tables.REJECTED_MESSAGES
    is_rejected = col("reject_reason").isNotNull()
    join_keys = ["partition_id", "msg_offset"]
    with materialized(
        validate_events(warehouse.read(quarantine).drop("reject_reason"), added_fields)
    ) as validated:
        warehouse.append(
            valid_table,
            join_null_safe(
                validated.filter(~is_rejected),
                warehouse.read(valid_table),
                join_keys,
                "left_anti",
            ),
        )
        warehouse.replace(quarantine, validated.filter(is_rejected))


def build_play_facts(
    warehouse: Warehouse, events: DataFrame, entries: DataFrame
) -> None:
    """Rebuild the track history and play facts, and publish both only if they pass validation.

    Events without an id or a timestamp are written to a quarantine table with the rejection reason.
    """

    def validate(staged: TableData) -> None:
        facts.validate_facts(staged[tables.PLAY_FACTS], staged[tables.TRACK_HISTORY])

    plays = with_event_time(events)
    with materialized(catalog.build_track_history(entries)) as track_history:
        table_data = {
            tables.TRACK_HISTORY: track_history,
            tables.PLAY_FACTS: facts.play_facts(plays, track_history),
        }
        warehouse.replace_if_sound(table_data, validate)
    invalid_plays = plays.withColumn("reason", facts.invalid_play_reason()).filter(
        col("reason").isNotNull()
    )
    warehouse.replace(tables.SET_ASIDE_PLAYS, invalid_plays)


def refresh_catalog(warehouse: Warehouse, entries: DataFrame) -> None:
    """Overwrite the track catalog with the first root's latest snapshot, conformed and weighted."""
    [snapshot] = catalog.get_latest_snapshots(entries)
    conformed = catalog.conform_entries(catalog.get_snapshot_entries(entries, snapshot))
    warehouse.replace(
        tables.TRACK_CATALOG, catalog.with_track_ids(catalog.with_weights(conformed))
    )
    logger.info(
        "Loaded %d tracks from %s",
        warehouse.read(tables.TRACK_CATALOG).count(),
        snapshot,
    )


def upsert_chart_tracks(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the tracks from new chart responses into the chart tracks table."""
    warehouse.create(tables.CHART_TRACKS)
    existing = warehouse.read(tables.CHART_TRACKS)
    warehouse.replace(
        tables.CHART_TRACKS,
        charts.merge_chart_tracks(existing, charts.parse_chart_entries(responses)),
    )


def merge_plays(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Upsert rows of `payload` text and `arrived_at` into the staging table, keeping one row per event.

    Deduplication keeps the latest arrival and breaks ties by the greatest payload, so the result is
    independent of load order. Payloads without an event id are written to a quarantine table.
    """
    staging = tables.STAGED_PLAYS
    quarantine = tables.UNIDENTIFIED_PAYLOADS
    is_first_load = not warehouse.exists(staging)
    quarantine_existed = warehouse.exists(quarantine)
    warehouse.create(staging)
    warehouse.create(quarantine)
    flagged = decode_events(payloads, "payload", ["event_id"]).withColumn(
        "identified", col("event_id").isNotNull()
    )
    has_event_id = col("identified")
    arrived_at = col("arrived_at")
    with materialized(flagged, split_by="identified") as batch:
        rejected = quarantine.conform(batch.filter(~has_event_id))
        if quarantine_existed:
            already_quarantined = warehouse.read(
                quarantine, quarantine.split.among(quarantine.with_split(rejected))
            )
            rejected = rejected.exceptAll(already_quarantined)
        warehouse.append(quarantine, rejected)

        audit_columns = {"first_seen": arrived_at, "last_seen": arrived_at}
        incoming = (
            batch.filter(has_event_id)
            .withColumns(audit_columns)
            .drop("arrived_at", "identified")
        )
        incoming_ids = incoming.select("event_id").distinct()
        # Scan the keys once to find the date partitions with matching events, then read payloads from only those.
        matched = warehouse.read(staging).join(incoming_ids, "event_id", "left_semi")
        partition_filter = (
            lit(False)
            if is_first_load
            else staging.split.among(staging.with_split(matched))
        )
        merged = _deduplicate_copies(
            warehouse.read(staging, partition_filter)
            .select(*incoming.columns)
            .unionByName(incoming)
        )
        # Decode after the last shuffle to avoid shuffling both the raw payload and its parsed fields.
        warehouse.upsert_splits(
            staging,
            decode_plays(staging.clustered(merged), "payload"),
            partition_filter,
        )


def _deduplicate_copies(payloads: DataFrame) -> DataFrame:
    return (
        payloads.groupBy("event_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct("last_seen", "payload")).alias("latest"),
        )
        .select("event_id", "first_seen", "latest.*")
    )


def load_daily_artists(warehouse: Warehouse, events: DataFrame) -> None:
    """Incrementally load events into the daily artist mart, rebuilding only the affected date partitions.

    Distinct counts are not additive, so the underlying events are stored in a date-partitioned detail table
    with only the required columns. A digest of all event fields deduplicates against earlier loads.
    """
    detail_table = tables.DISTINCT_PLAYS
    warehouse.create(detail_table)
    plays = with_play_date(with_event_time(events)).withColumn(
        "digest", unhex(event_fingerprint())
    )
    with materialized(detail_table.conform(plays).distinct()) as incoming:
        partition_filter = detail_table.split.among(incoming)
        new_plays = incoming.join(
            warehouse.read(detail_table, partition_filter), "digest", "left_anti"
        )
        warehouse.append(detail_table, detail_table.clustered(new_plays))
    daily_stats = (
        warehouse.read(detail_table, partition_filter)
        .groupBy("play_date", "artist_id")
        .agg(
            count("*").alias("play_count"),
            count_distinct("user_id").alias("unique_listeners"),
            count_distinct("track_id").alias("unique_tracks"),
            count_if("skipped").alias("skip_count"),
            F.sum(positive_part(col("played_ms"))).alias("listened_ms"),
        )
    )
    warehouse.replace_splits(tables.DAILY_ARTISTS, daily_stats)


def is_late(
    window: timedelta = rollups.WINDOW, lateness: timedelta = rollups.ALLOWED_LATENESS
) -> Column:
    """Return whether a play was loaded more than `lateness` after the end of its window."""
    return col("consumed_at") > time_bucket_start(col("event_time"), window) + lit(
        window + lateness
    )


def correct_artist_rollup(
    warehouse: Warehouse, plays: DataFrame, late_filter: Column
) -> DataFrame:
    """Recompute and upsert the groups with a play matching `late_filter`, and return their old and new values.

    A listener may have both on-time and late plays, so those groups are recomputed from all their `plays`.
    """
    table = tables.AGG_ARTIST_PLAYS
    warehouse.create(table)
    windowed_plays = plays.withColumn("window_start", rollups.event_window()["start"])
    affected_groups = materialize(
        windowed_plays.filter(late_filter).select(*table.key).distinct()
    )
    partition_filter = table.split.among(table.with_split(affected_groups))

    corrected = rollups.artist_plays(rollups.plays_in_groups(plays, affected_groups))
    existing = warehouse.read(table, partition_filter).select(
        *table.key,
        col("play_count").alias("old_play_count"),
        col("unique_listeners").alias("old_unique_listeners"),
    )
    changes = materialize(join_null_safe(corrected, existing, table.key, "left"))
    warehouse.upsert(table, changes, partition_filter)
    return changes.select(
        *table.key,
        when(col("old_play_count").isNull(), "inserted")
        .otherwise("updated")
        .alias("change_kind"),
        *(
            "old_play_count",
            "old_unique_listeners",
            "play_count",
            "unique_listeners",
            "skip_count",
        ),
    )
