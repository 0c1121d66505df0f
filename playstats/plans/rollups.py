"""Batch rollups of the play history, and the loads that keep their tables up to date."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstats import loads
from playstats.functions.times import time_range_conditions, time_bucket_start
from playstats.operators import events, listeners, rollups
from playstats.operators.payloads import decode_events
from playstats.operators.rollups import WINDOW
from playstats.plans.workspace import Workspace
from playstats.schemas import PLAY_EVENT
from playstats.sources import tables
from playstats.sources.warehouse import WarehouseReader, open_warehouse

# Row count and top row per table and window. min(struct(...)) orders by plays descending, then keys, nulls last.
_WINDOW_LEADERS_SQL = """
    WITH artists AS (
        SELECT window_start, sum(play_count) AS play_count, count(*) AS artist_rows,
               min(struct(-play_count, artist_id IS NULL, artist_id, play_count)) AS artist
        FROM streaming.agg_artist_plays GROUP BY window_start
    ), tracks AS (
        SELECT window_start, count(*) AS track_rows,
               min(struct(-play_count, track_id IS NULL, track_id, play_count)) AS track
        FROM streaming.agg_track_plays GROUP BY window_start
    ), devices AS (
        SELECT window_start, count(*) AS device_rows,
               min(struct(-play_count, device IS NULL, device, country IS NULL, country, play_count)) AS place
        FROM streaming.agg_device_stats GROUP BY window_start
    )
    SELECT window_start, play_count, artist_rows, track_rows, device_rows,
           artist.artist_id AS top_artist_id, artist.play_count AS top_artist_plays,
           track.track_id AS top_track_id, track.play_count AS top_track_plays,
           place.device AS top_device, place.country AS top_country, place.play_count AS top_device_country_plays
    FROM artists JOIN tracks USING (window_start) JOIN devices USING (window_start)
"""


def artist_plays(
    spark: SparkSession, data_dir: str, window: timedelta = WINDOW
) -> DataFrame:
    """Aggregate plays, exact distinct listeners, completion rate and skip rate per artist and five-minute window.

    All windows are returned, including late and duplicate events. Events without an event time are excluded.
    Completion rates are averaged as reported, not recomputed.
    """
    return rollups.artist_plays(Workspace(spark, data_dir).plays(), window)


def track_skip_rate(
    spark: SparkSession, data_dir: str, window: timedelta = WINDOW
) -> DataFrame:
    """Aggregate plays, exact distinct listeners, completion rate and skip rate per track and five-minute window.

    The skip flag is used as reported. An event with a null flag counts as a play but not as a skip.
    """
    return rollups.with_skip_rate(
        rollups.track_plays(Workspace(spark, data_dir).plays(), window)
    )


def device_stats(
    spark: SparkSession, data_dir: str, window: timedelta = WINDOW
) -> DataFrame:
    """Count plays and exact distinct users per device, country and five-minute window.

    Values are not normalized, so inconsistent spellings and nulls form separate groups.
    """
    return rollups.device_stats(Workspace(spark, data_dir).plays(), window)


def top_tracks_per_window(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most played tracks in each five-minute window.

    Returns up to `count` rows per window. Ties are broken by track id, title and artist, so ranks are unique.
    """
    ranked = rollups.top_tracks_per_window(
        rollups.track_plays(Workspace(spark, data_dir).plays()), count
    )
    return ranked.select(
        "window_start",
        "window_end",
        "track_rank",
        *rollups.TRACK_KEYS,
        "play_count",
        "unique_listeners",
    )


def latest_artist_rows(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest artist rollup rows as a freshness check.

    `count` limits rows, not windows. Rows within a window are ordered by artist id.
    """
    return rollups.latest_artist_plays(Workspace(spark, data_dir).plays(), count)


def top_track_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the track rollup rows with the highest play counts across all five-minute windows.

    A track can appear for several windows. Ties are broken by earliest window.
    """
    return rollups.top_track_plays(Workspace(spark, data_dir).plays(), count)


def device_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays and exact distinct users by device and country, with non-additive subtotals.

    `grain` distinguishes a subtotal's null device or country from a null in the source data.
    """
    return listeners.device_country_totals(Workspace(spark, data_dir).plays())


def clean_artist_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the play topic before the artist rollup, so retries do not inflate it.

    The earliest logged record per event id is kept, and completion rates are recomputed from the time played.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    loads.validate_and_load_messages(workspace.warehouse, workspace.messages())
    order_columns = ["logged_at", "partition_id", "msg_offset"]
    deduplicated = events.dedupe_events(
        workspace.stored(tables.VALID_EVENTS), order_columns
    )
    workspace.warehouse.replace(
        tables.CLEAN_ARTIST_PLAYS,
        rollups.artist_plays(events.with_event_time(deduplicated)),
    )
    return workspace.stored(tables.CLEAN_ARTIST_PLAYS)


def daily_artist_mart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    second_load: datetime = datetime(2025, 3, 14, 12, 15),
) -> DataFrame:
    """Build the daily artist mart in two incremental loads, rebuilding only the affected days.

    The first load covers events consumed before `second_load`. Events that match on every field are
    deduplicated, even across loads.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    for loaded_in_period in time_range_conditions(col("consumed_at"), [second_load]):
        loads.load_daily_artists(
            workspace.warehouse, workspace.events().filter(loaded_in_period)
        )
    return workspace.stored(tables.DAILY_ARTISTS)


def serve_named_rollups(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    second_load: datetime = datetime(2025, 3, 14, 12, 15),
) -> DataFrame:
    """Append the three rollups to any warehouse backend and query each window's top rows from a separate session.

    `destination` is a warehouse address, by default a new folder of ORC files. Windows from `second_load` onwards
    are loaded after the reader session has opened the warehouse using only that address.
    """
    workspace = Workspace(spark, data_dir)
    destination = destination or f"{workspace.folder('warehouse')}?format=orc"
    warehouse = open_warehouse(spark, destination)
    in_first_load, in_second_load = time_range_conditions(
        time_bucket_start(col("event_time"), WINDOW), [second_load]
    )
    loads.append_rollups(
        warehouse, workspace.plays().filter(in_first_load), load_id="earlier"
    )
    reader = WarehouseReader(spark.newSession(), destination)
    loads.append_rollups(
        warehouse, workspace.plays().filter(in_second_load), load_id="later"
    )
    return reader.sql(_WINDOW_LEADERS_SQL)


def build_play_facts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Build, validate and publish the play fact table, joining each play to the catalog as of its date.

    The play history and the raw table are unioned and deduplicated, keeping the earliest loaded row per event.
    """
    workspace = Workspace(spark, data_dir, destination=destination)
    all_events = workspace.events().unionByName(
        decode_events(workspace.raw(), "raw_data").select(*PLAY_EVENT)
    )
    loads.build_play_facts(
        workspace.warehouse, all_events, workspace.table("catalog_entries")
    )
    return workspace.stored(tables.PLAY_FACTS)


def rollup_late_correction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the artist rollup from on-time events, upsert corrections for late events, and report the changes.

    An event is late if it was loaded more than two minutes after its window ended. Returns one row per corrected
    group, with the old and new counts.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    plays = workspace.plays()
    workspace.warehouse.replace(
        tables.AGG_ARTIST_PLAYS, rollups.artist_plays(plays.filter(~loads.is_late()))
    )
    return loads.correct_artist_rollup(workspace.warehouse, plays, loads.is_late())
