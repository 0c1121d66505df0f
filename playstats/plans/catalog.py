"""Jobs for the track catalog and chart service responses."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playstats import loads
from playstats.functions.times import time_range_conditions
from playstats.operators import catalog, charts, sampling
from playstats.plans.workspace import Workspace
from playstats.schemas import TRACK
from playstats.scratch import materialize
from playstats.sources import snapshots, tables


def _read_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("catalog_entries")


def load_track_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the latest snapshot with normalized field names and each track's share of total popularity.

    Every entry produces a row, even if its id is duplicated. Entries without an id get a deterministic `track_id`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    loads.refresh_catalog(workspace.warehouse, workspace.table("catalog_entries"))
    return workspace.stored(tables.TRACK_CATALOG).drop("popularity")


def latest_catalog_snapshots(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the snapshots as JSON array files to a new directory, and read back the latest for each root.

    Names are compared lexicographically, so `9` is later than `10`. Entries are returned as stored, not conformed.
    """
    workspace = Workspace(spark, data_dir)
    roots = snapshots.write_snapshots(
        workspace.table("catalog_entries"), destination or workspace.folder("snapshots")
    )
    return snapshots.read_newest_snapshots(spark, roots)


def catalog_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the active catalog and the fallback catalog for each outage scenario.

    The first non-empty source is used in full, in priority order: each root's latest snapshot by rank, the
    latest chart response, then the built-in tracks. Returns the selected source's entries for each `scenario`.
    """
    workspace = Workspace(spark, data_dir)
    entries = workspace.table("catalog_entries")
    latest_response = charts.get_latest_response(workspace.table("chart_responses"))

    def normalize_source(origin: str, tracks: DataFrame) -> DataFrame:
        return tracks.withColumnRenamed("listed_id", "track_id").select(
            lit(origin).alias("origin"), *TRACK
        )

    root_catalogs = [
        normalize_source(
            "snapshot",
            catalog.conform_entries(catalog.get_snapshot_entries(entries, snapshot)),
        )
        for snapshot in catalog.get_latest_snapshot_per_root(entries, 2)
    ]
    chart_catalog = normalize_source(
        "chart", charts.parse_chart_entries(latest_response)
    )
    builtin_catalog = normalize_source("builtin", workspace.table("fallback_tracks"))
    sources_by_scenario = {
        "all_up": [*root_catalogs, chart_catalog, builtin_catalog],
        "first_root_down": [*root_catalogs[1:], chart_catalog, builtin_catalog],
        "roots_down": [chart_catalog, builtin_catalog],
        "all_down": [builtin_catalog],
    }
    selected_catalogs = (
        catalog.first_non_empty_catalog(*sources).select(
            lit(scenario).alias("scenario"), "*"
        )
        for scenario, sources in sources_by_scenario.items()
    )
    return reduce(DataFrame.unionByName, selected_catalogs).withColumn(
        "duration_ms", col("duration_ms").cast("bigint")
    )


def flatten_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored chart responses into catalog rows, with fallback ids and defaults for invalid fields.

    Returns one row per response and chart position. Missing track ids are derived from the lowercased title.
    """
    return charts.parse_chart_entries(Workspace(spark, data_dir).chart_responses())


def weighted_track_sample(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample catalog tracks with replacement, weighted by popularity. `size` defaults to ten times the track count.

    Returns one row per draw, with the track's probability as `weight`. The same `seed` gives the same sample.
    """
    tracks = materialize(
        Workspace(spark, data_dir).catalog().select("track_id", "popularity")
    )
    size = 10 * tracks.count() if size is None else size
    return sampling.weighted_sample(
        tracks, "track_id", catalog.effective_popularity(), size, seed
    )


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks added, removed or changed in the latest snapshot, for review before it is loaded.

    Compares title, artist and duration with the previous snapshot in the first root. Popularity is ignored.
    """
    entries = _read_catalog_entries(spark, data_dir)
    latest_tracks, previous_tracks = (
        catalog.get_snapshot_tracks(catalog.get_snapshot_entries(entries, snapshot))
        for snapshot in catalog.get_latest_snapshots(entries, 2)
    )
    return catalog.diff_snapshots(previous_tracks, latest_tracks)


def catalog_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store an SCD Type 2 track table for point-in-time catalog lookups on historical plays.

    A version is valid from snapshot `valid_from` (inclusive) to `valid_to` (exclusive; null for current versions).
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.warehouse.replace(
        tables.TRACK_HISTORY,
        catalog.build_track_history(workspace.table("catalog_entries")),
    )
    return workspace.stored(tables.TRACK_HISTORY)


def chart_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    second_load: datetime = datetime(2025, 3, 10),
) -> DataFrame:
    """Upsert chart responses into a track table in two batches: fetched before `second_load`, then at or after it.

    Returns one row per track and artist with its latest values. The result does not depend on how the
    responses are batched.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    for fetched_in_period in time_range_conditions(col("fetched_at"), [second_load]):
        loads.upsert_chart_tracks(
            workspace.warehouse, workspace.chart_responses().filter(fetched_in_period)
        )
    return workspace.stored(tables.CHART_TRACKS).drop("response_id", "position")


def track_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track ids shared by different artists, such as ids derived from the title alone, and the affected plays.

    Artists are identified by their name in the chart. Entries with an unknown artist cannot confirm a
    collision and are excluded.
    """
    workspace = Workspace(spark, data_dir)
    return charts.find_id_collisions(
        charts.parse_chart_entries(workspace.chart_responses()), workspace.events()
    )


def popularity_vs_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalog popularity with actual plays, including unplayed tracks and tracks missing from the catalog.

    Returns one row per track in either source. A `lift` above 1 means more plays than its popularity predicts.
    """
    workspace = Workspace(spark, data_dir)
    return catalog.compare_popularity_to_plays(workspace.catalog(), workspace.events())


def plays_with_chart_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with its track's chart standing as of the event time.

    The point-in-time join keeps future data from leaking into model features. Returns one row per play, with
    nulls if the track had not yet charted.
    """
    workspace = Workspace(spark, data_dir)
    plays = workspace.plays().select("event_id", "track_id", "event_time")
    return charts.with_chart_standing(
        plays, charts.parse_chart_entries(workspace.chart_responses())
    )


def track_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each track's ids across all snapshots to one canonical id.

    Two ids are linked if an entry lists both or their titles and artists match. Links are transitive.
    """
    return catalog.resolve_track_identities(_read_catalog_entries(spark, data_dir))
