"""Streaming plans that process a stored message log as a single backlog and read back the output tables."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from playstats import verification
from playstats.operators.payloads import decode_events
from playstats.operators.publishing import events_from_listens, route_events
from playstats.plans.workspace import Workspace
from playstats.schemas import (
    EVENT_FIELDS,
    PLAY_TOPIC,
    SKIP_TOPIC,
    TRACK_DETAILS,
    to_ddl,
)
from playstats.scratch import materialize
from playstats.sources import tables
from playstats.sources.topics import BROKER_SCHEME, FolderTopics, open_topics
from playstats.streaming import queries
from playstats.streaming.arrivals import drain_backlog
from playstats.streaming.job import BACKLOG, LIVE, StreamSettings
from playstats.streaming.supervision import QueryStarter, run


def _drain_and_read(
    workspace: Workspace,
    table: tables.Table,
    *starters: QueryStarter,
    settings: StreamSettings = BACKLOG,
) -> DataFrame:
    run(workspace.stream_job(settings=settings), starters)
    return workspace.stored(table)


def run_window_rollups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    destination: str | None = None,
    settings: StreamSettings = BACKLOG,
    decode_once: bool = False,
) -> DataFrame:
    """Run the artist, track and device rollups concurrently and return each table's totals per window.

    All three consume the same events, so a window's `play_count` must match across the tables. With
    `decode_once` they stream from one typed table, rather than each reading and parsing the topic.
    """
    workspace = Workspace(spark, data_dir, work_dir, destination)
    job = workspace.stream_job(open_topics(spark, source) if source else None, settings)
    if decode_once:
        run(
            replace(job, typed=workspace.own_warehouse),
            [queries.typed_events, *queries.WINDOW_ROLLUPS],
        )
    else:
        run(job, queries.WINDOW_ROLLUPS)
    return verification.window_totals(workspace.warehouse)


def drain_topic_backlog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_messages: int | None = None,
) -> DataFrame:
    """Drain the play topic into a typed table in bounded batches, preserving order within each partition.

    The default batch size is the larger of 1000 messages and a tenth of the topic. Returns every message
    with its batch number. Each batch's size and the remaining lag are logged.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    job = replace(
        workspace.stream_job(open_topics(spark, source) if source else None),
        typed=workspace.own_warehouse,
    )
    max_messages = max_messages or max(
        LIVE.intake.max_messages, math.ceil(job.topics.read(PLAY_TOPIC).count() / 10)
    )
    drain_backlog(job, max_messages, workspace.folder("deliveries"))

    typed_events = job.typed.read(tables.TYPED_EVENTS)
    batch_number = row_number().over(Window.orderBy("loaded_at")).cast("bigint")
    batches = materialize(
        typed_events.select("loaded_at").distinct().withColumn("batch_no", batch_number)
    )
    return typed_events.join(batches, "loaded_at").select(
        "partition_id",
        "msg_offset",
        "batch_no",
        "event_id",
        "user_id",
        "track_id",
        "event_time",
    )


def stream_artist_plays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: StreamSettings = BACKLOG,
) -> DataFrame:
    """Stream plays, exact distinct listeners, completion rate and skip rate per artist and closed window.

    A window closes when the watermark (latest event time minus allowed lateness) reaches its end. Rerunning
    with the same `work_dir` resumes the query from its checkpoint.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return _drain_and_read(
        workspace, tables.AGG_ARTIST_PLAYS, queries.artist_plays, settings=settings
    )


def stream_track_plays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: StreamSettings = BACKLOG,
) -> DataFrame:
    """Stream plays, exact distinct listeners, completion rate and skips per track and closed window.

    Tracks are grouped by id, title and artist name, so an id shared by two artists produces two rows.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return _drain_and_read(
        workspace, tables.AGG_TRACK_PLAYS, queries.track_plays, settings=settings
    )


def stream_device_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: StreamSettings = BACKLOG,
) -> DataFrame:
    """Stream plays and exact distinct users per device, country and closed window.

    A listener on two devices counts in both rows, so `unique_users` is not additive across rows.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return _drain_and_read(
        workspace, tables.AGG_DEVICE_STATS, queries.device_stats, settings=settings
    )


def listens_to_rollups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish, ingest and aggregate player reports, then verify the raw row count.

    Returns the artist rollup. `work_dir` must be new, or the reports would be published twice.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    listens = workspace.table("listens")
    topics = FolderTopics(spark, workspace.folder("topics"))
    topics.publish(
        route_events(events_from_listens(listens, workspace.catalog()), "listen_id")
    )
    run(workspace.stream_job(topics), [queries.raw_landing, *queries.WINDOW_ROLLUPS])

    report_count = listens.count()
    raw_count = workspace.stored(tables.RAW_PLAY_EVENTS).count()
    if raw_count != report_count:
        raise RuntimeError(
            f"The raw table has {raw_count} rows for {report_count} player reports"
        )
    return workspace.stored(tables.AGG_ARTIST_PLAYS)


def stream_publish_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish player reports as they arrive and return the topic contents. Reruns publish only new reports."""
    workspace = Workspace(spark, data_dir, work_dir)
    topics = FolderTopics(spark, workspace.folder("topics"))
    topics.folder.make_folder()
    publish = partial(
        queries.published_events,
        listens=workspace.stream("listens"),
        catalog=workspace.catalog(),
    )
    run(workspace.stream_job(topics), [publish])
    fields = ["user_id", "track_id", *TRACK_DETAILS, "skipped", "completion_rate"]
    published = decode_events(topics.read(PLAY_TOPIC, SKIP_TOPIC), fields=fields)
    return published.select("topic", col("msg_offset").alias("listen_id"), *fields)


def stream_top_tracks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Publish the most played tracks of each window as soon as it closes.

    Returns up to `count` rows per window. Ties are broken by track id, title and artist, so ranks are unique.
    """
    return _drain_and_read(
        Workspace(spark, data_dir, work_dir),
        tables.TOP_TRACKS,
        partial(queries.top_tracks, count=count),
    )


def stream_sliding_skip_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each track's skip rate over a fifteen-minute window that slides every five minutes.

    Each play falls into three overlapping windows, which smooths the rate for low-volume tracks.
    """
    return _drain_and_read(
        Workspace(spark, data_dir, work_dir),
        tables.SLIDING_SKIP_RATES,
        queries.sliding_skip_rates,
    )


def stream_skip_topic_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate skip counts and time-to-skip metrics per track and window from the skip topic.

    Every message on the topic counts as a skip, regardless of its flag. An early skip lasts at most 30 seconds.
    """
    return _drain_and_read(
        Workspace(spark, data_dir, work_dir), tables.TRACK_SKIPS, queries.track_skips
    )


def stream_approx_listeners(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listeners per artist and window, with state size bounded regardless of listener count.

    `play_count` is exact. `approx_listeners` has a standard error of about 1.2%, and less at low cardinality.
    """
    return _drain_and_read(
        Workspace(spark, data_dir, work_dir),
        tables.APPROX_ARTIST_LISTENERS,
        queries.approx_artist_listeners,
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit each listener session after thirty minutes of inactivity.

    Sessions are defined as in `listeners.user_sessions`, and are emitted only once the watermark has passed them.
    """
    return _drain_and_read(
        Workspace(spark, data_dir, work_dir),
        tables.USER_SESSIONS,
        queries.user_sessions,
    )


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the play topic by event id and quarantine messages missing an id or event time.

    The earliest logged record is kept, however late it is. Ids are retained in state for at least two minutes of
    event time.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    deduplicated = _drain_and_read(
        workspace,
        tables.UNIQUE_EVENTS,
        queries.unique_events,
        queries.set_aside_messages,
    )
    return deduplicated.select(
        "event_id",
        "partition_id",
        "msg_offset",
        "user_id",
        "track_id",
        "played_ms",
        "skipped",
        "event_time",
    )


def stream_play_skip_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the play and skip streams on event id to verify skip message delivery and measure its lag.

    Returns every matching pair logged at most two minutes apart. `lag_us` is negative if the skip message was
    logged first.
    """
    return _drain_and_read(
        Workspace(spark, data_dir, work_dir), tables.SKIP_COPIES, queries.skip_copies
    ).drop("logged_at")


def stream_enrich_listens(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich a stream of player reports with title, artist, duration and completion rate using the catalog.

    Returns one row per report. If the track is not in the catalog, `matched` is false and default values are used.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    enrich = partial(
        queries.enriched_listens,
        listens=workspace.stream("listens"),
        catalog=workspace.catalog(),
    )
    enriched = _drain_and_read(workspace, tables.ENRICHED_LISTENS, enrich)
    return enriched.select(
        "listen_id", "track_id", "matched", *TRACK_DETAILS, "completion_rate"
    )


def stream_skip_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Route skipped plays from the typed play stream to a folder or a broker's skip topic.

    Filters on the producer's skip flag, not the time played. Returns the events read back from the destination.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    destination = destination or workspace.folder("skip_events")
    run(
        workspace.stream_job(),
        [
            partial(
                queries.skip_events,
                events=workspace.stream("play_events"),
                destination=destination,
            )
        ],
    )
    if destination.startswith(BROKER_SCHEME):
        return decode_events(open_topics(spark, destination).read(SKIP_TOPIC)).select(
            *EVENT_FIELDS
        )
    return spark.read.schema(to_ddl(EVENT_FIELDS)).parquet(destination)
