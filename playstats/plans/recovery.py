"""Streaming recovery scenarios that replay a stored message log incrementally.

These simulate how a live job handles restarts and late events. Each requires a fresh
`work_dir` that no earlier run has used.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playstats.functions.times import time_range_conditions
from playstats.operators import rollups
from playstats.operators.payloads import decode_events, decode_plays
from playstats.plans.workspace import Workspace
from playstats.scratch import materialize
from playstats.sources import tables
from playstats.sources.topics import UNCAPPED, FolderTopics
from playstats.streaming import queries
from playstats.streaming.arrivals import MessageReplayer, batch_by_log_time
from playstats.streaming.job import BACKLOG, StreamSettings
from playstats.streaming.supervision import QueryStarter, log_progress, run, running

STOP_AT = datetime(2025, 3, 19, 0, 3)


def _run_with_restarts(
    workspace: Workspace,
    cutoffs: list[datetime],
    starter: QueryStarter,
    settings: StreamSettings = BACKLOG,
) -> None:
    """Replay the log in segments split at `cutoffs`, restarting the query for each segment."""
    topics = FolderTopics(workspace.spark, workspace.folder("topics"))
    for logged_in_period in time_range_conditions(col("logged_at"), cutoffs):
        topics.append(workspace.messages().filter(logged_in_period))
        run(workspace.stream_job(topics, settings), [starter])


def window_rollups_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Restart the artist rollup mid-window, preserving open windows and their listener state.

    The first run processes messages logged before `stop_at`. The second drops events for windows closed by the
    first.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    _run_with_restarts(workspace, [stop_at], queries.artist_plays)
    return workspace.stored(tables.AGG_ARTIST_PLAYS).drop(
        "avg_completion_rate", "skip_rate"
    )


def raw_landing_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start_at: datetime = datetime(2025, 3, 18, 22),
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Start the raw loader from the latest offsets, restart it, and count rows per event id.

    Messages logged before `start_at` predate the loader and are never ingested. Those from `stop_at` onwards
    arrive while it is down. Payloads without an id are grouped under null.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    latest_offset_settings = replace(BACKLOG, intake=replace(UNCAPPED, start="latest"))
    _run_with_restarts(
        workspace, [start_at, stop_at], queries.raw_landing, latest_offset_settings
    )
    raw_events = decode_events(
        workspace.stored(tables.RAW_PLAY_EVENTS), "raw_data", ["event_id"]
    )
    return raw_events.groupBy("event_id").agg(count("*").alias("landed"))


def stream_listener_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Upsert running totals per listener from the stream, across a restart.

    Late events are always counted, but never overwrite a newer `last_play_at`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    _run_with_restarts(workspace, [stop_at], queries.listener_totals)
    return workspace.stored(tables.LISTENER_TOTALS)


def stream_late_device_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Run the device rollup in arrival order, so that late events count only in open windows.

    Each micro-batch covers one `batch` interval of log time. Dropped row counts are logged per micro-batch.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    replayer = MessageReplayer(spark, workspace.folder("arrivals"))
    replayer.hold(batch_by_log_time(workspace.messages(), batch))
    replayer.release_next()
    job = workspace.stream_job(replayer.topics, replace(BACKLOG, interval=timedelta(0)))
    with running(
        replace(job, after_batch=replayer.release_next), [queries.device_stats]
    ) as [query]:
        query.processAllAvailable()
        log_progress(query)
    return workspace.stored(tables.AGG_DEVICE_STATS)


def rollup_stream_losses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    delivery: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Reconcile the streaming artist rollup against a batch replay and list the windows that need correction.

    The stream receives one `delivery` interval of log time at a time and drops events for closed windows.
    The replay drops none. Windows still open at the end are excluded, and no corrections are applied.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    replayer = MessageReplayer(spark, workspace.folder("arrivals"))
    replayer.hold(batch_by_log_time(workspace.messages(), delivery))
    replayer.feed(workspace.stream_job(), queries.artist_plays)

    fields = rollups.BY_ARTIST.fields
    plays = materialize(
        decode_plays(workspace.messages(), fields=fields).select("event_time", *fields)
    )
    watermark = plays.agg(F.max("event_time") - lit(rollups.ALLOWED_LATENESS)).scalar()
    batch_rollup = rollups.artist_plays(plays).filter(col("window_end") <= watermark)
    return rollups.stream_losses(
        workspace.stored(tables.AGG_ARTIST_PLAYS), batch_rollup
    )
