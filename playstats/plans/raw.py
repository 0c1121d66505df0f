"""Raw table ingestion, profiling and downstream loads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col, lit

from playstats import loads, verification
from playstats.functions.text import decode_utf8
from playstats.operators import payloads, raw
from playstats.plans.workspace import Workspace
from playstats.sources import tables
from playstats.sources.warehouse import initialize_warehouse
from playstats.streaming import queries
from playstats.streaming.job import BACKLOG, StreamSettings
from playstats.streaming.supervision import run

CLIENT_FIELDS = {"app_version": "client.app_version", "network": "client.network"}
REPLAY_START = datetime(2025, 3, 17, 6)
REPLAY_END = datetime(2025, 3, 17, 20)


def warehouse_setup_and_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Initialize a warehouse, load raw payloads and historical rollups, and return table row counts.

    `destination` is a folder or a JDBC URL. Initialization runs again after the load and must preserve all data.
    """
    workspace = Workspace(spark, data_dir, destination=destination)
    initialize_warehouse(workspace.warehouse)
    raw_events = workspace.table("raw_events").withColumn("raw_text", lit(None))
    workspace.warehouse.append(tables.RAW_PLAY_EVENTS, raw_events, load_id="initial")
    loads.append_rollups(workspace.warehouse, workspace.plays(), load_id="initial")
    initialize_warehouse(workspace.warehouse)
    return verification.table_counts(workspace.warehouse)


def stream_raw_landing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: StreamSettings = BACKLOG,
) -> DataFrame:
    """Ingest each play message's full payload into the raw table and return it with its event id and key count.

    Any valid JSON goes to `raw_data` and everything else to `raw_text`. Message keys and offsets are not stored.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    run(workspace.stream_job(settings=settings), [queries.raw_landing])
    raw_events = payloads.decode_events(
        workspace.stored(tables.RAW_PLAY_EVENTS), "raw_data", ["event_id"]
    )
    key_count = array_size(array_distinct(payloads.payload_keys("raw_data")))
    return raw_events.select(
        "event_id", key_count.alias("key_count"), "raw_data", "raw_text"
    )


def raw_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify ingestion by counting total rows and distinct events in the raw table.

    The difference consists of duplicates, payloads without an id and malformed payloads.
    """
    return raw.event_counts(Workspace(spark, data_dir).raw())


def replay_raw_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = REPLAY_START,
    end: datetime | None = REPLAY_END,
) -> DataFrame:
    """Rebuild typed plays for an event-time range from the raw table, regardless of load time.

    `start` is inclusive and `end` is exclusive. Either bound may be None.
    """
    return raw.replay(Workspace(spark, data_dir).raw(), start, end)


def replay_rollups_from_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild all three rollups from the raw table, including late events, and return the track rollup.

    Unlike the streaming job, this also writes the final windows. The rebuild is idempotent.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    loads.rebuild_rollups(workspace.warehouse, workspace.raw())
    return workspace.stored(tables.AGG_TRACK_PLAYS)


def backfill_rollups(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = REPLAY_START,
    end: datetime = REPLAY_END,
) -> DataFrame:
    """Build rollups from on-time raw events, backfill a time range to include late events, and return window totals."""
    workspace = Workspace(spark, data_dir, work_dir)
    on_time_plays = payloads.decode_plays(
        workspace.raw(), "raw_data", fields=[]
    ).filter(~loads.is_late())
    loads.rebuild_rollups(workspace.warehouse, on_time_plays.select("raw_data"))
    loads.backfill_rollups(workspace.warehouse, workspace.raw(), start, end)
    return verification.window_totals(workspace.warehouse)


def merge_staging_plays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover from a loader outage by upserting the raw table and then the play topic into staging.

    Each event id keeps the fields of its latest record, along with its first and last arrival times. Payloads
    without an id are quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    raw_payloads = workspace.raw().select("raw_data", "consumed_at")
    topic_payloads = workspace.messages().select(
        decode_utf8(col("msg_value")), "logged_at"
    )
    for source_df in (raw_payloads, topic_payloads):
        loads.merge_plays(workspace.warehouse, source_df.toDF("payload", "arrived_at"))
    return workspace.stored(tables.STAGED_PLAYS).drop("payload")


def compact_raw_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw table, compacted by load date, and report the savings.

    Payloads are compared as text, and each is kept under its earliest load date. The raw table itself is not
    modified.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    raw_events = workspace.table("raw_events")
    workspace.warehouse.replace(tables.COMPACT_PLAY_EVENTS, raw.compact(raw_events))
    return raw.compaction_report(
        raw_events, workspace.stored(tables.COMPACT_PLAY_EVENTS)
    )


def store_parsed_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the raw table with payloads stored as VARIANT, so fields can be queried without reparsing JSON.

    All rows are kept, and invalid JSON remains as text. Returns selected fields of each row, read from the copy.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    workspace.warehouse.replace(
        tables.PARSED_PLAY_EVENTS, raw.parse_payloads_as_variant(workspace.raw())
    )
    return raw.summarize_parsed_payloads(workspace.stored(tables.PARSED_PLAY_EVENTS))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types ingested each day to detect producer schema drift.

    Only top-level keys of JSON object payloads are listed. `declared` marks keys in the event schema.
    """
    return raw.schema_drift(Workspace(spark, data_dir).raw())


def raw_field_breakdown(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = CLIENT_FIELDS
) -> DataFrame:
    """Count plays, listeners and skips by nested payload fields, by default client version and network.

    `paths` maps output column names to dotted paths. Payloads missing a path are grouped under null.
    """
    return raw.field_breakdown(Workspace(spark, data_dir).raw(), paths)
