"""Publishing, decoding, validating and cleaning play events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playstats import loads
from playstats.functions.text import decode_utf8
from playstats.operators import delivery, events, payloads, publishing
from playstats.plans.workspace import Workspace
from playstats.schemas import (
    ADDED_FIELDS,
    EVENT_FIELDS,
    PLAY_TOPIC,
    SKIP_TOPIC,
    TRACK_DETAILS,
)
from playstats.scratch import materialize
from playstats.sources import tables
from playstats.sources.topics import FolderTopics, open_topics


def _as_text(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {name: decode_utf8(col(name)) for name in ("msg_key", "msg_value")}
    )


def publish_play_events(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish player reports as play events, keyed by listener, to the play and skip topics.

    `destination` is a broker or a folder. Returns the decoded messages, read back from the destination if it
    is a folder.
    """
    workspace = Workspace(spark, data_dir)
    topics = open_topics(spark, destination or workspace.folder("topics"))
    play_events = publishing.events_from_listens(
        workspace.table("listens"), workspace.catalog()
    )
    messages = publishing.route_events(play_events, "listen_id")
    topics.publish(messages)
    if isinstance(topics, FolderTopics):
        messages = topics.read(PLAY_TOPIC, SKIP_TOPIC).withColumnRenamed(
            "msg_offset", "sequence"
        )
    return _as_text(payloads.decode_plays(messages)).select(
        *(
            "topic",
            col("sequence").alias("listen_id"),
            "msg_key",
            "event_id",
            "track_id",
            *TRACK_DETAILS,
        ),
        *(
            "played_ms",
            "skipped",
            col("event_time").alias("played_at"),
            "completion_rate",
            "msg_value",
        ),
    )


def peek_topic(
    spark: SparkSession, data_dir: str, topic: str = PLAY_TOPIC, count: int = 5
) -> DataFrame:
    """Return the first messages of a topic as text for manual inspection.

    Messages are ordered by partition and offset. Payloads are not parsed, so malformed ones are included.
    """
    messages = Workspace(spark, data_dir).table("topic_messages")
    return delivery.get_earliest_messages(messages.filter(col("topic") == topic), count)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the play topic into typed events with an event time, tolerating malformed payloads.

    Returns one row per message. Fields keep their source values, and are null if missing or of the wrong JSON type.
    """
    plays = payloads.decode_plays(Workspace(spark, data_dir).messages())
    return plays.select("partition_id", "msg_offset", *EVENT_FIELDS, "event_time")


def validate_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate payload keys against the event schema and quarantine invalid messages with a reason.

    Valid and rejected messages are written to staging tables. Returns one row per message, with a null
    `reject_reason` for valid ones.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    loads.validate_and_load_messages(workspace.warehouse, workspace.messages())
    accepted = workspace.stored(tables.VALID_EVENTS)
    rejected = workspace.stored(tables.REJECTED_MESSAGES)
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "partition_id",
        "msg_offset",
        "reject_reason",
        "event_id",
        "source",
        "completion_rate",
    )


def evolve_event_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add client and experiment fields to the event schema and reprocess quarantined messages.

    Returns one row per message, with a `status` of `accepted` (on the first pass), `readmitted` or `quarantined`.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    loads.validate_and_load_messages(workspace.warehouse, workspace.messages())
    join_keys = ["partition_id", "msg_offset"]
    rejected = workspace.stored(tables.REJECTED_MESSAGES)
    reprocessed = materialize(
        rejected.select(*join_keys, lit("readmitted").alias("status"))
    )
    loads.reprocess_quarantined_messages(workspace.warehouse, ADDED_FIELDS)

    valid = (
        workspace.stored(tables.EXTENDED_EVENTS)
        .join(reprocessed, join_keys, "left")
        .fillna("accepted", ["status"])
    )
    quarantined = workspace.stored(tables.REJECTED_MESSAGES).withColumn(
        "status", lit("quarantined")
    )
    return valid.unionByName(quarantined, allowMissingColumns=True).select(
        *(
            *join_keys,
            "status",
            "reject_reason",
            "event_id",
            "source",
            "completion_rate",
        ),
        *(field.name for field in ADDED_FIELDS),
    )


def export_events_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the play history as keyed JSON messages to a new folder, and read the export back.

    The round trip preserves nulls and non-ASCII text. The completion rate is recomputed on export.
    """
    workspace = Workspace(spark, data_dir)
    destination = destination or workspace.folder("export")
    messages = payloads.encode_events(workspace.events()).select("msg_key", "msg_value")
    messages.write.parquet(destination)
    exported = spark.read.schema(messages.schema).parquet(destination)
    return _as_text(payloads.decode_events(exported))


def fill_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic ids for events that lack one, so they can be deduplicated and merged.

    Empty ids are treated as missing. Two events get the same generated id if and only if all their fields match.
    """
    events_with_ids = events.fill_event_ids(Workspace(spark, data_dir).events())
    return events_with_ids.select(
        "event_id",
        "sent_id",
        "id_generated",
        "user_id",
        "track_id",
        "event_ts",
        "consumed_at",
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and resent events, keeping the earliest loaded row per event id.

    Rows without an id cannot be matched and are all kept. Use `fill_event_ids` first to assign them one.
    """
    return events.dedupe_events(Workspace(spark, data_dir).events())


def listen_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each play as a full listen, an early skip or a mid-track skip.

    A full listen covers at least 80% of the track. Any other play of at most 30 seconds is an early skip.
    """
    labelled = events.with_listen_depth(Workspace(spark, data_dir).events())
    return labelled.select(
        "event_id", "played_ms", "duration_ms", "skipped", "listen_depth"
    )
