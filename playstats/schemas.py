"""Schemas of the library's input records, as ordered mappings of column name to data type."""

from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]

EVENT_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "track_id": "string",
    "track_name": "string",
    "artist_id": "string",
    "artist_name": "string",
    "duration_ms": "int",
    "played_ms": "int",
    "skipped": "boolean",
    "device": "string",
    "country": "string",
    "event_ts": "string",
    "source": "string",
    "completion_rate": "double",
}

# Maps each event field to its key in the JSON payload.
PAYLOAD_KEYS = {field: field for field in EVENT_FIELDS} | {"event_ts": "timestamp"}


class AddedField(NamedTuple):
    """An optional field added to the event contract. Drives validation, decoding and table schemas."""

    name: str
    kind: str
    path: tuple[str, ...]


ADDED_FIELDS = (
    AddedField("app_version", "string", ("client", "app_version")),
    AddedField("network", "string", ("client", "network")),
    AddedField("experiments", "array<string>", ("experiments",)),
)

# Device types reported by player clients.
DEVICES = ("mobile", "desktop", "smart_tv", "tablet")

# All events are published to the play topic. Skipped plays are also published to the skip topic.
PLAY_TOPIC = "play-events"
SKIP_TOPIC = "skip-events"

PLAY_EVENT = EVENT_FIELDS | {"consumed_at": "timestamp_ntz"}

# `topic` comes last to match Spark's column order when it is a partition column.
MESSAGE = {
    "partition_id": "int",
    "msg_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "logged_at": "timestamp_ntz",
    "topic": "string",
}

RAW_EVENT = {"raw_data": "string", "consumed_at": "timestamp_ntz"}

LISTEN = {
    "listen_id": "bigint",
    "user_id": "string",
    "track_id": "string",
    "played_ms": "int",
    "skipped": "boolean",
    "device": "string",
    "country": "string",
    "played_at": "timestamp_ntz",
}

# Snapshots come from several exporters, so most attributes have alternative key names.
SNAPSHOT_ENTRY = {
    "entry_id": "bigint",
    "track_id": "string",
    "id": "string",
    "track_name": "string",
    "name": "string",
    "artist_id": "string",
    "primary_artist_id": "string",
    "artist_name": "string",
    "primary_artist_name": "string",
    "artist": "string",
    "duration_ms": "int",
    "popularity": "bigint",
}

CATALOG_ENTRY = {
    "entry_id": "bigint",
    "root_rank": "int",
    "snapshot_name": "string",
} | SNAPSHOT_ENTRY

TRACK_DETAILS = {
    "track_name": "string",
    "artist_id": "string",
    "artist_name": "string",
    "duration_ms": "int",
}

TRACK = {"track_id": "string"} | TRACK_DETAILS | {"popularity": "bigint"}

CHART_RESPONSE = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}


def columns(ddl: str) -> dict[str, str]:
    """The columns of a declaration such as `"track_id string, plays bigint"`. No type may hold a comma."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Columns) -> str:
    """Format a column mapping as a DDL schema string."""
    return ", ".join(
        f"{_quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )


def _quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
