"""Warehouse table definitions, grouped by layer."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playstats.functions.times import utc_now
from playstats.schemas import (
    ADDED_FIELDS,
    EVENT_FIELDS,
    LISTEN,
    MESSAGE,
    PLAY_EVENT,
    RAW_EVENT,
    TRACK,
    TRACK_DETAILS,
    AddedField,
    Columns,
    columns,
)

LAYERS = ("raw", "streaming", "staging", "marts")


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column: its name, its data type and the SQL expression that derives it."""

    name: str
    kind: str
    expression: str

    def among(self, df: DataFrame) -> Column:
        """Build a filter for the distinct partition values in `df`, using literals to enable partition pruning."""
        values = [row[0] for row in df.select(self.name).distinct().collect()]
        partition_col = col(self.name)
        in_values = partition_col.isNotNull() & partition_col.isin(
            [value for value in values if value is not None]
        )
        return in_values | partition_col.isNull() if None in values else in_values


@dataclass(frozen=True, eq=False)
class Table:
    """A table's layer, name, schema and partitioning.

    `key` lists the columns that an upsert matches on. An `appendable` table tracks each row's
    load ID, so a load can be rerun without creating duplicates.
    """

    layer: str
    name: str
    columns: Columns
    split: PartitionSpec | None = None
    key: tuple[str, ...] = ()
    appendable: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. A missing `loaded_at` defaults to the current time."""
        if "loaded_at" in self.columns and "loaded_at" not in df.columns:
            df = df.withColumn("loaded_at", utc_now())
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self.columns.items())
        )

    def with_split(self, df: DataFrame) -> DataFrame:
        """Add the partition column if the table is partitioned."""
        return (
            df.withColumn(self.split.name, expr(self.split.expression))
            if self.split
            else df
        )

    def filtered(self, df: DataFrame, where: Column | None) -> DataFrame:
        """Apply an optional filter, which may reference the partition column."""
        return (
            df
            if where is None
            else self.with_split(df).filter(where).select(*self.columns)
        )

    def widened(self, added_fields: Sequence[AddedField]) -> "Table":
        """Return a copy of the table with extra columns. Files written without those columns read them as null."""
        return replace(
            self,
            columns=self.columns | {field.name: field.kind for field in added_fields},
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; a large partition still gets many tasks."""
        return (
            self.with_split(df).hint("rebalance", self.split.name) if self.split else df
        )


_LOADED_AT = columns("loaded_at timestamp_ntz")
_POSITION_COLUMNS = columns(
    "partition_id int, msg_offset bigint, logged_at timestamp_ntz"
)
_PLAY_COLUMNS = EVENT_FIELDS | columns("event_time timestamp_ntz")
_BY_LOAD_DAY = PartitionSpec("load_date", "date", "to_date(consumed_at)")
_BY_LOG_DAY = PartitionSpec("log_date", "date", "to_date(logged_at)")
_BY_PLAY_DAY = PartitionSpec("play_date", "date", "play_date")


def _window_table(name: str, keys: str, measures: str) -> Table:
    """Define an appendable streaming table with one row per window and `keys`."""
    schema = (
        columns(
            f"window_start timestamp_ntz, window_end timestamp_ntz, {keys}, {measures}"
        )
        | _LOADED_AT
    )
    partition_spec = PartitionSpec("window_date", "date", "to_date(window_start)")
    return Table(
        "streaming",
        name,
        schema,
        partition_spec,
        key=("window_start", *columns(keys)),
        appendable=True,
    )


# Raw layer: payloads as ingested.
RAW_PLAY_EVENTS = Table(
    "raw",
    "play_events",
    RAW_EVENT | columns("raw_text string"),
    _BY_LOAD_DAY,
    appendable=True,
)
COMPACT_PLAY_EVENTS = Table("raw", "compact_play_events", RAW_EVENT, _BY_LOAD_DAY)
PARSED_PLAY_EVENTS = replace(
    RAW_PLAY_EVENTS,
    name="parsed_play_events",
    columns=RAW_PLAY_EVENTS.columns | columns("raw_data variant"),
)

# Streaming layer: output of the streaming queries.
AGG_ARTIST_PLAYS = _window_table(
    "agg_artist_plays",
    "artist_id string, artist_name string",
    "play_count bigint, unique_listeners bigint, avg_completion_rate double, skip_count bigint, skip_rate double",
)
AGG_TRACK_PLAYS = _window_table(
    "agg_track_plays",
    "track_id string, track_name string, artist_name string",
    "play_count bigint, unique_listeners bigint, avg_completion_rate double, skip_count bigint",
)
AGG_DEVICE_STATS = _window_table(
    "agg_device_stats",
    "device string, country string",
    "play_count bigint, unique_users bigint",
)
APPROX_ARTIST_LISTENERS = _window_table(
    "approx_artist_listeners",
    "artist_id string, artist_name string",
    "play_count bigint, approx_listeners bigint",
)
TOP_TRACKS = _window_table(
    "top_tracks",
    "track_rank int",
    "track_id string, track_name string, artist_name string, play_count bigint",
)
SLIDING_SKIP_RATES = _window_table(
    "sliding_skip_rates",
    "track_id string",
    "play_count bigint, skip_count bigint, skip_rate double",
)
TRACK_SKIPS = _window_table(
    "track_skips",
    "track_id string",
    "skip_count bigint, unique_listeners bigint, early_skips bigint, avg_played_ms double",
)
USER_SESSIONS = Table(
    "streaming",
    "user_sessions",
    columns("""user_id string, session_start timestamp_ntz, session_end timestamp_ntz,
        play_count bigint, skip_count bigint, loaded_at timestamp_ntz"""),
    PartitionSpec("end_date", "date", "to_date(session_end)"),
    appendable=True,
)
SKIP_COPIES = Table(
    "streaming",
    "skip_copies",
    columns(
        """play_partition int, play_offset bigint, skip_partition int, skip_offset bigint,
        event_id string, lag_us bigint, same_payload boolean, logged_at timestamp_ntz"""
    ),
    _BY_LOG_DAY,
    appendable=True,
)
LISTENER_TOTALS = Table(
    "streaming",
    "listener_totals",
    columns("""user_id string, play_count bigint, skip_count bigint, listened_ms bigint,
        last_play_at timestamp_ntz, last_track_id string"""),
    key=("user_id",),
)

# Staging layer: typed and cleaned events, plus rejected and quarantined records.
TYPED_EVENTS = Table(
    "staging",
    "typed_events",
    _POSITION_COLUMNS | _PLAY_COLUMNS | _LOADED_AT,
    _BY_LOG_DAY,
)
VALID_EVENTS = Table(
    "staging", "valid_events", _POSITION_COLUMNS | EVENT_FIELDS, appendable=True
)
# The same table with the extended event schema. Queries by table name resolve to this definition.
EXTENDED_EVENTS = VALID_EVENTS.widened(ADDED_FIELDS)
REJECTED_MESSAGES = Table(
    "staging",
    "rejected_messages",
    MESSAGE | columns("reject_reason string"),
    appendable=True,
)
RECENT_EVENT_IDS = Table(
    "staging",
    "recent_event_ids",
    columns("after_batch string, event_id string, seen_us bigint"),
    appendable=True,
)
UNIQUE_EVENTS = Table(
    "staging",
    "unique_events",
    _POSITION_COLUMNS | _PLAY_COLUMNS,
    _BY_LOG_DAY,
    appendable=True,
)
SET_ASIDE_MESSAGES = Table(
    "staging",
    "set_aside_messages",
    MESSAGE | columns("reason string"),
    _BY_LOG_DAY,
    appendable=True,
)
ENRICHED_LISTENS = Table(
    "staging",
    "enriched_listens",
    LISTEN | TRACK_DETAILS | columns("matched boolean, completion_rate double"),
    appendable=True,
)
STAGED_PLAYS = Table(
    "staging",
    "plays",
    _PLAY_COLUMNS
    | columns("first_seen timestamp_ntz, last_seen timestamp_ntz, payload string"),
    PartitionSpec("staged_date", "date", "to_date(first_seen)"),
    key=("event_id",),
)
UNIDENTIFIED_PAYLOADS = Table(
    "staging",
    "unidentified_payloads",
    columns("payload string, arrived_at timestamp_ntz"),
    PartitionSpec("arrival_date", "date", "to_date(arrived_at)"),
    appendable=True,
)
SET_ASIDE_PLAYS = Table(
    "staging", "set_aside_plays", PLAY_EVENT | columns("reason string")
)
DISTINCT_PLAYS = Table(
    "staging",
    "distinct_plays",
    columns(
        """play_date date, digest binary,
        artist_id string, user_id string, track_id string, played_ms int, skipped boolean"""
    ),
    _BY_PLAY_DAY,
    appendable=True,
)
TRACK_CATALOG = Table(
    "staging",
    "track_catalog",
    columns("entry_id bigint, listed_id string") | TRACK | columns("weight double"),
)
CHART_TRACKS = Table(
    "staging",
    "chart_tracks",
    columns("""track_id string, artist_id string, track_name string, artist_name string,
        duration_ms bigint, popularity bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
        response_id bigint, position int"""),
)

# Marts layer: tables for analysts and products.
CLEAN_ARTIST_PLAYS = replace(
    AGG_ARTIST_PLAYS, layer="marts", name="clean_artist_plays", appendable=False
)
DAILY_ARTISTS = Table(
    "marts",
    "daily_artists",
    columns(
        """play_date date, artist_id string,
        play_count bigint, unique_listeners bigint, unique_tracks bigint, skip_count bigint, listened_ms bigint"""
    ),
    _BY_PLAY_DAY,
)
TRACK_HISTORY = Table(
    "marts",
    "track_history",
    columns("track_id string, valid_from string, valid_to string") | TRACK_DETAILS,
)
PLAY_FACTS = Table(
    "marts",
    "play_facts",
    columns(
        """event_id string, play_date date, event_time timestamp_ntz, user_id string, track_id string,
        played_ms int, skipped boolean, device string, country string, valid_from string"""
    )
    | TRACK_DETAILS,
    _BY_PLAY_DAY,
)
LISTENER_PROFILES = Table(
    "marts",
    "listener_profiles",
    columns("""user_id string, play_count bigint, skip_count bigint, listened_ms bigint,
        distinct_artists bigint, active_days bigint, first_play_at timestamp_ntz, last_play_at timestamp_ntz,
        top_artist_id string, top_device string"""),
)
LISTENER_SKETCHES = Table(
    "marts",
    "listener_sketches",
    columns("play_date date, artist_id string, sketch binary"),
    _BY_PLAY_DAY,
)
TRACK_RECOMMENDATIONS = Table(
    "marts",
    "track_recommendations",
    columns("user_id string, rec_rank int, track_id string, score double"),
)
TRACK_VECTORS = Table(
    "marts", "track_vectors", columns("track_id string, vector array<float>")
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
ROLLUP_TABLES = (AGG_ARTIST_PLAYS, AGG_TRACK_PLAYS, AGG_DEVICE_STATS)
# Tables created when a warehouse is initialized. The others are created on first write.
CORE_TABLES = (RAW_PLAY_EVENTS, *ROLLUP_TABLES)
