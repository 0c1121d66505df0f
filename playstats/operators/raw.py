"""Raw payload ingestion, replay, profiling and compaction."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    map_keys,
    octet_length,
    to_date,
    try_parse_json,
    try_variant_get,
    when,
)

from playstats.functions.strict_json import is_json, json_type, strict_cast
from playstats.functions.text import decode_utf8
from playstats.functions.times import utc_now, in_time_range
from playstats.operators.payloads import (
    decode_events,
    decode_plays,
    unknown_keys,
    with_parsed_json,
)
from playstats.operators.relational import with_column_computed_once
from playstats.schemas import EVENT_FIELDS, PAYLOAD_KEYS, to_ddl


def land_messages(messages: DataFrame) -> DataFrame:
    """Return full payloads with their load time: valid JSON in `raw_data`, anything else in `raw_text`.

    The text is preserved exactly as sent, so fields outside the current schema can be read later.
    """
    decoded = with_column_computed_once(
        messages.select(decode_utf8(col("msg_value")).alias("text")),
        "valid",
        is_json(col("text")),
    )
    return decoded.select(
        when(col("valid"), col("text")).alias("raw_data"),
        utc_now().alias("consumed_at"),
        when(~col("valid"), col("text")).alias("raw_text"),
    )


def parse_payloads_as_variant(raw: DataFrame) -> DataFrame:
    """Parse valid JSON into a variant `raw_data` column, keeping all keys. Malformed payloads go to `raw_text`."""
    payload = col("raw_data")
    parsed = with_column_computed_once(
        raw, "parsed", when(is_json(payload), try_parse_json(payload))
    )
    fallback_text = (
        coalesce(payload, "raw_text") if "raw_text" in raw.columns else payload
    )
    return parsed.select(
        col("parsed").alias("raw_data"),
        "consumed_at",
        when(col("parsed").isNull(), fallback_text).alias("raw_text"),
    )


def summarize_parsed_payloads(parsed: DataFrame) -> DataFrame:
    """Return each payload's JSON type, undeclared keys and selected fields, extracted by path without coercion."""

    def get_path(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("raw_data", path, data_type)

    return parsed.select(
        *("consumed_at", "raw_text", json_type(col("raw_data")).alias("json_type")),
        array_sort(unknown_keys(map_keys(get_path("$", "map<string, variant>")))).alias(
            "extra_keys"
        ),
        strict_cast(get_path("$.event_id"), "string").alias("event_id"),
        strict_cast(get_path("$.client.app_version"), "string").alias("app_version"),
        strict_cast(get_path("$.played_ms"), "bigint").alias("played_ms"),
        strict_cast(get_path("$.skipped"), "boolean").alias("skipped"),
        array_size(get_path("$.experiments", "array<variant>")).alias(
            "experiment_count"
        ),
    )


def event_counts(raw: DataFrame) -> DataFrame:
    """Return a single row with the payload count and the distinct event id count."""
    events = decode_events(raw, "raw_data", ["event_id"])
    return events.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
    )


def replay(
    raw: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Decode raw payloads into typed plays, optionally filtered to event times in [`start`, `end`).

    The scan cannot be pruned by load time: events arrive days late, and clock skew makes some appear early.
    """
    plays = decode_plays(raw, "raw_data").filter(
        in_time_range(col("event_time"), start, end)
    )
    return plays.select(*EVENT_FIELDS, "event_time", "consumed_at")


def schema_drift(raw: DataFrame) -> DataFrame:
    """Report the top-level keys and JSON types seen per load date, and whether the schema declares each key."""
    documents = raw.filter(is_json(col("raw_data"))).select(
        "consumed_at", try_parse_json("raw_data").alias("json")
    )
    exploded = documents.lateralJoin(
        raw.sparkSession.tvf.variant_explode(col("json").outer())
    )
    return (
        exploded.filter(col("key").isNotNull())
        .groupBy(
            to_date("consumed_at").alias("load_date"),
            col("key").alias("key_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("payload_count"), F.min("consumed_at").alias("first_seen")
        )
        .withColumn("declared", col("key_name").isin(*PAYLOAD_KEYS.values()))
        .select(
            "load_date",
            "key_name",
            "json_type",
            "payload_count",
            "declared",
            "first_seen",
        )
    )


def field_breakdown(raw: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Count plays, listeners and skips grouped by payload fields, which need not be in the declared schema.

    `paths` maps each output column to a dotted path of object keys, such as `client.network`.
    """
    path_segments = {name: path.split(".") for name, path in paths.items()}
    schema = _schema_for(list(path_segments.values())) | {
        field: EVENT_FIELDS[field] for field in ("user_id", "skipped")
    }
    document = col("document")
    group_cols = (
        reduce(Column.getField, path, document).cast("string").alias(name)
        for name, path in path_segments.items()
    )
    return (
        with_parsed_json(raw, "raw_data", schema)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("play_count"),
            count_distinct("document.user_id").alias("unique_listeners"),
            count_if("document.skipped").alias("skip_count"),
        )
    )


def _schema_for(paths: Sequence[Sequence[str]]) -> dict[str, str]:
    """Build a nested struct schema that reads the leaf of each path as a string."""
    subpaths_by_key: dict[str, list[Sequence[str]]] = {}
    for head, *rest in paths:
        subpaths_by_key.setdefault(head, []).append(rest)
    if any(
        any(subpaths) and not all(subpaths) for subpaths in subpaths_by_key.values()
    ):
        raise ValueError("One path may not lie inside another")
    return {
        key: f"struct<{to_ddl(_schema_for(subpaths))}>" if all(subpaths) else "string"
        for key, subpaths in subpaths_by_key.items()
    }


def compact(raw: DataFrame) -> DataFrame:
    """Deduplicate by payload text, keeping the earliest load time."""
    return raw.groupBy("raw_data").agg(F.min("consumed_at").alias("consumed_at"))


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report row counts before and after compaction, and the compacted payload bytes, per load date."""
    load_date = to_date("consumed_at").alias("load_date")
    compacted_stats = after.groupBy(load_date).agg(
        count("*").alias("rows_after"),
        F.sum(octet_length("raw_data")).alias("bytes_after"),
    )
    return (
        before.groupBy(load_date)
        .agg(count("*").alias("rows_before"))
        .join(compacted_stats, "load_date", "left")
        .fillna(0)
    )
