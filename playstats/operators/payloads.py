"""Decoding, validation and encoding of JSON event payloads. All functions also support streaming DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from playstats.functions.numbers import finite_or_null
from playstats.functions.rates import completion_rate
from playstats.functions.strict_json import parse_object, strict_cast
from playstats.operators.events import with_event_time
from playstats.operators.relational import with_column_computed_once
from playstats.schemas import EVENT_FIELDS, PAYLOAD_KEYS, AddedField, Columns

# The default for events without a `source` key, and the keys that a payload may omit.
DEFAULT_SOURCE = "simulator"
OPTIONAL_KEYS = ("source", "completion_rate")


def with_parsed_json(df: DataFrame, payload_col: str, schema: Columns) -> DataFrame:
    """Add `document`, a struct of the JSON keys in `schema`, or null if the payload is not a JSON object.

    The payload may be a string or UTF-8 bytes, and is parsed only once regardless of how the struct is used.
    """
    return with_column_computed_once(
        df, "document", parse_object(col(payload_col).cast("string"), schema)
    )


def decode_events(
    df: DataFrame, payload_col: str = "msg_value", fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse each payload into event columns. Malformed payloads or values produce nulls instead of errors.

    No values are defaulted or recomputed. Selecting a subset of the declared `fields` makes parsing cheaper.
    """
    return _decode(df, payload_col, list(fields)).drop("document")


def decode_plays(
    df: DataFrame, payload_col: str = "msg_value", fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode payloads with `decode_events` and add `event_time`."""
    return with_event_time(decode_events(df, payload_col, [*fields, "event_ts"]))


def _decode(df: DataFrame, payload_col: str, fields: list[str]) -> DataFrame:
    columns = {field: col("document")[PAYLOAD_KEYS[field]] for field in fields}
    if "completion_rate" in columns:
        columns["completion_rate"] = finite_or_null(columns["completion_rate"])
    schema = {PAYLOAD_KEYS[field]: EVENT_FIELDS[field] for field in fields}
    return with_parsed_json(df, payload_col, schema).withColumns(columns)


def payload_keys(payload_col: str = "msg_value") -> Column:
    """Return the top-level keys of a JSON object payload."""
    return json_object_keys(col(payload_col).cast("string"))


def missing_keys(keys: Column) -> Column:
    """Return the required payload keys that are missing from `keys`."""
    return array_except(
        lit([key for key in PAYLOAD_KEYS.values() if key not in OPTIONAL_KEYS]), keys
    )


def unknown_keys(keys: Column, added_fields: Sequence[AddedField] = ()) -> Column:
    """Return the distinct `keys` that are not declared in the event schema or `added_fields`."""
    return array_except(
        keys, lit([*PAYLOAD_KEYS.values(), *(field.path[0] for field in added_fields)])
    )


def validate_events(
    messages: DataFrame, added_fields: Sequence[AddedField] = ()
) -> DataFrame:
    """Decode messages and add `reject_reason`, which is null when the payload keys match the schema.

    The reasons are `not_object`, `missing_key` and `unknown_key`; values are not validated. Accepted
    events get a recomputed completion rate, and the default source if that key is absent.
    The keys of `added_fields` are also allowed, and each is null unless its value has the declared type.
    """
    keys = col("_keys")
    reject_reason = (
        when(col("document").isNull(), "not_object")
        # Fast path: most payloads contain exactly the declared keys in schema order.
        .when(keys == lit(list(PAYLOAD_KEYS.values())), None)
        .when(size(missing_keys(keys)) > 0, "missing_key")
        .when(size(unknown_keys(keys, added_fields)) > 0, "unknown_key")
    )
    derived_columns = {
        "source": when(array_contains(keys, "source"), col("source")).otherwise(
            DEFAULT_SOURCE
        ),
        "completion_rate": completion_rate(col("played_ms"), col("duration_ms")),
        "reject_reason": reject_reason,
    }
    events = _decode(messages, "msg_value", list(EVENT_FIELDS))
    if added_fields:
        events = _with_added_fields(events, added_fields)
    return (
        with_column_computed_once(events, "_keys", payload_keys())
        .withColumns(derived_columns)
        .drop("_keys", "document")
    )


def _with_added_fields(
    messages: DataFrame, added_fields: Sequence[AddedField]
) -> DataFrame:
    def extract_field(field: AddedField) -> Column:
        return strict_cast(
            try_variant_get("_parsed", ".".join(["$", *field.path]), "variant"),
            field.kind,
        )

    parsed = with_column_computed_once(
        messages, "_parsed", try_parse_json(col("msg_value").cast("string"))
    )
    return parsed.withColumns(
        {field.name: extract_field(field) for field in added_fields}
    ).drop("_parsed")


def encode_events(events: DataFrame, keep_rate: bool = False) -> DataFrame:
    """Add `msg_key` (the user id) and `msg_value` (the event JSON). Recomputes the completion rate unless `keep_rate`."""
    columns = {field: col(field) for field in EVENT_FIELDS}
    if not keep_rate:
        columns["completion_rate"] = completion_rate(
            col("played_ms"), col("duration_ms")
        )
    payload = struct(
        *(column.alias(PAYLOAD_KEYS[field]) for field, column in columns.items())
    )
    return events.withColumns(
        {
            "msg_key": col("user_id").cast("binary"),
            "msg_value": to_json(payload, {"ignoreNullFields": "false"}).cast("binary"),
        }
    )
