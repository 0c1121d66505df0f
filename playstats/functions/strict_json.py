"""Strict JSON parsing that requires the entire input to be a single valid JSON value.

`from_json` stops after the first value, so it accepts `{"a": 1} junk` as an object. Wrapping the input
in a two-element array, followed by a sentinel, validates both ends in one pass. The array's key and the
sentinel contain a random token, so the input cannot close the array early or spoof the sentinel.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
)

from playstats.schemas import Columns, to_ddl

_SENTINEL_KEY = f"g{uuid.uuid4().hex[-15:]}"
_SENTINEL_ITEM = f'{{"{_SENTINEL_KEY}":true}}'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# Types that can cause a type mismatch. A string column accepts any value as JSON text.
_CHECKED_TYPES = ("int", "double", "boolean")
# Matches a number that Spark may have reformatted from a literal such as 1.10, 1e3 or -0, either between
# spaces or inside an array or object.
_REFORMATTED_NUMBER_PATTERN = (
    r'[ ,:\[](?<![^"]:)(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")(?:[ ,}\]]|\z)'
)
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches a number that was parsed as a sentinel-prefixed string, either nested or as the entire value.
_MARKED_NUMBER_PATTERN = f'"{_SENTINEL_KEY}([^"]*)"|^{_SENTINEL_KEY}'


def parse_object(text: Column, schema: Columns) -> Column:
    """Parse a JSON object into a struct with the given schema, returning null for any other input.

    A missing value or type mismatch nulls only that field. For duplicate keys, the last value is used.
    String fields receive non-string values as compact JSON, with the original number formatting preserved.
    """
    checked_keys = [
        key for key, data_type in schema.items() if data_type in _CHECKED_TYPES
    ]
    string_keys = [key for key, data_type in schema.items() if data_type == "string"]

    def extract_fields(parsed: Column) -> Column:
        record = parsed[_SENTINEL_KEY][0]
        is_clean = parsed["flawed"].isNull() & ~_has_reformatted_number(
            *(record[key] for key in string_keys)
        )
        return when(
            _has_one_object(parsed),
            when(is_clean, record).otherwise(_let(revalidate(record), restore_numbers)),
        )

    def revalidate(record: Column) -> Column:
        # `from_json` treats some malformed values as type mismatches, and keeps an earlier value when the last
        # value of a duplicate key has the wrong type. The few corrupt records are therefore reparsed as variants.
        def validate_fields(parsed: Column) -> Column:
            variants = parsed[_SENTINEL_KEY][0]
            matches = {
                key: to_json(variants[key]).try_cast(schema[key]) == record[key]
                for key in checked_keys
            }
            values = {key: when(matches[key], record[key]) for key in checked_keys}
            is_valid = (
                _has_one_object(parsed) & parsed["flawed"].isNull() & record.isNotNull()
            )
            return when(is_valid, _with_fields(record, values))

        return _let(
            _parse_object(text, dict.fromkeys(checked_keys, "variant")), validate_fields
        )

    def restore_numbers(record: Column) -> Column:
        def restore(parsed: Column) -> Column:
            unmarked = {
                key: regexp_replace(
                    parsed[_SENTINEL_KEY][0][key], _MARKED_NUMBER_PATTERN, "$1"
                )
                for key in string_keys
            }
            originals = {
                key: when(_has_reformatted_number(record[key]), value)
                for key, value in unmarked.items()
            }
            return _with_fields(
                record,
                {key: value.otherwise(record[key]) for key, value in originals.items()},
            )

        marked = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL_KEY}$2"')
        return (
            _let(_parse_object(marked, dict.fromkeys(string_keys, "string")), restore)
            if string_keys
            else record
        )

    return _let(_parse_object(text, schema), extract_fields)


def is_json(text: Column) -> Column:
    """Return whether the text is valid JSON of any type. Objects skip field extraction, which is cheaper."""

    def is_single_object(parsed: Column) -> Column:
        return _has_one_object(parsed) & parsed["flawed"].isNull()

    def is_single_value(parsed: Column) -> Column:
        return (
            (size(parsed[_SENTINEL_KEY]) == 2)
            & (get(parsed[_SENTINEL_KEY], 1) == _SENTINEL_ITEM)
            & parsed["flawed"].isNull()
        )

    is_valid_object = _let(_parse_object(text, {}), is_single_object)
    is_valid_value = _let(_parse_with_sentinel(text, "string"), is_single_value)
    return (
        when(text.startswith("{"), is_valid_object)
        .otherwise(is_valid_value)
        .eqNullSafe(True)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value, or null if the value is missing."""

    def to_json_type(data_type: Column) -> Column:
        return (
            when(data_type == "STRING", "string")
            .when(data_type == "BOOLEAN", "boolean")
            .when(data_type == "VOID", "null")
            .when(data_type.startswith("OBJECT"), "object")
            .when(data_type.startswith("ARRAY"), "array")
            .when(data_type.isNotNull(), "number")
        )

    return _let(schema_of_variant(value), to_json_type)


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to `string`, `bigint` or `boolean` without coercion, returning null on a type mismatch.

    For `array<string>`, keep only the string elements of the array.
    """
    if data_type == "array<string>":
        return array_compact(
            transform(
                value.try_cast("array<variant>"),
                lambda item: strict_cast(item, "string"),
            )
        )
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def _parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse into a struct of the sentinel-terminated array and the corrupt record column, `flawed`."""
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_ITEM}]}}"))
    return from_json(
        wrapped, f"{_SENTINEL_KEY} array<{element_type}>, flawed string", _JSON_OPTIONS
    )


def _parse_object(text: Column, schema: Columns) -> Column:
    return _parse_with_sentinel(
        text, f"struct<{to_ddl({**schema, _SENTINEL_KEY: 'boolean'})}>"
    )


def _has_one_object(parsed: Column) -> Column:
    return (size(parsed[_SENTINEL_KEY]) == 2) & get(parsed[_SENTINEL_KEY], 1)[
        _SENTINEL_KEY
    ]


def _has_reformatted_number(*values: Column) -> Column:
    return concat_ws(" ", lit(""), *values).rlike(_REFORMATTED_NUMBER_PATTERN)


def _with_fields(record: Column, values: dict[str, Column]) -> Column:
    for key, value in values.items():
        record = record.withField(f"`{key}`", value)
    return record


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it multiple times."""
    return transform(array(value), body)[0]
