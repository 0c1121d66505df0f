"""Column expressions for strings, hashes and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    sha2,
    struct,
    to_json,
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_null_or_empty(text: Column) -> Column:
    """Return whether a string is null or empty. Whitespace does not count as empty."""
    return text.isNull() | (text == "")


def first_non_empty(*column_names: str) -> Column:
    """Return the first value among the named columns that is neither null nor empty."""
    return coalesce(*(nullif(col(name), lit("")) for name in column_names))


def hash_columns(*columns: Column | str) -> Column:
    """Return a SHA-256 hex digest of the columns. Rows share a digest only if their values are equal."""
    return sha2(to_json(struct(*columns)), 256)


def stable_uuid(*columns: Column | str) -> Column:
    """Derive a name-based UUID (version 8) from the columns, so ids are deterministic across runs."""
    return regexp_replace(
        hash_columns(*columns), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
