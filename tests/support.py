"""Shared test helpers. All listeners, tracks and payloads in the tests are synthetic."""

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playstats import schemas
from playstats.operators.events import with_event_time
from playstats.plans import sql
from playstats.schemas import MESSAGE, PAYLOAD_KEYS, PLAY_EVENT, PLAY_TOPIC, Columns
from playstats.sources.dataset import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(
    columns: Columns, records: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Create an Arrow table from tuples or dictionaries. Columns missing from a dictionary are null."""
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(columns, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(
    spark: SparkSession, columns: Columns | str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    if isinstance(columns, str):
        columns = schemas.columns(columns)
    return spark.createDataFrame(
        create_arrow_table(columns, records), schemas.to_ddl(columns)
    )


def make_timestamp(clock: str, day: int = 18) -> datetime:
    """Return a timestamp for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d}T{clock}")


def event(clock: str = "00:00:00", **changes) -> dict:
    """Build a valid, fully populated play event, with optional field overrides."""
    return {
        "event_id": "e1",
        "user_id": "u1",
        "track_id": "t1",
        "track_name": "First Song",
        "artist_id": "a1",
        "artist_name": "First Band",
        "duration_ms": 200_000,
        "played_ms": 200_000,
        "skipped": False,
        "device": "mobile",
        "country": "US",
        "event_ts": f"2025-03-18T{clock}+00:00",
        "source": "player",
        "completion_rate": 1.0,
    } | changes


def create_plays_df(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    return with_event_time(create_df(spark, PLAY_EVENT, events))


def make_payload(fields: Mapping, without: Sequence[str] = ()) -> str:
    return json.dumps(
        {
            PAYLOAD_KEYS.get(name, name): value
            for name, value in fields.items()
            if name not in without
        }
    )


def make_message(offset: int, value: Mapping | str | bytes | None, **changes) -> dict:
    """Build a topic message whose value is an event, a string or raw bytes."""
    payload = make_payload(value) if isinstance(value, Mapping) else value
    return {
        "topic": PLAY_TOPIC,
        "partition_id": 0,
        "msg_offset": offset,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "logged_at": make_timestamp("00:00:00"),
    } | changes


def create_messages_df(
    spark: SparkSession, values: Iterable[Mapping | str | bytes | None]
) -> DataFrame:
    return create_df(
        spark,
        MESSAGE,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    """Expand any shared SQL fragments in a statement, run it in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.expand_fragments(statement)).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, using float values only as tie-breakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        floats = [value for value in row if isinstance(value, float)]
        return exact_key, [
            (True, 0.0) if math.isnan(value) else (False, value) for value in floats
        ]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def list_data_files(df: DataFrame) -> set[Path]:
    """Return the paths of a table's data files. Spark gives every file it writes a unique name."""
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}
