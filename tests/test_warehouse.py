import os
import uuid
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, upper, when

from playstats import loads, verification
from playstats.locations import Location
from playstats.plans import sql, streams
from playstats.sources import tables
from playstats.sources.warehouse import (
    WarehouseReader,
    open_warehouse,
    initialize_warehouse,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    list_data_files,
    get_data_dir,
    event,
    create_df,
    create_plays_df,
    query,
    rows,
)

STATS = tables.AGG_DEVICE_STATS
DAILY = tables.DAILY_ARTISTS


@pytest.fixture
def database(spark):
    """JDBC warehouse backed by Spark's bundled Derby, which runs in memory and opens no port."""
    return open_warehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["warehouse", "database"])
def either(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def connector(spark):
    """Warehouse that simulates an external connector with Spark's JDBC source and in-memory Derby."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return open_warehouse(
        spark,
        f"connector:jdbc?url={url}&dbtable={{layer}}_{{table}}&pushDownPredicate=false",
    )


@pytest.fixture(params=["warehouse", "database", "connector"])
def anywhere(request):
    return request.getfixturevalue(request.param)


def create_device_stats_df(spark, *counts: tuple[int, str | None, int]):
    """Create a device rollup DataFrame from (day, device, play count) tuples."""
    records = [
        {
            "window_start": make_timestamp("02:30:00", day),
            "device": device,
            "play_count": play_count,
        }
        for day, device, play_count in counts
    ]
    return create_df(spark, STATS.columns, records).drop("loaded_at")


def read_device_stats(warehouse, predicate=None) -> list[tuple]:
    return rows(
        warehouse.read(STATS, predicate).select(
            F.day("window_start"), "device", "play_count"
        )
    )


def test_initialization_creates_empty_tables_and_is_idempotent(spark, either):
    initialize_warehouse(either)
    assert all(
        dict(either.read(table).dtypes) == table.columns for table in tables.CORE_TABLES
    )
    raw_rows = [
        ('{"note": "' + "é" * 40_000 + '"}', make_timestamp("01:02:03.000004"), None),
        (None, make_timestamp("01:02:04"), "<html>"),
    ]
    either.append(
        tables.RAW_PLAY_EVENTS,
        create_df(spark, tables.RAW_PLAY_EVENTS.columns, raw_rows),
    )
    either.append(STATS, create_device_stats_df(spark, (1, "tv", 5)))
    initialize_warehouse(either)
    assert rows(either.read(tables.RAW_PLAY_EVENTS)) == raw_rows
    assert rows(
        verification.table_counts(either), "table_name", "row_count", "stamped_rows"
    ) == [
        ("agg_artist_plays", 0, 0),
        ("agg_device_stats", 1, 1),
        ("agg_track_plays", 0, 0),
        ("play_events", 2, 2),
    ]


def test_append_is_idempotent_per_load_id(spark, either):
    for load_id in ("first", "first", "second"):
        either.append(
            STATS, create_device_stats_df(spark, (1, "tv", 5), (2, None, 6)), load_id
        )
    assert read_device_stats(either) == [(1, "tv", 5)] * 2 + [(2, None, 6)] * 2
    assert (
        read_device_stats(either, col("window_date") == date(2025, 3, 2))
        == [(2, None, 6)] * 2
    )


def test_replayed_load_removes_its_rows_from_dates_it_no_longer_covers(spark, either):
    either.append(
        STATS, create_device_stats_df(spark, (1, "tv", 5), (2, "tv", 6)), "it's a/b=c"
    )
    either.append(STATS, create_device_stats_df(spark, (1, "car", 1)), "it s a b c")
    either.append(STATS, create_device_stats_df(spark, (2, "tv", 7)), "it's a/b=c")
    assert read_device_stats(either) == [(1, "car", 1), (2, "tv", 7)]


def test_replayed_load_preserves_previous_run_files_without_accumulating_versions(
    spark, tmp_path
):
    def append_batch(warehouse, batch_id: int):
        warehouse.append(
            recent_ids_table,
            create_df(spark, recent_ids_table.columns, [{"event_id": str(batch_id)}]),
            f"turn-{batch_id % 2}",
        )

    recent_ids_table = tables.RECENT_EVENT_IDS
    previous_warehouse, current_warehouse = (
        open_warehouse(spark, str(tmp_path)) for _ in range(2)
    )
    for batch_id in range(2):
        append_batch(previous_warehouse, batch_id)
    snapshot_df = previous_warehouse.read(recent_ids_table)
    for batch_id in range(2, 8):
        append_batch(current_warehouse, batch_id)
    assert rows(current_warehouse.read(recent_ids_table), "event_id") == [
        ("6",),
        ("7",),
    ]
    assert rows(snapshot_df, "event_id") == [("0",), ("1",)]
    assert len(list(tmp_path.glob("*/*/version=*"))) == 3


def test_replace_accepts_rows_derived_from_target_table(spark, either):
    either.append(STATS, create_device_stats_df(spark, (1, "tv", 5), (2, "tv", 6)))
    either.replace(
        STATS,
        either.read(STATS)
        .filter("play_count > 5")
        .withColumn("device", upper("device")),
    )
    either.append(STATS, create_device_stats_df(spark, (3, "tv", 7)))
    assert read_device_stats(either) == [(2, "TV", 6), (3, "tv", 7)]


def test_upsert_matches_null_keys_and_is_idempotent(spark, either):
    either.append(
        STATS, create_device_stats_df(spark, (1, "tv", 1), (1, None, 2), (2, "tv", 3))
    )
    either.upsert(STATS, create_device_stats_df(spark, (1, "car", 4)))
    for _ in range(2):
        either.upsert(
            STATS,
            create_device_stats_df(spark, (1, None, 20), (1, "watch", 5), (3, "tv", 6)),
        )
    first_day_rows = [(1, "car", 4), (1, "tv", 1), (1, "watch", 5), (1, None, 20)]
    assert read_device_stats(either) == [*first_day_rows, (2, "tv", 3), (3, "tv", 6)]


def test_partition_overwrite_preserves_other_partitions(spark, either):
    for daily_artists in ([(1, "a"), (2, "a"), (2, "b")], [(2, "c"), (3, "c")]):
        records = [
            {"play_date": date(2025, 3, day), "artist_id": artist_id}
            for day, artist_id in daily_artists
        ]
        either.replace_splits(DAILY, create_df(spark, DAILY.columns, records))
    assert rows(either.read(DAILY).select(F.day("play_date"), "artist_id")) == [
        (1, "a"),
        (2, "c"),
        (3, "c"),
    ]


def test_failed_write_leaves_table_unchanged(spark, either):
    either.append(
        STATS, create_device_stats_df(spark, (1, "tv", 5), (1, "car", 6)), "first"
    )
    failing_expr = when(col("device") == "car", raise_error("lost")).otherwise(9)
    failing_df = (
        either.read(STATS).repartition(2).withColumn("play_count", failing_expr)
    )
    for write in (
        either.replace,
        either.upsert,
        lambda table, df: either.append(table, df, "first"),
    ):
        with pytest.raises(PySparkException, match="lost"):
            write(STATS, failing_df)
        assert read_device_stats(either) == [(1, "car", 6), (1, "tv", 5)]
    either.replace(STATS, create_device_stats_df(spark, (4, "tv", 1)))
    assert read_device_stats(either) == [(4, "tv", 1)]


def test_database_rejects_strings_that_would_be_truncated(spark, database):
    database.append(STATS, create_device_stats_df(spark, (1, "tv", 5)))
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.replace(STATS, create_device_stats_df(spark, (1, "x" * 40_000, 6)))
    assert read_device_stats(database) == [(1, "tv", 5)]


def test_database_rejects_duplicate_rows_staged_by_task_retry(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: [original_save(writer, mode="append") for _ in range(2)],
    )
    with pytest.raises(OSError, match="twice"):
        database.append(STATS, create_device_stats_df(spark, (1, "tv", 5)))
    assert read_device_stats(database) == []


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.append(
        STATS, create_device_stats_df(spark, (1, "tv", 1), (2, "tv", 2)), "first"
    )
    warehouse.append(STATS, create_device_stats_df(spark, (1, "car", 3)), "second")
    files_before = list_data_files(warehouse.read(STATS))
    warehouse.upsert(STATS, create_device_stats_df(spark, (1, "tv", 10)))
    changed_files = files_before ^ list_data_files(warehouse.read(STATS))
    assert {file.parts[-3:-1] for file in changed_files} == {
        ("window_date=2025-03-01", "load_id=first")
    }


def test_failed_commit_preserves_existing_rows(spark, warehouse, monkeypatch):
    warehouse.append(STATS, create_device_stats_df(spark, (1, "tv", 1), (2, "tv", 2)))
    updates_df = create_device_stats_df(spark, (1, "tv", 10), (2, "tv", 20))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", Mock(side_effect=OSError("power cut")))
        warehouse.upsert(STATS, updates_df)
    assert read_device_stats(warehouse) == [(1, "tv", 1), (2, "tv", 2)]
    warehouse.upsert(STATS, updates_df)
    assert read_device_stats(warehouse) == [(1, "tv", 10), (2, "tv", 20)]


def test_load_replayed_after_upsert_replaces_its_own_rows(spark, either):
    either.append(
        STATS, create_device_stats_df(spark, (1, "tv", 1), (2, "tv", 2)), "it's a/b=c"
    )
    either.upsert(STATS, create_device_stats_df(spark, (1, "tv", 10), (3, "tv", 3)))
    either.append(
        STATS, create_device_stats_df(spark, (1, "tv", 1), (2, "tv", 2)), "it's a/b=c"
    )
    assert read_device_stats(either) == [(1, "tv", 1), (2, "tv", 2), (3, "tv", 3)]


def test_replace_windows_removes_stale_and_duplicate_rows_in_range(spark, anywhere):
    for load_id in ("first", "second"):
        anywhere.append(
            STATS,
            create_device_stats_df(
                spark, (1, "tv", 1), (2, "tv", 2), (3, "stale", 3), (4, "tv", 4)
            ),
            load_id,
        )
    anywhere.replace_windows(
        STATS,
        create_device_stats_df(spark, (2, "tv", 20)),
        make_timestamp("02:30:00", 2),
        make_timestamp("02:30:00", 4),
    )
    assert (
        read_device_stats(anywhere)
        == [(1, "tv", 1)] * 2 + [(2, "tv", 20)] + [(4, "tv", 4)] * 2
    )


def test_connector_supports_upsert_and_partition_overwrite(spark, connector):
    initialize_warehouse(connector)
    for play_count in (1, 2):
        connector.upsert(
            STATS,
            create_device_stats_df(
                spark, (1, None, play_count), (play_count + 1, "tv", 5)
            ),
        )
    connector.replace_splits(STATS, create_device_stats_df(spark, (3, "car", 6)))
    assert read_device_stats(connector) == [(1, None, 2), (2, "tv", 5), (3, "car", 6)]


def test_path_based_connector_is_append_only(spark, tmp_path):
    orc_warehouse = open_warehouse(
        spark, f"connector:orc?path={tmp_path}/{{layer}}/{{table}}"
    )
    orc_warehouse.append(STATS, create_device_stats_df(spark, (1, "tv", 1)))
    for write in (orc_warehouse.replace, orc_warehouse.upsert):
        with pytest.raises(ValueError, match="only takes appends"):
            write(STATS, create_device_stats_df(spark, (1, "tv", 2)))
    assert read_device_stats(orc_warehouse) == [(1, "tv", 1)]


def test_listener_upsert_writes_only_updated_rows(spark, warehouse):
    def upsert_listeners(listener_count: int, play_count: int):
        records = [
            {"user_id": str(user_id), "play_count": play_count}
            for user_id in range(listener_count)
        ]
        warehouse.upsert(totals_table, create_df(spark, totals_table.columns, records))

    totals_table = tables.LISTENER_TOTALS
    upsert_listeners(5000, play_count=1)
    files_before = list_data_files(warehouse.read(totals_table))
    upsert_listeners(100, play_count=2)
    assert (
        spark.read.parquet(
            *map(str, files_before ^ list_data_files(warehouse.read(totals_table)))
        ).count()
        == 100
    )
    for _ in range(2):
        assert rows(warehouse.read(totals_table).groupBy("play_count").count()) == [
            (1, 4900),
            (2, 100),
        ]
        warehouse.compact(totals_table, timedelta(hours=1))
    assert len(warehouse.folders(totals_table)) == 1


def test_compaction_merges_only_inactive_partitions(spark, warehouse):
    for play_count in range(3):
        warehouse.append(
            STATS,
            create_device_stats_df(spark, (1, "tv", play_count), (2, "tv", play_count)),
        )
    rows_before = read_device_stats(warehouse)
    files_before = list_data_files(warehouse.read(STATS))
    inactive_files = {file for file in files_before if "2025-03-01" in str(file)}
    for file in inactive_files:
        os.utime(file, (0, 0))
    warehouse.compact(STATS, timedelta(hours=1))
    files_after = list_data_files(warehouse.read(STATS))
    assert (
        read_device_stats(warehouse) == rows_before
        and files_before - files_after == inactive_files
        and len(files_after - files_before) == 1
    )


def test_tables_are_replaced_together_only_after_validation_passes(spark, anywhere):
    anywhere.append(STATS, create_device_stats_df(spark, (1, "tv", 1)))
    anywhere.create(DAILY)
    dfs_by_table = {
        DAILY: create_df(spark, DAILY.columns, [{"artist_id": "a"}]),
        STATS: create_device_stats_df(spark, (2, "tv", 2)),
    }
    with pytest.raises(ValueError, match="unsound"):
        anywhere.replace_if_sound(dfs_by_table, Mock(side_effect=ValueError("unsound")))
    assert (
        read_device_stats(anywhere) == [(1, "tv", 1)] and anywhere.read(DAILY).isEmpty()
    )
    anywhere.replace_if_sound(dfs_by_table, Mock())
    assert (
        read_device_stats(anywhere) == [(2, "tv", 2)]
        and anywhere.read(DAILY).count() == 1
    )


def test_separate_session_queries_by_qualified_name_and_sees_new_loads(spark, tmp_path):
    warehouse_url = f"{tmp_path}?format=orc&compression=zlib"
    warehouse = open_warehouse(spark, warehouse_url)
    reader = WarehouseReader(spark.newSession(), warehouse_url)
    for load_count in (1, 2):
        warehouse.append(
            STATS, create_device_stats_df(spark, (1, "streaming.agg_device_stats", 1))
        )
        result_df = reader.sql(
            f"SELECT count(*) FROM Streaming.agg_device_stats WHERE device = '{STATS}'"
        )
        assert rows(result_df) == [(load_count,)]
    assert all(
        file.name.endswith(".zlib.orc")
        for file in list_data_files(warehouse.read(STATS))
    )


def test_append_rejects_table_with_legacy_layout(spark, warehouse):
    warehouse.append(STATS, create_device_stats_df(spark, (1, "tv", 1)))
    version_dir = Path(warehouse.location(STATS).path)
    version_dir.rename(version_dir.with_name("v000000"))
    with pytest.raises(ValueError, match="earlier release"):
        warehouse.append(STATS, create_device_stats_df(spark, (2, "tv", 2)))


def test_rejects_write_modes_unsupported_by_table_layout(spark, warehouse):
    for write, table in [
        (warehouse.append, DAILY),
        (warehouse.upsert, DAILY),
        (warehouse.replace_splits, STATS),
    ]:
        with pytest.raises(ValueError, match=str(table)):
            write(table, spark.range(1))


@pytest.mark.parametrize(
    "address", ["jdbc:derby:memory:%s;create=true", "connector:orc?path=%s/{table}"]
)
def test_rollup_job_matches_reference_sql_on_jdbc_and_connector_backends(
    spark, tmp_path, address
):
    data_dir = get_data_dir("sf0.001")
    totals_df = streams.run_window_rollups(
        spark, data_dir, destination=address % tmp_path
    )
    assert_same_rows(
        rows(totals_df), query(data_dir, sql.load_statement("run_window_rollups"))
    )


def test_three_rollups_load_concurrently_into_new_database(spark, database):
    loads.append_rollups(database, create_plays_df(spark, [event()]), "first")
    assert rows(verification.window_totals(database), "play_count") == [(1,)] * 3
