import json
import logging
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playstats import loads, verification
from playstats.operators import facts, rollups
from playstats.schemas import CATALOG_ENTRY, CHART_RESPONSE, PLAY_EVENT, RAW_EVENT
from playstats.sources import tables
from tests.support import (
    make_timestamp,
    list_data_files,
    event,
    create_df,
    create_messages_df,
    make_payload,
    create_plays_df,
    rows,
)


def get_seen_day_columns():
    return F.day("first_seen"), F.day("last_seen")


def test_validation_quarantines_invalid_payload_with_reject_reason(spark, warehouse):
    loads.validate_and_load_messages(
        warehouse, create_messages_df(spark, [event(), "<html>"])
    )
    assert rows(warehouse.read(tables.VALID_EVENTS), "msg_offset", "event_id") == [
        (0, "e1")
    ]
    assert rows(
        warehouse.read(tables.REJECTED_MESSAGES), "msg_value", "reject_reason"
    ) == [(b"<html>", "not_object")]


def test_interrupted_quarantine_reprocessing_can_be_retried_without_rewriting_events(
    spark, warehouse
):
    extended_event = event(
        client={"app_version": 7, "network": "wifi"}, experiments=["a", 1, None, "a"]
    )
    loads.validate_and_load_messages(
        warehouse,
        create_messages_df(spark, [event(), extended_event, event(client={}, debug=1)]),
    )
    initial_files = list_data_files(warehouse.read(tables.VALID_EVENTS))
    with pytest.raises(OSError, match="power cut"):
        loads.reprocess_quarantined_messages(
            Mock(wraps=warehouse, replace=Mock(side_effect=OSError("power cut")))
        )
    for _ in range(2):
        loads.reprocess_quarantined_messages(warehouse)

    valid_df = warehouse.read(tables.EXTENDED_EVENTS)
    actual = rows(valid_df, "msg_offset", "app_version", "network", "experiments")
    assert actual == [
        (0, None, None, None),
        (1, None, "wifi", ["a", "a"]),
    ] and initial_files < list_data_files(valid_df)
    assert rows(warehouse.read(tables.REJECTED_MESSAGES), "msg_offset") == [(2,)]


def test_facts_join_track_version_as_of_play_date_and_are_validated(spark, warehouse):
    snapshots = [(2, "t1", "Old"), (4, "other", "Other"), (6, "t1", "New")]
    entries = [
        {
            "entry_id": day,
            "root_rank": 1,
            "snapshot_name": f"2025-03-0{day}",
            "id": track,
            "name": title,
        }
        for day, track, title in snapshots
    ]
    plays = [
        event(event_id=str(day), event_ts=make_timestamp("12:00:00", day).isoformat())
        for day in (1, 2, 3, 3, 4, 7)
    ]
    events_df = create_df(
        spark, PLAY_EVENT, [*plays, event(event_id=None), event(event_ts="soon")]
    )
    loads.build_play_facts(
        warehouse, events_df, create_df(spark, CATALOG_ENTRY, entries)
    )

    facts_df = warehouse.read(tables.PLAY_FACTS)
    versions_df = warehouse.read(tables.TRACK_HISTORY)
    assert rows(facts_df, "event_id", "track_name") == [
        ("1", None),
        ("2", "Old"),
        ("3", "Old"),
        ("4", None),
        ("7", "New"),
    ]
    assert rows(warehouse.read(tables.SET_ASIDE_PLAYS), "reason") == [
        ("no_event_id",),
        ("no_event_time",),
    ]
    with pytest.raises(ValueError, match="5 event ids"):
        facts.validate_facts(facts_df.union(facts_df), versions_df)
    with pytest.raises(ValueError, match="1 track versions"):
        facts.validate_facts(facts_df, versions_df.filter("track_name != 'Old'"))


def test_fact_validation_treats_null_ids_as_duplicates_and_allows_null_version_keys(
    spark,
):
    records = [
        ("a", "t1", "1"),
        ("A", "t1", "1"),
        ("", "unlisted", None),
        (None, None, "2"),
    ]
    facts_df = create_df(
        spark, "event_id string, track_id string, valid_from string", records
    )
    versions_df = create_df(
        spark, "track_id string, valid_from string", [("t1", "1")] * 2
    )
    facts.validate_facts(facts_df, versions_df)
    facts.validate_facts(facts_df.limit(0), versions_df.limit(0))
    with pytest.raises(ValueError, match="^1 event ids"):
        facts.validate_facts(
            facts_df.union(facts_df.filter("event_id is null")), versions_df.limit(0)
        )
    with pytest.raises(ValueError, match="to 1 track versions"):
        facts.validate_facts(facts_df, versions_df.limit(0))


def test_rebuild_overwrites_all_rollups_and_checks_detect_duplicate_load(
    spark, warehouse
):
    def get_failed_checks():
        return rows(
            verification.run_rollup_checks(warehouse).filter("not passed"),
            "table_name",
            "check_name",
            "failed_rows",
        )

    loads.append_rollups(
        warehouse, create_plays_df(spark, [event("09:00:00")]), "outdated"
    )
    loads.rebuild_rollups(
        warehouse,
        create_df(
            spark,
            RAW_EVENT,
            [(make_payload(event()), make_timestamp("00:00:00", 30))] * 2,
        ),
    )
    assert (
        rows(verification.window_totals(warehouse).drop("table_name"))
        == [(make_timestamp("00:00:00"), 1, 2, 1)] * 3
    )
    assert get_failed_checks() == []

    duplicate_df = warehouse.read(tables.AGG_TRACK_PLAYS).withColumn(
        "skip_count", lit(3)
    )
    warehouse.append(tables.AGG_TRACK_PLAYS, duplicate_df)
    assert get_failed_checks() == [
        ("agg_artist_plays", "window_total_short", 1),
        ("agg_device_stats", "window_total_short", 1),
        ("agg_track_plays", "key_repeated", 2),
        ("agg_track_plays", "skips_exceed_plays", 1),
    ]


def test_backfill_recomputes_full_windows_only_for_requested_range(spark, warehouse):
    plays = [event(time_of_day) for time_of_day in ("00:02:00", "00:07:00", "00:12:00")]
    loads.append_rollups(warehouse, create_plays_df(spark, plays), "live")
    loads.append_rollups(
        warehouse,
        create_plays_df(spark, [plays[1], event("00:07:00", device="stale")]),
        "doubled",
    )
    raw_df = create_df(
        spark,
        RAW_EVENT,
        [(make_payload(fields), make_timestamp("09:00:00")) for fields in plays * 2],
    )
    loads.backfill_rollups(
        warehouse,
        raw_df,
        start=make_timestamp("00:01:00"),
        end=make_timestamp("00:06:00"),
    )
    totals = rows(
        verification.window_totals(warehouse)
        .select("window_start", "play_count")
        .distinct()
    )
    assert totals == [
        (make_timestamp("00:00"), 1),
        (make_timestamp("00:05"), 2),
        (make_timestamp("00:10"), 1),
    ]


def test_catalog_refresh_replaces_the_table_and_logs_its_source(
    spark, warehouse, caplog
):
    with caplog.at_level(logging.INFO, "playstats"):
        for name in ("old", "new"):
            entry = {"entry_id": 1, "root_rank": 1, "snapshot_name": name, "id": name}
            loads.refresh_catalog(warehouse, create_df(spark, CATALOG_ENTRY, [entry]))
    assert rows(warehouse.read(tables.TRACK_CATALOG), "track_id", "weight") == [
        ("new", 1.0)
    ]
    assert "1 tracks" in caplog.messages[-1] and "new" in caplog.messages[-1]


def test_chart_upsert_is_idempotent_and_handles_out_of_order_loads(spark, warehouse):
    def upsert_chart(day: int, *tracks: str):
        body = json.dumps(
            {
                "tracks": {
                    "track": [{"mbid": track, "playcount": day} for track in tracks]
                }
            }
        )
        loads.upsert_chart_tracks(
            warehouse,
            create_df(
                spark, CHART_RESPONSE, [(day, make_timestamp("00:00:00", day), body)]
            ),
        )

    upsert_chart(9, "both", "late")
    upsert_chart(1, "both", "early")
    upsert_chart(1, "both", "early")
    stored_df = warehouse.read(tables.CHART_TRACKS).select(
        "track_id", "popularity", *get_seen_day_columns()
    )
    assert rows(stored_df) == [("both", 9, 1, 9), ("early", 1, 1, 1), ("late", 9, 9, 9)]


def test_staging_merge_keeps_latest_record_regardless_of_load_order(spark, warehouse):
    def merge_batch(day: int, *events: dict):
        records = [
            (make_payload(fields), make_timestamp("00:00:00", day)) for fields in events
        ]
        loads.merge_plays(
            warehouse,
            create_df(spark, "payload string, arrived_at timestamp_ntz", records),
        )

    merge_batch(19, event(device=None), event(event_id="e2"))
    for _ in range(2):
        merge_batch(
            17, event(device="tablet"), event(event_id=None), event(event_id=None)
        )
    staged_df = warehouse.read(tables.STAGED_PLAYS).select(
        "event_id", "device", *get_seen_day_columns()
    )
    assert rows(staged_df) == [("e1", None, 17, 19), ("e2", "mobile", 19, 19)]
    assert warehouse.read(tables.UNIDENTIFIED_PAYLOADS).count() == 2


def test_staging_merge_rewrites_only_partitions_with_matched_events(spark, warehouse):
    def merge_batch(*arrivals: tuple[str, int | None]):
        records = [
            (
                make_payload(event(event_id=event_id)),
                day and make_timestamp("00:00:00", day),
            )
            for event_id, day in arrivals
        ]
        loads.merge_plays(
            warehouse,
            create_df(spark, "payload string, arrived_at timestamp_ntz", records),
        )
        return warehouse.read(tables.STAGED_PLAYS)

    initial_files = list_data_files(
        merge_batch(
            ("a", 1), ("b", 2), ("c", 2), ("undated", None), ("still undated", None)
        )
    )
    staged_df = merge_batch(("b", 1), ("d", 3), ("undated", 3))
    rewritten_partitions = {
        file.parent.name.removeprefix("staged_date=")
        for file in initial_files - list_data_files(staged_df)
    }
    assert rewritten_partitions == {"2025-03-02", "__HIVE_DEFAULT_PARTITION__"}
    first_seen_days = dict(rows(staged_df.select("event_id", F.day("first_seen"))))
    assert (
        first_seen_days
        == {"a": 1, "b": 1, "c": 2, "d": 3, "undated": 3, "still undated": None}
        and staged_df.count() == 6
    )


def test_daily_mart_rebuilds_only_affected_partitions_and_deduplicates_plays(
    spark, warehouse
):
    def load_batch(*plays: tuple[int, str]):
        events = [
            event(event_ts=make_timestamp("12:00:00", day).isoformat(), track_id=track)
            for day, track in plays
        ]
        loads.load_daily_artists(warehouse, create_df(spark, PLAY_EVENT, events))

    load_batch((1, "t1"), (2, "t1"))
    initial_files = list_data_files(warehouse.read(tables.DAILY_ARTISTS))
    for _ in range(2):
        load_batch((2, "t1"), (2, "t2"))
    mart_df = warehouse.read(tables.DAILY_ARTISTS).withColumn("day", F.day("play_date"))
    assert rows(mart_df, "day", "play_count", "unique_listeners", "unique_tracks") == [
        (1, 1, 1, 1),
        (2, 2, 1, 2),
    ]
    assert {file.parent.name for file in initial_files ^ list_data_files(mart_df)} == {
        "play_date=2025-03-02"
    }


def test_late_data_correction_counts_distinct_listeners_and_is_idempotent(
    spark, warehouse
):
    on_time = make_timestamp("00:07:00")
    late = make_timestamp("00:07:00.000001")
    arrivals = [("both", on_time), ("both", late), ("punctual", on_time), (None, late)]
    plays_df = create_plays_df(
        spark, [event(artist_id=artist, consumed_at=time) for artist, time in arrivals]
    )
    warehouse.append(
        tables.AGG_ARTIST_PLAYS, rollups.artist_plays(plays_df.filter(~loads.is_late()))
    )

    changes_df = loads.correct_artist_rollup(warehouse, plays_df, loads.is_late())
    reported_changes = rows(changes_df, "artist_id", "change_kind", "old_play_count")
    assert reported_changes == [("both", "updated", 1), (None, "inserted", None)]
    loads.correct_artist_rollup(warehouse, plays_df, loads.is_late())
    stored_rows = rows(
        warehouse.read(tables.AGG_ARTIST_PLAYS),
        "artist_id",
        "play_count",
        "unique_listeners",
    )
    assert stored_rows == [("both", 2, 1), ("punctual", 1, 1), (None, 1, 1)]
