"""Tests for streaming queries across micro-batches, restarts and failures."""

import logging
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_sort, col, collect_list

from playstats.functions.times import time_range_conditions
from playstats.operators import rollups
from playstats.operators.payloads import decode_plays
from playstats.plans import audits, sql, streams
from playstats.plans.workspace import Workspace
from playstats.schemas import (
    LISTEN,
    MESSAGE,
    PLAY_EVENT,
    PLAY_TOPIC,
    SKIP_TOPIC,
    TRACK,
    to_ddl,
)
from playstats.scratch import materialize
from playstats.session import configure_session
from playstats.sources import tables
from playstats.sources.topics import FolderTopics, Intake
from playstats.streaming import arrivals, queries
from playstats.streaming.job import BACKLOG, StreamJob
from playstats.streaming.supervision import log_progress, run, running
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_data_dir,
    event,
    create_df,
    make_message,
    create_plays_df,
    query,
    rows,
)

HOURLY = replace(BACKLOG, interval=timedelta(hours=1))


@pytest.fixture
def job(spark, warehouse, tmp_path):
    return StreamJob(
        FolderTopics(spark, str(tmp_path / "topics")),
        warehouse,
        str(tmp_path / "checkpoints"),
        BACKLOG,
    )


@pytest.fixture
def deliver(spark, job):
    offsets = count()

    def append_messages(*values, **metadata):
        messages_df = create_df(
            spark,
            MESSAGE,
            [make_message(next(offsets), value, **metadata) for value in values],
        )
        job.topics.append(messages_df.coalesce(1))

    return append_messages


def crash_before_checkpoint_commit(job: StreamJob, start_query, batches: int) -> None:
    """Run a query that fails after writing its last batch to the table but before committing it to the checkpoint."""
    hook = Mock(side_effect=[*[None] * (batches - 1), OSError("power cut")])
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(replace(job, after_batch=hook), [start_query])


def test_restart_restores_open_windows_and_drops_late_events(job, deliver, caplog):
    deliver(event("00:01:00"), event("00:06:00"), event("00:08:00", user_id="u2"))
    run(job, [queries.artist_plays])
    deliver(
        event("00:02:00", user_id="too late"),
        event("00:05:30"),
        event("00:12:00", user_id="still open"),
    )
    with caplog.at_level(logging.INFO, "playstats"):
        run(job, [queries.artist_plays])

    rollup_df = job.warehouse.read(tables.AGG_ARTIST_PLAYS).filter(
        "loaded_at is not null"
    )
    assert rows(rollup_df, "window_start", "play_count", "unique_listeners") == [
        (make_timestamp("00:00"), 1, 1),
        (make_timestamp("00:05"), 3, 2),
    ]
    assert "dropped 1 late rows" in caplog.text and "wrote 1 rows" in caplog.text


def test_window_replayed_after_crash_is_not_duplicated(job, deliver):
    deliver(event("00:01:00"), event("01:00:00"))
    crash_before_checkpoint_commit(job, queries.device_stats, batches=2)
    assert job.warehouse.read(tables.AGG_DEVICE_STATS).count() == 1
    run(job, [queries.device_stats])
    assert rows(job.warehouse.read(tables.AGG_DEVICE_STATS), "play_count") == [(1,)]


def test_raw_landing_starts_at_latest_offset_and_writes_exactly_once(job, deliver):
    job = replace(job, settings=replace(BACKLOG, intake=Intake("latest")))
    deliver('"before the first start"')
    run(job, [queries.raw_landing])
    deliver('"sent twice"', '"sent twice"')
    crash_before_checkpoint_commit(job, queries.raw_landing, batches=1)
    deliver("<html>")
    for _ in range(2):
        run(job, [queries.raw_landing])
    raw_rows = rows(job.warehouse.read(tables.RAW_PLAY_EVENTS), "raw_data", "raw_text")
    assert raw_rows == [('"sent twice"', None)] * 2 + [(None, "<html>")]


def test_retry_is_idempotent_when_write_fails_after_append(job, deliver):
    def append_then_fail_once(*args, **kwargs):
        job.warehouse.append(*args, **kwargs)
        if flaky_warehouse.append.call_count == 1:
            raise OSError("connection reset")

    flaky_warehouse = Mock(
        wraps=job.warehouse, **{"append.side_effect": append_then_fail_once}
    )
    deliver("1")
    run(
        replace(
            job,
            warehouse=flaky_warehouse,
            settings=replace(BACKLOG, retry_pauses=(timedelta(0),)),
        ),
        [queries.raw_landing],
    )
    assert (
        flaky_warehouse.append.call_count == 2
        and job.warehouse.read(tables.RAW_PLAY_EVENTS).count() == 1
    )


def test_new_checkpoint_does_not_overwrite_existing_batches(job, deliver, tmp_path):
    deliver("1")
    run(job, [queries.raw_landing])
    run(replace(job, checkpoints=str(tmp_path / "other")), [queries.raw_landing])
    assert job.warehouse.read(tables.RAW_PLAY_EVENTS).count() == 2


def test_live_job_flushes_pending_messages_on_shutdown(job, deliver):
    stop_event = Event()

    def deliver_and_stop():
        if not stop_event.is_set():
            deliver('"pending"')
            stop_event.set()

    deliver('"first"')
    run(
        replace(job, settings=HOURLY, after_batch=deliver_and_stop),
        [queries.raw_landing],
        stop_event,
    )
    assert rows(job.warehouse.read(tables.RAW_PLAY_EVENTS), "raw_data") == [
        ('"first"',),
        ('"pending"',),
    ]


def test_window_closed_just_before_shutdown_is_emitted_on_next_message(job, deliver):
    deliver(event("00:01:00"), event("01:00:00"))
    with running(replace(job, settings=HOURLY), [queries.device_stats]) as [
        streaming_query
    ]:
        while streaming_query.isActive and not streaming_query.lastProgress:
            time.sleep(0.1)
    deliver(event("01:00:01"))
    run(job, [queries.device_stats])
    assert rows(
        job.warehouse.read(tables.AGG_DEVICE_STATS), "window_start", "play_count"
    ) == [(make_timestamp("00:00"), 1)]


def test_live_job_terminates_when_any_query_fails(spark, job, deliver):
    def start_failing_query(job):
        return queries.set_aside_messages(
            replace(job, after_batch=Mock(side_effect=OSError("disk full")))
        )

    deliver(event())
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(replace(job, settings=HOURLY), [queries.raw_landing, start_failing_query])
    assert not spark.streams.active


def test_live_job_terminates_when_any_query_is_stopped(spark, job, deliver):
    def start_and_stop_query(job):
        streaming_query = queries.set_aside_messages(job)
        streaming_query.stop()
        return streaming_query

    deliver(event())
    run(
        replace(job, settings=replace(HOURLY, retry_pauses=())),
        [queries.raw_landing, start_and_stop_query],
    )
    assert not spark.streams.active


def test_listener_totals_count_replayed_batch_once_and_keep_latest_play(job, deliver):
    deliver(event("05:00:00", track_id="newest"), event(user_id="idle"))
    run(job, [queries.listener_totals])
    deliver(
        event("01:00:00", track_id="older", skipped=True, played_ms=-1),
        event(event_ts=None, played_ms=5),
    )
    crash_before_checkpoint_commit(job, queries.listener_totals, batches=1)
    run(job, [queries.listener_totals])
    assert rows(job.warehouse.read(tables.LISTENER_TOTALS)) == [
        ("idle", 1, 0, 200_000, make_timestamp("00:00:00"), "t1"),
        ("u1", 3, 1, 200_005, make_timestamp("05:00:00"), "newest"),
    ]


def test_deduplication_state_survives_restarts_then_expires(job, deliver):
    deliver(
        event("00:00:00"),
        event("00:00:00"),
        event(event_id=None),
        event(event_id="timeless", event_ts=None),
    )
    run(job, [queries.unique_events, queries.set_aside_messages])
    deliver(event("00:01:00"), event("00:30:00", event_id="e2"), partition_id=1)
    run(job, [queries.unique_events])
    deliver(event("00:31:00"))
    run(job, [queries.unique_events])
    deduplicated_rows = rows(
        job.warehouse.read(tables.UNIQUE_EVENTS), "event_time", "event_id"
    )
    assert deduplicated_rows == [
        (make_timestamp("00:00"), "e1"),
        (make_timestamp("00:30"), "e2"),
        (make_timestamp("00:31"), "e1"),
    ]
    assert rows(job.warehouse.read(tables.SET_ASIDE_MESSAGES), "reason") == [
        ("no_event_id",),
        ("no_event_time",),
    ]


def test_open_session_continues_after_restart(job, deliver):
    deliver(event("00:00:00"), event("00:20:00", skipped=True))
    run(job, [queries.user_sessions])
    deliver(event("00:50:00"), event("01:22:00", user_id="still open"))
    run(job, [queries.user_sessions])
    sessions_df = job.warehouse.read(tables.USER_SESSIONS).drop("loaded_at")
    assert rows(sessions_df) == [
        ("u1", make_timestamp("00:00"), make_timestamp("01:20"), 3, 1)
    ]


def test_skip_event_joins_to_its_play_after_restart(job, deliver):
    deliver(event(), logged_at=make_timestamp("00:19:00"))
    run(job, [queries.skip_copies])
    deliver(
        event(device="changed"), topic=SKIP_TOPIC, logged_at=make_timestamp("00:21:00")
    )
    deliver(event(), topic=SKIP_TOPIC, logged_at=make_timestamp("00:21:00.000001"))
    run(job, [queries.skip_copies])
    assert rows(job.warehouse.read(tables.SKIP_COPIES), "lag_us", "same_payload") == [
        (120_000_000, False)
    ]


def test_backlog_retains_events_at_or_before_unix_epoch(spark, job, deliver):
    timestamps = [
        "0001-01-02T00:00:00Z",
        "1970-01-01T00:00:00+05:30",
        "1969-12-31T23:59:59.999999Z",
        "1970-01-01T00:00:00Z",
    ]
    early_events = [
        event(event_id=timestamp, event_ts=timestamp) for timestamp in timestamps
    ]
    deliver(*early_events, event())
    job = replace(job, settings=replace(BACKLOG, window=timedelta(minutes=7)))
    run(
        job,
        [
            queries.artist_plays,
            queries.sliding_skip_rates,
            queries.user_sessions,
            queries.unique_events,
        ],
    )

    expected_artist_plays_df = rollups.artist_plays(
        create_plays_df(spark, early_events), job.settings.window
    )
    assert rows(job.warehouse.read(tables.AGG_ARTIST_PLAYS).drop("loaded_at")) == rows(
        expected_artist_plays_df
    )
    expected_skip_rates_df = rollups.sliding_skip_rates(
        create_plays_df(spark, early_events),
        3 * job.settings.window,
        job.settings.window,
    )
    assert rows(
        job.warehouse.read(tables.SLIDING_SKIP_RATES).drop("loaded_at")
    ) == rows(expected_skip_rates_df)
    sessions = rows(
        job.warehouse.read(tables.USER_SESSIONS), "session_start", "play_count"
    )
    assert [(start.year, play_count) for start, play_count in sessions] == [
        (1, 1),
        (1969, 1),
        (1969, 2),
    ]
    assert job.warehouse.read(tables.UNIQUE_EVENTS).count() == len(early_events) + 1


def test_unseen_late_event_is_written_once_despite_crash(job, deliver):
    deliver(
        event("09:00:00"),
        event(event_id="wrong clock", event_ts="2099-01-01T00:00:00Z"),
    )
    run(job, [queries.unique_events])
    deliver(event("01:00:00", event_id="late"), event("09:00:10", event_id="e2"))
    crash_before_checkpoint_commit(job, queries.unique_events, batches=1)
    deliver(event("01:00:00", event_id="late"))
    run(job, [queries.unique_events])
    assert rows(job.warehouse.read(tables.UNIQUE_EVENTS), "event_id") == [
        ("e1",),
        ("e2",),
        ("late",),
        ("wrong clock",),
    ]


def test_incremental_runs_preserve_all_event_ids_in_sample_log(spark, job):
    messages_df = Workspace(spark, get_data_dir("sf0.01")).messages()
    for period_filter in time_range_conditions(
        col("logged_at"),
        [
            make_timestamp("22:30:00"),
            make_timestamp("00:00:00", 19),
            make_timestamp("01:30:00", 19),
        ],
    ):
        job.topics.append(messages_df.filter(period_filter))
        run(job, [queries.unique_events])
    expected_df = decode_plays(messages_df).dropna(subset=["event_id", "event_time"])
    assert set(rows(job.warehouse.read(tables.UNIQUE_EVENTS), "event_id")) == set(
        rows(expected_df, "event_id")
    )


def test_rate_limited_file_stream_reads_all_messages_in_multiple_batches(
    job, deliver, caplog
):
    for i in range(3):
        deliver(str(i))
    after_batch = Mock()
    rate_limited_settings = replace(BACKLOG, intake=Intake("earliest", max_files=2))
    run(
        replace(job, settings=rate_limited_settings, after_batch=after_batch),
        [queries.raw_landing],
    )
    assert (
        after_batch.call_count == 2
        and job.warehouse.read(tables.RAW_PLAY_EVENTS).count() == 3
    )
    assert "only max_files" in caplog.text and Intake().max_files


def test_interrupted_drain_resumes_within_batch_limit_and_feeds_rollups(
    job, deliver, tmp_path, monkeypatch, caplog
):
    job = replace(job, typed=job.warehouse)
    path = str(tmp_path / "deliveries")
    deliver(*(event(f"00:0{minute}:00") for minute in range(3)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(arrivals, "run", Mock(side_effect=OSError("power cut")))
        arrivals.drain_backlog(job, 2, path)
    deliver("<html>", event("01:00:00"))
    with caplog.at_level(logging.INFO, "playstats"):
        arrivals.drain_backlog(job, 2, path)

    typed_events_df = job.typed.read(tables.TYPED_EVENTS)
    batches = rows(
        typed_events_df.groupBy("loaded_at").agg(array_sort(collect_list("msg_offset")))
    )
    assert [offsets for _, offsets in batches] == [[0, 1], [2, 3], [4]]
    assert (
        "read 2 rows" in caplog.text and "1 messages are still waiting" in caplog.text
    )
    run(replace(job, topics=Mock(spark=job.topics.spark)), [queries.device_stats])
    assert rows(job.warehouse.read(tables.AGG_DEVICE_STATS), "play_count") == [(3,)]


def test_kafka_consumer_lag_is_logged(caplog):
    offsets = {
        "endOffset": str({"plays": {"0": 10, "1": 5}}),
        "latestOffset": str({"plays": {"0": 17, "1": 8}}),
    }
    source = Mock(description="KafkaV2[Subscribe[plays]]", **offsets)
    progress = Mock(
        batchId=0,
        durationMs={"addBatch": 1},
        stateOperators=[],
        numInputRows=15,
        sources=[source],
    )
    with caplog.at_level(logging.INFO, "playstats"):
        log_progress(Mock(recentProgress=[progress]))
    assert "10 messages are still waiting" in caplog.text


def test_rollup_checks_detect_duplicate_keys_after_checkpoint_loss(spark, tmp_path):
    def run_and_get_failed_checks() -> set[tuple]:
        report_df = audits.rollup_quality_checks(
            spark, get_data_dir("sf0.001"), destination=str(tmp_path)
        )
        return set(rows(report_df.filter("not passed"), "check_name"))

    assert ("key_repeated",) not in run_and_get_failed_checks()
    assert ("key_repeated",) in run_and_get_failed_checks()


def test_rollups_with_shared_decoding_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.001")
    totals_df = streams.run_window_rollups(spark, data_dir, decode_once=True)
    assert_same_rows(
        rows(totals_df), query(data_dir, sql.load_statement("run_window_rollups"))
    )


def test_job_auto_compacts_idle_date_partitions(job, deliver):
    for i in range(4):
        deliver(str(i))
    settings = replace(
        BACKLOG,
        intake=Intake("earliest", None, max_files=1),
        compact_every=3,
        quiet=timedelta(0),
    )
    run(replace(job, settings=settings), [queries.raw_landing])
    raw_events_df = job.warehouse.read(tables.RAW_PLAY_EVENTS)
    assert (
        rows(raw_events_df, "raw_data") == [("0",), ("1",), ("2",), ("3",)]
        and len(raw_events_df.inputFiles()) == 2
    )


def test_state_partition_count_is_configurable(spark, job, deliver):
    deliver(event())
    run(
        replace(job, settings=replace(BACKLOG, state_partitions=2)),
        [queries.device_stats],
    )
    assert len(list(Path(job.checkpoints).glob("*/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_parsed_landing_stores_parsed_json_or_raw_text(job, deliver):
    deliver(event(client={"network": "wifi"}), "<html>")
    run(job, [queries.parsed_landing])
    parsed_df = job.warehouse.read(tables.PARSED_PLAY_EVENTS).selectExpr(
        "raw_data:client.network::string", "raw_text"
    )
    assert rows(parsed_df) == [("wifi", None), (None, "<html>")]


def test_skips_published_to_topic_preserve_all_fields(
    spark, job, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "open_topics", lambda *_: job.topics)
    skip_event = event(skipped=True, played_ms=1000, completion_rate=0.9)
    create_df(spark, PLAY_EVENT, [skip_event, event()]).write.parquet(
        str(tmp_path / "plays")
    )
    events_df = spark.readStream.schema(to_ddl(PLAY_EVENT)).parquet(
        str(tmp_path / "plays")
    )
    run(
        job,
        [
            partial(
                queries.skip_events,
                events=events_df,
                destination="kafka://broker.invalid:9092",
            )
        ],
    )
    assert rows(decode_plays(job.topics.read(SKIP_TOPIC)), *skip_event) == [
        tuple(skip_event.values())
    ]


def test_republishing_batch_after_crash_is_idempotent(spark, job, tmp_path):
    def publish_then_fail(*args):
        job.topics.publish(*args)
        raise OSError("power cut")

    create_df(spark, LISTEN, [{"listen_id": 7}]).write.parquet(
        str(tmp_path / "listens")
    )
    listens_df = spark.readStream.schema(to_ddl(LISTEN)).parquet(
        str(tmp_path / "listens")
    )
    start_publishing = partial(
        queries.published_events,
        listens=listens_df,
        catalog=create_df(spark, TRACK, []),
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(
            replace(job, topics=Mock(spark=spark, publish=publish_then_fail)),
            [start_publishing],
        )
    run(job, [start_publishing])
    assert rows(job.topics.read(PLAY_TOPIC), "msg_offset") == [(7,)]


def test_live_job_does_not_reshuffle_large_catalog_per_batch(spark, job, tmp_path):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    create_df(session, LISTEN, [{"listen_id": 1, "track_id": "t1"}]).write.parquet(
        str(tmp_path / "listens")
    )
    listens_df = session.readStream.schema(to_ddl(LISTEN)).parquet(
        str(tmp_path / "listens")
    )
    catalog_df = materialize(create_df(session, TRACK, [{"track_id": "t1"}]))
    sink = Mock()
    start_enrichment = partial(
        queries.enriched_listens, listens=listens_df, catalog=catalog_df
    )
    with running(
        replace(job, warehouse=sink, settings=replace(BACKLOG, interval=timedelta(0))),
        [start_enrichment],
    ) as [streaming_query]:
        streaming_query.processAllAvailable()
        per_batch_plan, _, cached_plan = streaming_query._jsq.explainInternal(
            False
        ).partition("InMemoryTableScan")
    assert per_batch_plan.count("Exchange") == 1 and "Exchange" in cached_plan


def test_restarted_listen_streams_process_only_new_records(spark, job, tmp_path):
    source_dir = str(tmp_path / "listens")
    catalog_df = create_df(spark, TRACK, [])
    for listen_id in range(2):
        create_df(
            spark, LISTEN, [{"listen_id": listen_id, "skipped": listen_id == 0}]
        ).write.parquet(source_dir, "append")
        inputs = {
            "listens": spark.readStream.schema(to_ddl(LISTEN)).parquet(source_dir),
            "catalog": catalog_df,
        }
        run(
            job,
            [
                partial(queries.published_events, **inputs),
                partial(queries.enriched_listens, **inputs),
            ],
        )
    published_rows = rows(
        job.topics.read(PLAY_TOPIC, SKIP_TOPIC), "topic", "msg_offset"
    )
    assert published_rows == [(PLAY_TOPIC, 0), (PLAY_TOPIC, 1), (SKIP_TOPIC, 0)]
    assert rows(job.warehouse.read(tables.ENRICHED_LISTENS), "listen_id") == [
        (0,),
        (1,),
    ]


def test_restarted_skip_stream_writes_no_duplicates(spark, job, tmp_path):
    source_dir = str(tmp_path / "plays")
    destination = str(tmp_path / "skips")
    for event_id in ("first", "second"):
        create_df(
            spark, PLAY_EVENT, [event(event_id=event_id, skipped=True), event()]
        ).write.parquet(source_dir, "append")
        events_df = spark.readStream.schema(to_ddl(PLAY_EVENT)).parquet(source_dir)
        run(
            job,
            [partial(queries.skip_events, events=events_df, destination=destination)],
        )
    assert rows(spark.read.parquet(destination), "event_id") == [
        ("first",),
        ("second",),
    ]
