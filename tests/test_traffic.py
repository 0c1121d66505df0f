"""Tests for how much data jobs read, send to the driver, shuffle and write across all their stages."""

import math
import random
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import concat, lit, sha2

from playstats import loads
from playstats.models import embeddings, neighbours, recommendations
from playstats.operators import audiences, catalog, facts, graphs, sampling
from playstats.operators.events import dedupe_events, with_event_time
from playstats.schemas import CATALOG_ENTRY, PLAY_EVENT, TRACK_DETAILS
from playstats.scratch import materialize, materialized
from playstats.sources import tables
from tests.support import (
    make_timestamp,
    list_data_files,
    event,
    create_df,
    make_payload,
    create_plays_df,
    rows,
)


def measure_job_io(spark, job: Callable[[], object]) -> Counter:
    """Run the job and return I/O and memory metrics aggregated over its stages.

    `to_driver` is the largest result size of any stage in bytes, and `on_disk` the total output and shuffle write bytes.
    `rows_read` is the total rows scanned, and `in_memory` the summed peak execution memory (sorts, aggregations, joins).
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    status_store = jvm_sc.statusStore()
    stages = []
    for stage_id in {
        stage
        for job_id in job_ids
        for stage in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        # Long-running sessions evict skipped stages from the status store. All completed stages must still be present.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    num_completed_stages = sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    assert (
        sum(stage.status().name() == "COMPLETE" for stage in stages)
        >= num_completed_stages
    )
    for stage in stages:
        metrics["to_driver"] = max(metrics["to_driver"], stage.resultSize())
        metrics["on_disk"] += stage.shuffleWriteBytes() + stage.outputBytes()
        metrics["rows_read"] += stage.inputRecords()
        metrics["in_memory"] += stage.peakExecutionMemory()
    return metrics


def generate_play_history(spark, num_plays: int, num_listeners: int, num_tracks: int):
    """Generate plays of pseudorandom tracks at one-second intervals."""
    return spark.range(num_plays).selectExpr(
        f"string(id % {num_listeners}) as user_id",
        f"string(pmod(xxhash64(id), {num_tracks})) as track_id",
        "cast(timestamp(id) as timestamp_ntz) as event_time",
    )


def test_recommendations_do_not_collect_history_to_driver(spark):
    plays_df = generate_play_history(spark, 30_000, 1000, 2000)
    assert (
        measure_job_io(spark, lambda: materialize(recommendations.recommend(plays_df)))[
            "to_driver"
        ]
        < 150_000
    )


def test_weighted_sample_does_not_broadcast_cells(spark):
    sample_df = sampling.weighted_sample(
        spark.range(50).toDF("item"), key="item", weight=lit(1), size=10**7
    )
    plan = sample_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [cell#" in plan


def test_audience_similarity_does_not_collect_audiences_to_driver(spark):
    plays_df = generate_play_history(spark, 40_000, 2000, 200)
    assert (
        measure_job_io(
            spark,
            lambda: materialize(audiences.find_similar_audiences(plays_df, "track_id")),
        )["to_driver"]
        < 150_000
    )


def test_community_detection_does_not_collect_labels_to_driver(spark):
    ring_edges_df = spark.range(20_000).selectExpr(
        "md5(string(id))", "md5(string((id + 1) % 20000))", "1d"
    )

    def run_one_iteration() -> None:
        with pytest.raises(RuntimeError, match="not settled"):
            graphs.label_communities(
                graphs.to_undirected(ring_edges_df.toDF("source", "target", "weight")),
                max_iterations=1,
            )

    assert measure_job_io(spark, run_one_iteration)["to_driver"] < 150_000


def with_long_track_ids(df):
    """Replace track IDs with 512-character hashes that compress poorly."""
    hashes = (sha2(concat("track_id", lit(f"/{salt}")), 512) for salt in range(4))
    return df.withColumn("track_id", concat(*hashes))


def test_embedding_training_writes_track_id_about_once_per_play(spark):
    def measure_bytes_written(df) -> int:
        return measure_job_io(
            spark, lambda: materialize(embeddings.track_vectors(df, iterations=1))
        )["on_disk"]

    plays_df = generate_play_history(spark, 20_000, 100, 1000)
    assert (
        measure_bytes_written(with_long_track_ids(plays_df))
        - measure_bytes_written(plays_df)
        < 3 * 512 * 20_000
    )


def test_neighbour_search_does_not_shuffle_track_ids_with_candidates(spark):
    def measure_bytes_written(df) -> int:
        return measure_job_io(
            spark,
            lambda: materialize(
                neighbours.find_nearest_neighbours(df, cell_tracks=200)
            ),
        )["on_disk"]

    vectors_df = spark.range(2000).selectExpr(
        "string(id) as track_id", "array(float(cos(id)), float(sin(id))) as vector"
    )
    assert (
        measure_bytes_written(with_long_track_ids(vectors_df))
        - measure_bytes_written(vectors_df)
        < 20 * 512 * 2000
    )


def test_merge_plays_has_bounded_write_amplification(spark, warehouse):
    def merge_batch(start_id: int, day: int) -> None:
        fields = "'event_id', string(id), 'track_name', sha2(string(id), 512), 'artist_name', sha2(string(-id), 512)"
        raw_events_df = spark.range(start_id, start_id + 10_000).selectExpr(
            f"to_json(named_struct({fields})) as payload",
            f"timestamp_ntz'2025-03-{day}' as arrived_at",
        )
        loads.merge_plays(warehouse, raw_events_df)

    bytes_written = measure_job_io(
        spark, lambda: (merge_batch(0, 17), merge_batch(5000, 18))
    )["on_disk"]
    staged_df = warehouse.read(tables.STAGED_PLAYS)
    assert staged_df.count() == 15_000
    assert bytes_written < 4.2 * sum(
        file.stat().st_size for file in list_data_files(staged_df)
    )


def test_play_facts_scan_plays_once(spark, warehouse):
    invalid_events = [event(event_id=None), event(event_id=None), event(event_ts=None)]
    play_events = [event(), event(), event(event_id="", track_id=None), *invalid_events]
    plays_df = materialize(create_plays_df(spark, play_events).coalesce(1))
    track_history_df = create_df(spark, tables.TRACK_HISTORY.columns, [])
    metrics = measure_job_io(
        spark,
        lambda: warehouse.replace(
            tables.PLAY_FACTS, facts.play_facts(plays_df, track_history_df)
        ),
    )
    assert rows(warehouse.read(tables.PLAY_FACTS), "event_id", "track_id") == [
        ("", None),
        ("e1", "t1"),
    ]
    assert metrics["rows_read"] == len(play_events)


def test_play_facts_break_ties_like_dedupe_events_and_prune_trailing_columns(spark):
    rng = random.Random(1)
    timestamps = ["2025-03-17T01:00:00+02:00", "2025-03-17T00:00:00Z"]
    values_by_type = {
        "string": ["", "a"],
        "int": [1, 2],
        "boolean": [False, True],
        "double": [-0.0, math.nan],
    }
    values_by_column = {
        name: [None, *values_by_type.get(dtype, [make_timestamp("00:00:00")])]
        for name, dtype in PLAY_EVENT.items()
    }
    play_events = []
    for i in range(600):
        shared_fields = {
            name: rng.choice(values_by_column[name])
            for name in ["consumed_at", *values_by_column][: i % len(values_by_column)]
        }
        for _ in range(3):
            random_fields = {
                name: rng.choice(options) for name, options in values_by_column.items()
            }
            play_events.append(
                random_fields
                | shared_fields
                | {"event_id": str(i), "event_ts": rng.choice(timestamps)}
            )
    plays_df = materialize(with_event_time(create_df(spark, PLAY_EVENT, play_events)))
    facts_df = facts.play_facts(
        plays_df, create_df(spark, tables.TRACK_HISTORY.columns, [])
    )
    play_columns = facts_df.drop("play_date", "valid_from", *TRACK_DETAILS).columns
    assert rows(facts_df, *play_columns) == rows(dedupe_events(plays_df), *play_columns)
    plan = facts_df._jdf.queryExecution().executedPlan().toString()
    assert "source#" not in plan and "completion_rate#" not in plan


def test_track_history_scans_catalog_twice(spark, warehouse):
    entries = [(2, "1", "t1")] * 200 + [
        (2, "3", None),
        (2, None, "undated"),
        (3, "2", "t1"),
        (None, "2", "rootless"),
    ]
    records = [
        {"root_rank": root_rank, "snapshot_name": snapshot_name, "id": track_id}
        for root_rank, snapshot_name, track_id in entries
    ]
    entries_df = materialize(create_df(spark, CATALOG_ENTRY, records).coalesce(1))
    metrics = measure_job_io(
        spark,
        lambda: warehouse.replace(
            tables.TRACK_HISTORY, catalog.build_track_history(entries_df)
        ),
    )
    assert rows(
        warehouse.read(tables.TRACK_HISTORY), "track_id", "valid_from", "valid_to"
    ) == [("t1", "1", "3")]
    assert metrics["rows_read"] < 2.2 * len(entries)
    assert catalog.build_track_history(entries_df.limit(0)).isEmpty()


def create_raw_events_df(spark, records):
    return materialize(
        create_df(spark, "payload string, arrived_at timestamp_ntz", records).coalesce(
            1
        )
    )


def test_quarantine_does_not_scan_payloads_with_event_id(spark, warehouse):
    # These malformed payloads are synthetic test data.
    malformed_records = [
        ("", None),
        *[("{cut", make_timestamp("00:00:00"))] * 2,
        (None, make_timestamp("00:00:00")),
    ]
    raw_events_df = create_raw_events_df(
        spark,
        malformed_records
        + [
            (make_payload(event(event_id=str(n % 10))), make_timestamp("00:00:00"))
            for n in range(500)
        ],
    )
    for _ in range(2):
        assert (
            measure_job_io(spark, lambda: loads.merge_plays(warehouse, raw_events_df))[
                "rows_read"
            ]
            < 3.2 * 500
        )
    loads.merge_plays(warehouse, raw_events_df.limit(0))
    assert rows(warehouse.read(tables.UNIDENTIFIED_PAYLOADS)) == malformed_records
    assert rows(warehouse.read(tables.STAGED_PLAYS), "event_id") == [
        (str(n),) for n in range(10)
    ]


def test_initial_quarantine_load_skips_matching_against_existing_rows(spark, warehouse):
    # These malformed payloads are synthetic test data.
    malformed_records = [
        ("", None),
        *[("{cut", make_timestamp("00:00:00"))] * 2,
        (None, make_timestamp("00:00:00")),
    ]
    raw_events_df = create_raw_events_df(spark, malformed_records)
    # Expect one scan of the input and one of its materialized copy.
    assert measure_job_io(spark, lambda: loads.merge_plays(warehouse, raw_events_df))[
        "rows_read"
    ] == 2 * len(malformed_records)
    assert rows(warehouse.read(tables.UNIDENTIFIED_PAYLOADS)) == malformed_records
    loads.merge_plays(warehouse, raw_events_df)
    assert rows(warehouse.read(tables.UNIDENTIFIED_PAYLOADS)) == malformed_records


def test_materialization_partitioned_by_flag_does_not_sort(spark):
    def materialize_partitioned() -> None:
        with materialized(
            spark.range(100).selectExpr("id", "id % 4 = 0 as flag"), split_by="flag"
        ) as materialized_df:
            assert rows(materialized_df.filter("flag"), "id") == [
                (n,) for n in range(0, 100, 4)
            ]

    assert measure_job_io(spark, materialize_partitioned)["in_memory"] == 0


def test_finding_partitions_to_rewrite_scans_keys_at_most_once(spark, warehouse):
    arrival_times = [make_timestamp("00:00:00", 1), make_timestamp("00:00:00", 2), None]
    records = [
        (make_payload(event(event_id=str(n))), arrival_times[n % 3]) for n in range(300)
    ]
    initial_df = create_raw_events_df(spark, records)
    incremental_df = create_raw_events_df(spark, records[1:3])
    assert (
        measure_job_io(spark, lambda: loads.merge_plays(warehouse, initial_df))[
            "rows_read"
        ]
        == 2 * 300
    )
    # Expect three scans of the incoming rows, one of all existing keys, and one of the two affected date partitions.
    assert (
        measure_job_io(spark, lambda: loads.merge_plays(warehouse, incremental_df))[
            "rows_read"
        ]
        == 3 * 2 + 300 + 200
    )
    assert rows(warehouse.read(tables.STAGED_PLAYS), "payload", "first_seen") == sorted(
        records
    )
