"""Scalability tests for scan pruning, single-pass parsing, broadcast thresholds and data skew handling."""

import re

import pytest
from pyspark.sql import DataFrame

from playstats.models import recommendations, skips
from playstats.operators import (
    charts,
    events,
    facts,
    listeners,
    publishing,
    rankings,
    rollups,
    sessions,
)
from playstats.plans.registry import PLANS
from playstats.plans.workspace import Workspace
from playstats.scratch import materialize
from playstats.session import configure_session
from playstats.sources import tables
from tests.support import get_data_dir, create_df

NUM_PLAYS = 120_000
NUM_PARTITIONS = 24


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_sizes(node) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle under a node of an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_partition_sizes(node.executedPlan())
    if node.nodeName() == "ShuffleQueryStage":
        return [
            list(node.mapStats().get().bytesByPartitionId()),
            *get_shuffle_partition_sizes(node.plan()),
        ]
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_partition_sizes(node.plan())
    children = node.children()
    return [
        sizes
        for index in range(children.size())
        for sizes in get_shuffle_partition_sizes(children.apply(index))
    ]


@pytest.fixture
def session(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture
def skewed_plays(session):
    """Generate plays where one listener, track, five-minute window and event ID each account for a third of the rows."""

    def build_skewed_expr(seed: str, hot_expr: str, default_expr: str) -> str:
        return f"if(pmod(xxhash64(id, '{seed}'), 3) = 0, {hot_expr}, {default_expr})"

    micros_expr = build_skewed_expr(
        "window", "pmod(xxhash64(id), 300000000)", "id * 9000000"
    )
    return session.range(NUM_PLAYS).selectExpr(
        build_skewed_expr("event", "'resent'", "string(id)") + " as event_id",
        build_skewed_expr("user", "'shared'", "string(id % 3001)") + " as user_id",
        build_skewed_expr("track", "'hit'", "string(id % 4001)") + " as track_id",
        *(
            f"track_id as {name}"
            for name in ("track_name", "artist_id", "artist_name", "event_ts", "source")
        ),
        *(
            "'mobile' as device",
            "string(id % 2) as country",
            "id % 2 = 0 as skipped",
            "0.5d as completion_rate",
        ),
        *("200000 as duration_ms", "100000 as played_ms"),
        f"cast(timestamp_micros(1741000200000000 + {micros_expr}) as timestamp_ntz) as event_time",
        "event_time as consumed_at",
    )


@pytest.mark.parametrize(
    "operator",
    [
        rollups.artist_plays,
        rollups.device_stats,
        events.dedupe_events,
        sessions.transitions,
        sessions.skips_by_position,
        sessions.cross_country_overlaps,
        sessions.sessions,
        listeners.listener_profiles,
        listeners.device_country_totals,
        rankings.daily_track_chart,
    ],
)
def test_hot_keys_do_not_skew_shuffle_partitions(skewed_plays, operator):
    execution = operator(skewed_plays)._jdf.queryExecution()
    execution.toRdd().count()
    partition_sizes = get_shuffle_partition_sizes(execution.executedPlan())
    balanced_partition_size = max(map(sum, partition_sizes)) / NUM_PARTITIONS
    assert max(map(max, partition_sizes)) < 2 * balanced_partition_size


@pytest.fixture
def nothing_is_small(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)


def test_skip_scoring_uses_skew_joins_for_hot_listeners_and_tracks(
    nothing_is_small, skewed_plays, tmp_path
):
    skips.train(skewed_plays.limit(50), str(tmp_path / "model"))
    scored_df = skips.score(
        materialize(skewed_plays.select("event_time", *skips.FACTORS)),
        str(tmp_path / "model"),
    )
    assert scored_df._jdf.queryExecution().toRdd().count() == NUM_PLAYS
    assert get_physical_plan(scored_df).count("skew=true") == len(skips.FACTORS)


def test_recommendations_use_skew_join_for_popular_tracks(session, nothing_is_small):
    session.conf.set("spark.sql.shuffle.partitions", 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    plays_df = session.range(20_000).selectExpr(
        "string(id) as user_id",
        "string(id % 500) as track_id",
        "cast(timestamp(id) as timestamp_ntz) as event_time",
    )
    recommendations_df = recommendations.recommend(
        plays_df.selectExpr("*", "user_id as event_id", "false as skipped")
    )
    assert recommendations_df._jdf.queryExecution().toRdd().count() == 200_000
    assert re.search(
        r"Join\(skew=true\) .*place#", get_physical_plan(recommendations_df)
    )


def test_play_facts_use_skew_join_for_hot_track(
    session, nothing_is_small, skewed_plays
):
    track_history_df = create_df(
        session,
        tables.TRACK_HISTORY.columns,
        [{"track_id": "hit", "valid_from": "2025"}],
    )
    facts_df = facts.play_facts(skewed_plays, materialize(track_history_df))
    facts_df._jdf.queryExecution().toRdd().count()
    assert "skew=true" in get_physical_plan(facts_df)


def test_recomputing_hot_group_uses_skew_join(nothing_is_small, skewed_plays):
    group_keys_df = materialize(
        rollups.artist_plays(skewed_plays).select(*tables.AGG_ARTIST_PLAYS.key)
    )
    recomputed_df = rollups.artist_plays(
        rollups.plays_in_groups(skewed_plays, group_keys_df)
    )
    assert recomputed_df._jdf.queryExecution().toRdd().count() == group_keys_df.count()
    assert "skew=true" in get_physical_plan(recomputed_df)


@pytest.mark.parametrize(
    "look_up", [publishing.enrich_listens, charts.with_chart_standing]
)
def test_lookup_too_large_to_broadcast_uses_skew_join(
    session, nothing_is_small, skewed_plays, look_up
):
    tracks_df = session.range(4001).selectExpr(
        *(
            f"if(id = 0, 'hit', string(id)) as {name}"
            for name in ("artist_id", *rollups.TRACK_KEYS)
        ),
        *(
            f"1 as {name}"
            for name in ("duration_ms", "popularity", "response_id", "position")
        ),
        "timestamp_ntz'2025-03-01' as fetched_at",
    )
    enriched_df = look_up(
        skewed_plays.select("track_id", "played_ms", "event_time"), tracks_df
    )
    assert enriched_df._jdf.queryExecution().toRdd().count() == NUM_PLAYS
    assert "skew=true" in get_physical_plan(enriched_df)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_artist_rollup_prunes_columns_and_shuffles_twice(session, scale):
    plan = get_physical_plan(PLANS["artist_plays"](session, get_data_dir(scale)))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "user_id",
        "artist_id",
        "artist_name",
        "skipped",
        "event_ts",
        "completion_rate",
    }
    assert plan.count("Exchange") == 2 and plan.count("RLIKE") == 1


def test_quality_checks_scan_plays_once_plus_one_id_only_scan(session):
    plan = get_physical_plan(
        PLANS["event_quality_checks"](session, get_data_dir("sf0.001"))
    )
    scan_schemas = re.findall(r"play_events.*ReadSchema: struct<(.*)>", plan)
    assert len(scan_schemas) == 2 and "event_id:string" in scan_schemas


def test_decoding_pushes_down_topic_filter_and_parses_json_once(session):
    decoded_df = PLANS["decode_events"](session, get_data_dir("sf0.001"))
    plan = get_physical_plan(decoded_df.filter("skipped and event_time is not null"))
    assert "EqualTo(topic,play-events)" in plan
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "threshold, join", [("10m", "BroadcastHashJoin"), ("1k", "SortMergeJoin")]
)
def test_catalog_is_broadcast_only_below_threshold(session, threshold, join):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    workspace = Workspace(session, get_data_dir("sf0.001"))
    assert join in get_physical_plan(
        publishing.enrich_listens(workspace.table("listens"), workspace.catalog())
    )
