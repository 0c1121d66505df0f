"""Test that block-partitioned computations match a sequential loop over sorted rows for any block boundaries."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from playstats.functions.numbers import floor_div
from playstats.operators import listeners, ordered, sessions
from playstats.operators.percentiles import exact_percentiles
from tests.support import make_timestamp, create_df, sort_rows, rows

PLAY_SCHEMA = "user_id string, event_time timestamp_ntz, track_id string, country string, played_ms int, skipped boolean"
GAP = timedelta(seconds=12)


def generate_numeric_rows(seed: int, size: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice("aab"), rng.randint(-100, 100), rng.randint(-9, 9))
        for _ in range(size)
    ]


def generate_dense_plays(seed: int) -> list[tuple]:
    """Generate plays seconds apart, so that blocks contain several plays and many fall on a block boundary."""
    rng = random.Random(seed)
    return sorted(
        (
            f"u{rng.randrange(6)}",
            make_timestamp("00:55:00") + timedelta(seconds=rng.randrange(600)),
            rng.choice("wxyz"),
            rng.choice(["US"] * 8 + ["IN", "DE"]),
            rng.choice([1, 1000, 2000, 3000, 5000, 9000, 25_000]),
            rng.random() < 0.7,
        )
        for _ in range(900)
    )


def group_by_listener(plays) -> list[tuple[str, list]]:
    return [
        (user, list(user_plays))
        for user, user_plays in groupby(sorted(plays), key=lambda play: play[0])
    ]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_with_previous_adds_preceding_row_per_key(spark, width):
    distinct_rows = sorted({row[:2] for row in generate_numeric_rows(width)})
    source_df = create_df(spark, "key string, place bigint", distinct_rows)
    lagged_df = ordered.with_previous(
        source_df, ["key"], ["place"], floor_div(col("place"), width)
    )
    expected = [
        (*row, prev_row[1] if prev_row[0] == row[0] else None)
        for prev_row, row in pairwise([(None,), *distinct_rows])
    ]
    assert rows(lagged_df, "key", "place", "previous.place") == expected


@pytest.mark.parametrize(
    "running, total", [(ordered.with_running_sum, sum), (ordered.with_running_max, max)]
)
def test_running_aggregates_include_ties(spark, running, total):
    records = generate_numeric_rows(2)
    source_df = create_df(spark, "key string, place bigint, value bigint", records)
    actual_df = running(
        source_df, ["key"], "place", floor_div(col("place"), 7), "value", "total"
    )
    assert rows(actual_df, "key", "place", "value", "total") == sorted(
        (
            *row,
            total(
                value
                for key, position, value in records
                if key == row[0] and position <= row[1]
            ),
        )
        for row in records
    )


@pytest.mark.parametrize("width", [3, 50])
def test_as_of_join(spark, width):
    facts = {
        (key, time): value for key, time, value in generate_numeric_rows(3, size=25)
    }
    left_rows = [row[:2] for row in generate_numeric_rows(4)] + [("c", 5)]
    joined_df = ordered.join_as_of(
        create_df(
            spark, "key string, time bigint", [*left_rows, (None, 5), ("a", None)]
        ),
        create_df(
            spark,
            "key string, time bigint, value bigint",
            [(*fact_key, value) for fact_key, value in facts.items()],
        ),
        "key",
        "time",
        floor_div(col("time"), width),
    )
    matched_keys = [
        max(
            (
                fact_key
                for fact_key in facts
                if fact_key[0] == row[0] and fact_key <= row
            ),
            default=None,
        )
        for row in left_rows
    ]
    expected = [
        (*row, facts.get(fact_key)) for row, fact_key in zip(left_rows, matched_keys)
    ] + [(None, 5, None), ("a", None, None)]
    assert rows(joined_df, "key", "time", "fact.value") == sort_rows(expected)


def test_exact_percentiles(spark):
    records = (
        [(key, value) for key, value, _ in generate_numeric_rows(5)]
        + [("single", 4)]
        + [("tied", 3)] * 10
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    actual_df = exact_percentiles(
        create_df(spark, "key string, value bigint", records),
        "key",
        "value",
        percentiles,
        bin_width=16,
    )
    assert rows(actual_df) == [
        (
            key,
            *(
                group_rows[math.ceil(percentile * len(group_rows) / 100) - 1][1]
                for percentile in percentiles.values()
            ),
        )
        for key, group_rows in group_by_listener(records)
    ]


def test_sessions_split_only_when_inactivity_gap_is_exceeded(spark):
    plays, expected = generate_dense_plays(1), []
    for user, time, *_, skipped in plays:
        if not expected or expected[-1][0] != user or time > expected[-1][2]:
            expected.append((user, time, None, 0, 0))
        _, start, _, play_count, skip_count = expected[-1]
        expected[-1] = (user, start, time + GAP, play_count + 1, skip_count + skipped)
    assert (
        rows(sessions.sessions(create_df(spark, PLAY_SCHEMA, plays), GAP)) == expected
    )


@pytest.mark.parametrize("gap", [timedelta(seconds=4), GAP])
def test_session_positions_and_skip_streaks(spark, gap):
    plays = generate_dense_plays(2)
    play_counts = Counter()
    skip_counts = Counter()
    for _, user_plays in group_by_listener(plays):
        position, skip_streak, prev_time = 0, 0, None
        for time, tied_plays in groupby(user_plays, key=lambda play: play[1]):
            if prev_time and time - prev_time > gap:
                position, skip_streak = 0, 0
            skipped = any(play[-1] for play in tied_plays)
            play_counts[position + 1, skip_streak] += 1
            skip_counts[position + 1, skip_streak] += skipped
            position = position + 1
            skip_streak = skip_streak + 1 if skipped else 0
            prev_time = time
    actual_df = sessions.skips_by_position(
        create_df(spark, PLAY_SCHEMA, plays), gap
    ).drop("skip_rate")
    assert rows(actual_df) == sorted(
        (*key, count, skip_counts[key]) for key, count in play_counts.items()
    )


def test_transitions(spark):
    plays = generate_dense_plays(3)
    expected = Counter(
        (prev[2], curr[2])
        for prev, curr in pairwise(sorted({play[:3] for play in plays}))
        if prev[0] == curr[0] and curr[1] - prev[1] <= GAP and prev[2] != curr[2]
    )
    actual_df = sessions.transitions(create_df(spark, PLAY_SCHEMA, plays), GAP)
    assert rows(actual_df) == sorted((*edge, count) for edge, count in expected.items())


@pytest.mark.parametrize("seed", [4, 5])
def test_cross_country_overlaps(spark, seed):
    plays, expected = generate_dense_plays(seed), []
    intervals = {
        (user, time, time + timedelta(milliseconds=ms), country)
        for user, time, _, country, ms, _ in plays
    }
    for user, user_intervals in group_by_listener(intervals):
        overlap_starts = [
            time
            for _, time, _, country in user_intervals
            if any(
                start <= time < end and other_country != country
                for _, start, end, other_country in user_intervals
            )
        ]
        expected.append(
            (
                user,
                len(user_intervals),
                len(overlap_starts),
                len({interval[3] for interval in user_intervals}),
                min(overlap_starts),
            )
        )
    assert (
        rows(sessions.cross_country_overlaps(create_df(spark, PLAY_SCHEMA, plays)))
        == expected
    )


def test_peak_concurrency_counts_plays_spanning_hour_boundaries(spark):
    plays = [
        *generate_dense_plays(6),
        ("night", make_timestamp("20:00:00", 17), "w", "US", 2**31 - 1, False),
    ]
    intervals = sorted(
        (time, time + timedelta(milliseconds=played_ms))
        for _, time, _, _, played_ms, _ in plays
    )
    expected = []
    for hour, hour_intervals in groupby(
        intervals, key=lambda interval: interval[0].replace(minute=0, second=0)
    ):
        concurrency = [
            (sum(start <= time < end for start, end in intervals), time)
            for time, _ in hour_intervals
        ]
        expected.append(
            (hour, len(concurrency), *max(concurrency, key=lambda pair: pair[0]))
        )
    assert (
        rows(listeners.peak_concurrency(create_df(spark, PLAY_SCHEMA, plays)))
        == expected
    )
