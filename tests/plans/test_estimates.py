"""Check that approximate results are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import assert_same_rows, query

pytestmark = pytest.mark.parametrize("dataset", ["large", "odd"])


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 1)
        for key, count in exact.items()
    )


@pytest.mark.parametrize("plan", ["stream_approx_listeners"])
def test_streaming_listener_counts_are_within_tolerance(result, data_dir):
    exact = query(
        data_dir,
        """SELECT ${window_bounds}, artist_id, artist_name, count(*), count(DISTINCT user_id)
           FROM ${closed_plays} GROUP BY ALL""",
    )
    assert len(result.rows) == len(exact)
    assert_close_counts(
        {row[:-1]: row[-1] for row in result.rows}, {row[:-1]: row[-1] for row in exact}
    )


@pytest.mark.parametrize("plan", ["listener_sketch_rollup"])
def test_merged_sketch_listener_counts_are_within_tolerance(result, data_dir):
    exact = query(
        data_dir,
        """SELECT grain, period_start, artist_id, count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                        unnest([play_date, date_trunc('week', play_date)::DATE, NULL]) AS period_start
                 FROM ${plays} WHERE user_id IS NOT NULL AND play_date IS NOT NULL)
           GROUP BY ALL""",
    )
    assert len(result.rows) == len(exact)
    assert_close_counts(
        {row[:-1]: row[-1] for row in result.rows}, {row[:-1]: row[-1] for row in exact}
    )


@pytest.mark.parametrize("plan", ["approx_played_quantiles"])
def test_quantiles_are_within_rank_tolerance(result, data_dir):
    statement = "SELECT device, country, list(played_ms) FROM play_events WHERE played_ms IS NOT NULL GROUP BY ALL"
    groups = {
        (device, country): sorted(values)
        for device, country, values in query(data_dir, statement)
    }
    assert_same_rows(
        [row[:3] for row in result.rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in result.rows:
        values, tolerance = groups[row.device, row.country], 0.002 * row.play_count + 1
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * row.play_count
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("plan", ["approx_heavy_tracks"])
def test_finds_all_heavy_hitter_tracks(result, data_dir):
    exact_counts = query(
        data_dir,
        """SELECT play_date, track_id, count(*), sum(count(*)) OVER (PARTITION BY play_date)
           FROM ${plays} WHERE track_id IS NOT NULL AND play_date IS NOT NULL GROUP BY play_date, track_id""",
    )
    heavy_hitters = {(row.play_date, row.track_id): row for row in result.rows}
    assert len(heavy_hitters) == len(result.rows)
    for play_date, track_id, plays, day_plays in exact_counts:
        if row := heavy_hitters.pop((play_date, track_id), None):
            assert row.day_plays == day_plays and plays >= 0.008 * day_plays
            assert abs(row.approx_plays - plays) <= 0.001 * day_plays
        else:
            assert plays < 0.01 * day_plays
    assert not heavy_hitters


@pytest.mark.parametrize("plan", ["approx_similar_tracks"])
def test_similar_tracks_have_high_recall_and_no_false_positives(result, data_dir):
    statement = "SELECT track_id, list(user_id) FROM play_events WHERE track_id || user_id IS NOT NULL GROUP BY ALL"
    track_listeners = sorted(
        (track_id, set(users))
        for track_id, users in query(data_dir, statement)
        if len(set(users)) >= 5
    )
    expected = set()
    for (track_a, listeners_a), (track_b, listeners_b) in combinations(
        track_listeners, 2
    ):
        overlap = len(listeners_a & listeners_b)
        if (
            jaccard := overlap / (len(listeners_a) + len(listeners_b) - overlap)
        ) >= 0.4:
            expected.add((track_a, track_b, overlap, jaccard))
    actual = set(map(tuple, result.rows))
    assert len(actual) == len(result.rows) and actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 0
