"""Check that models return well-formed results on any data and outperform simple baselines on held-out plays."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, query

# The "odd" dataset is random and has no signal to learn, so model quality tests exclude it.
parametrize_all_datasets = pytest.mark.parametrize("dataset", ["large", "odd"])
parametrize_trainable_datasets = pytest.mark.parametrize("dataset", ["large"])

USER_TRACK_PAIRS_SQL = "SELECT DISTINCT user_id, track_id FROM ${plays} WHERE user_id || track_id IS NOT NULL AND event_time %s"


def area_under_curve(pairs: list[tuple[bool, float]]) -> float:
    labels, scores = map(pd.Series, zip(*pairs))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def group_by_key(pairs) -> dict[str, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["skip_prediction"])
def test_skip_prediction_scores_every_held_out_play(result, data_dir):
    holdout_sql = "SELECT event_id, user_id, track_id, event_time, skipped FROM ${plays} WHERE event_time >= '2025-03-14'"
    assert_same_rows([row[:-1] for row in result.rows], query(data_dir, holdout_sql))
    assert all(0 <= row.skip_probability <= 1 for row in result.rows)


@parametrize_trainable_datasets
@pytest.mark.parametrize("plan", ["skip_prediction"])
def test_skip_prediction_meets_auc_threshold(result):
    labelled_scores = [
        (row.skipped, row.skip_probability)
        for row in result.rows
        if row.skipped is not None
    ]
    assert area_under_curve(labelled_scores) >= 0.65


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["listener_churn"])
def test_churn_prediction_scores_every_listener_active_before_cutoff(result, data_dir):
    expected = query(
        data_dir,
        """SELECT user_id, count(*) FILTER (event_time < '2025-03-13') AS prior_plays,
                  max(event_time) FILTER (event_time < '2025-03-13'),
                  count(*) FILTER (event_time >= '2025-03-13' AND event_time < '2025-03-17') = 0
           FROM ${plays} WHERE user_id IS NOT NULL GROUP BY user_id HAVING prior_plays > 0""",
    )
    assert_same_rows([row[:-1] for row in result.rows], expected)
    assert all(0 <= row.churn_probability <= 1 for row in result.rows)


@parametrize_trainable_datasets
@pytest.mark.parametrize("plan", ["listener_churn"])
def test_churn_prediction_meets_auc_threshold(result):
    assert (
        area_under_curve([(row.churned, row.churn_probability) for row in result.rows])
        >= 0.65
    )


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["listener_segments"])
def test_segments_are_compact_clusters_of_expected_features(result, data_dir):
    expected_features = query(
        data_dir,
        """SELECT user_id, ln(count(*)), count(*) FILTER (skipped) / count(*),
                  count(*) FILTER (device = 'mobile') / count(*), count(DISTINCT artist_id) / count(*)
           FROM play_events WHERE user_id IS NOT NULL GROUP BY user_id""",
    )
    assert_same_rows([row[:-1] for row in result.rows], expected_features)

    points, segments = np.array([row[1:-1] for row in result.rows]), np.array(
        [row.segment for row in result.rows]
    )
    assert set(segments) == {0, 1, 2, 3, 4}
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["play_volume_forecast"])
def test_forecast_covers_every_device_and_hour(result, data_dir):
    statement = "SELECT device, date_trunc('hour', event_time), count(*) FROM ${plays} GROUP BY ALL"
    hourly_plays = {
        (device, hour): plays for device, hour, plays in query(data_dir, statement)
    }
    assert (
        len({(row.device, row.hour_start) for row in result.rows})
        == len(result.rows)
        == 4 * 48
    )
    assert {row.hour_start.day for row in result.rows} == {15, 16}
    for row in result.rows:
        assert row.actual_plays == hourly_plays.get((row.device, row.hour_start), 0)
        assert 0 <= row.forecast_plays < math.inf


@parametrize_trainable_datasets
@pytest.mark.parametrize("plan", ["play_volume_forecast"])
def test_forecast_outperforms_mean_baseline(result, data_dir):
    statement = "SELECT device, count(*) / 288 FROM ${plays} WHERE play_date BETWEEN '2025-03-03' AND '2025-03-14' %s"
    mean_hourly_plays = dict(query(data_dir, statement % "GROUP BY device"))
    total_abs_error = sum(
        abs(row.forecast_plays - row.actual_plays) for row in result.rows
    )
    assert total_abs_error <= 0.8 * sum(
        abs(mean_hourly_plays[row.device] - row.actual_plays) for row in result.rows
    )


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["track_recommendations"])
def test_recommends_up_to_ten_unplayed_tracks_per_listener(result, data_dir):
    train_tracks = group_by_key(
        query(data_dir, USER_TRACK_PAIRS_SQL % "< '2025-03-14'")
    )
    all_tracks = set().union(*train_tracks.values())
    recs_by_user = group_by_key((row.user_id, row) for row in result.rows)
    assert recs_by_user.keys() <= train_tracks.keys()
    for user, played_tracks in train_tracks.items():
        recs = sorted(recs_by_user[user], key=lambda row: row.rec_rank)
        assert [row.rec_rank for row in recs] == list(
            range(1, min(10, len(all_tracks) - len(played_tracks)) + 1)
        )
        assert len(
            {row.track_id for row in recs} & (all_tracks - played_tracks)
        ) == len(recs)
        scores = [row.score for row in recs]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


@pytest.mark.parametrize("dataset", ["sample", "large"])
@pytest.mark.parametrize("plan", ["track_recommendations"])
def test_recommendations_outperform_popularity_baseline(result, data_dir):
    train_tracks, holdout_tracks = (
        group_by_key(query(data_dir, USER_TRACK_PAIRS_SQL % f"{op} '2025-03-14'"))
        for op in ("<", ">=")
    )
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    recs_by_user = group_by_key((row.user_id, row.track_id) for row in result.rows)

    def recommend_popular_tracks(user: str) -> list[str]:
        return [
            track
            for track in popular_tracks[: len(train_tracks[user]) + 10]
            if track not in train_tracks[user]
        ][:10]

    hits = sum(
        not holdout_tracks[user].isdisjoint(recs_by_user[user]) for user in train_tracks
    )
    assert hits > sum(
        not holdout_tracks[user].isdisjoint(recommend_popular_tracks(user))
        for user in train_tracks
    )


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["artist_communities"])
def test_every_artist_belongs_to_one_community(result, data_dir):
    statement = "SELECT artist_id, count(DISTINCT user_id) FROM play_events WHERE artist_id IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        [(row.artist_id, row.listeners) for row in result.rows],
        query(data_dir, statement),
    )
    communities = group_by_key((row.community_id, row.artist_id) for row in result.rows)
    assert all(community_id in members for community_id, members in communities.items())
    assert all(
        row.community_size == len(communities[row.community_id]) for row in result.rows
    )


@parametrize_trainable_datasets
@pytest.mark.parametrize("plan", ["artist_communities"])
def test_intra_community_listening_exceeds_random_baseline(result, data_dir):
    community_by_artist = {row.artist_id: row.community_id for row in result.rows}
    statement = "SELECT DISTINCT user_id, artist_id FROM play_events WHERE user_id || artist_id IS NOT NULL"
    user_community_counts = [
        Counter(map(community_by_artist.get, artists))
        for artists in group_by_key(query(data_dir, statement)).values()
    ]

    def compute_intra_community_rate(counts: Counter) -> float:
        return sum(math.comb(count, 2) for count in counts.values()) / math.comb(
            counts.total(), 2
        )

    mean_rate = np.mean(
        [
            compute_intra_community_rate(counts)
            for counts in user_community_counts
            if counts.total() > 1
        ]
    )
    assert mean_rate >= 2 * compute_intra_community_rate(
        sum(user_community_counts, Counter())
    )


@parametrize_all_datasets
@pytest.mark.parametrize("plan", ["track_embeddings"])
def test_every_track_in_transition_graph_has_ten_ranked_neighbours(result, data_dir):
    graph_tracks = {
        track for edge in query(data_dir, "FROM ${transitions}") for track in edge[:2]
    }
    neighbours_by_track = group_by_key((row.track_id, row) for row in result.rows)
    assert neighbours_by_track.keys() == graph_tracks
    for track, neighbours in neighbours_by_track.items():
        ranked = sorted(neighbours, key=lambda row: (-row.similarity, row.neighbour_id))
        assert [row.neighbour_rank for row in ranked] == list(range(1, 11))
        assert len({row.neighbour_id for row in ranked} & graph_tracks - {track}) == 10
        assert all(abs(row.similarity) <= 1.0001 for row in ranked)
