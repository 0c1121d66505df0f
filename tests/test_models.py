"""Test that models recover known patterns in synthetic data without leakage from the prediction period."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, hour

from playstats.models import (
    churn,
    communities,
    embeddings,
    forecast,
    logistic,
    neighbours,
    recommendations,
    segments,
    skips,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    event,
    create_df,
    create_plays_df,
    rows,
)


def make_play_event(event_time: datetime, **overrides) -> dict:
    return event(event_ts=event_time.isoformat(), **overrides)


def generate_genre_sessions() -> list[dict]:
    """Generate six plays from one genre per listener, followed by a hit track shared by all listeners."""
    rng, plays = random.Random(1), []
    for i in range(120):
        genre = "abc"[i % 3]
        user, tracks = f"{genre} fan {i}", [
            f"{genre}{track}" for track in rng.sample(range(12), 6)
        ]
        plays += [
            make_play_event(
                make_timestamp(f"10:0{minute}:00"), user_id=user, track_id=track
            )
            for minute, track in enumerate(tracks)
        ]
        plays.append(
            make_play_event(make_timestamp("20:00:00"), user_id=user, track_id="hit")
        )
    return plays


def test_skip_model_learns_user_skip_rates_without_label_leakage(spark, tmp_path):
    training_plays = [
        event(
            f"10:{minute:02d}:00",
            user_id=f"{user_type} {i}",
            skipped=(minute % 10 > 0) == (user_type == "restless"),
        )
        for user_type in ("patient", "restless")
        for i in range(5)
        for minute in range(40)
    ]
    skips.train(
        create_plays_df(spark, [*training_plays, event(skipped=None)]),
        str(tmp_path / "model"),
    )
    scoring_plays = [
        event(user_id=user, skipped=skipped, played_ms=int(skipped), device=None)
        for user in ("patient 0", "restless 0", "stranger", None)
        for skipped in (False, True)
    ]
    predictions = set(
        rows(
            skips.score(create_plays_df(spark, scoring_plays), str(tmp_path / "model")),
            "user_id",
            "skip_probability",
        )
    )
    probabilities = dict(predictions)
    assert len(predictions) == len(probabilities)
    assert (
        probabilities["patient 0"]
        < 0.3
        < probabilities["stranger"]
        == probabilities[None]
        < 0.7
        < probabilities["restless 0"]
    )


def test_churn_prediction_uses_only_plays_before_cutoff(spark):
    history = [
        make_play_event(make_timestamp("12:00:00", day), user_id=f"daily {i}")
        for day in range(1, 13)
        for i in range(10)
    ]
    history += [
        make_play_event(make_timestamp("12:00:00", 2), user_id=f"gone {i}")
        for i in range(10)
    ]
    without_future, with_future = (
        rows(
            churn.predict_churn(
                create_plays_df(spark, plays), make_timestamp("00:00:00", 13)
            )
        )
        for plays in (
            history,
            [
                *history,
                make_play_event(make_timestamp("12:00:00", 14), user_id="gone 0"),
            ],
        )
    )
    assert_same_rows(
        [(*row[:3], row[4]) for row in without_future],
        [(*row[:3], row[4]) for row in with_future],
    )
    assert [row[0] for row in with_future if not row[3]] == ["gone 0"]
    assert all(
        (probability > 0.5) == user.startswith("gone")
        for user, *_, probability in without_future
    )


def test_forecast_captures_daily_seasonality_and_ignores_release_spike(spark):
    daily_play_times = ["08:30:00"] * 2 + ["20:30:00"] * 5
    plays = [
        make_play_event(make_timestamp(time_of_day, day))
        for day in range(3, 10)
        for time_of_day in daily_play_times
    ]
    plays += [make_play_event(make_timestamp("08:10:00", 5))] * 500 + [
        make_play_event(make_timestamp("03:00:00", 10))
    ] * 77
    forecast_df = forecast.forecast_plays(
        create_plays_df(spark, plays),
        make_timestamp("00:00:00", 3),
        make_timestamp("00:00:00", 10),
        hours=24,
    )
    active_hours_df = forecast_df.filter(
        "actual_plays + forecast_plays > 0"
    ).withColumn("hour_start", hour("hour_start"))
    assert_same_rows(
        rows(active_hours_df),
        [("mobile", 3, 77, 0.0), ("mobile", 8, 0, 2.0), ("mobile", 20, 0, 5.0)],
    )


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark):
    similar_plays = [event(user_id=f"u{i}") for i in range(4)]
    assert (
        rows(
            segments.segment_listeners(create_plays_df(spark, similar_plays)), "segment"
        )
        == [(0,)] * 4
    )
    segments_df = segments.segment_listeners(
        create_plays_df(spark, [*similar_plays, event(user_id="z", skipped=True)]),
        restarts=1,
    )
    *majority_segments, outlier_segment = (
        segment for _, segment in rows(segments_df, "user_id", "segment")
    )
    assert len(set(majority_segments)) == 1 and outlier_segment not in majority_segments


def test_logistic_regression_detects_small_feature_differences(spark):
    training_df = create_df(
        spark, "feature double, outcome boolean", [(0.04, True), (-0.04, False)] * 50
    )
    features = [col("feature")]
    probability = logistic.predict_probability(
        logistic.fit(training_df, features, col("outcome")), features
    )
    probabilities = dict(rows(training_df.select("outcome", probability)))
    assert probabilities[False] < 0.49 and probabilities[True] > 0.51


@pytest.mark.parametrize("links", [8, 30])
def test_communities_match_genres_regardless_of_edge_limit(spark, links):
    genre_plays_df = create_plays_df(spark, generate_genre_sessions()).filter(
        "track_id != 'hit'"
    )
    plays_df = genre_plays_df.withColumn("artist_id", col("track_id"))
    memberships = rows(
        communities.detect_artist_communities(plays_df, links),
        "artist_id",
        "community_id",
        "community_size",
    )
    assert {
        (artist[0] == community[0], size) for artist, community, size in memberships
    } == {(True, 12)}


@pytest.mark.parametrize("links", [8, 20, 100])
def test_recommendations_match_listener_genre(spark, links):
    recommendations_df = recommendations.recommend(
        create_plays_df(spark, generate_genre_sessions()), count=3, links=links
    )
    pairs = rows(recommendations_df, "user_id", "track_id")
    assert len(pairs) == 120 * 3 and all(user[0] == track[0] for user, track in pairs)


def test_track_embeddings_are_most_similar_within_genre(spark):
    tracks, vectors = zip(
        *rows(
            embeddings.track_vectors(
                create_plays_df(spark, generate_genre_sessions()), dimensions=4
            )
        )
    )
    similarities = np.array(vectors) @ np.array(vectors).T
    same_genre = np.array(
        [[track[0] == other_track[0] for other_track in tracks] for track in tracks]
    )
    assert len(tracks) == 36 and np.allclose(similarities.diagonal(), 1)
    assert similarities[same_genre].min() > similarities[~same_genre].max()


@pytest.mark.parametrize(
    "tracks, branches, recall", [(700, 512, 0.95), (3000, 18, 0.9)]
)
def test_nearest_neighbour_search_meets_recall_threshold(
    spark, tracks, branches, recall
):
    """With 18 branches, the top-level cells are ten times the target size and must be split again."""
    vectors = np.random.default_rng(1).normal(size=(tracks, 6)).astype("float32")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_indices = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    expected = {
        (str(track), str(neighbour_id))
        for track, neighbour_ids in enumerate(nearest_indices)
        for neighbour_id in neighbour_ids
    }
    vectors_df = create_df(
        spark,
        "track_id string, vector array<float>",
        zip(map(str, range(tracks)), vectors),
    )
    actual = rows(
        neighbours.find_nearest_neighbours(
            vectors_df, cell_tracks=100, branches=branches
        ),
        "track_id",
        "neighbour_id",
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= recall * len(expected)
    assert max(
        rows(
            neighbours.assign_overlapping_cells(vectors_df, 100, 6, branches)
            .groupBy("cell")
            .count(),
            "count",
        )
    ) <= (200,)


def test_nearest_neighbour_search_handles_oversized_cell_of_identical_vectors(spark):
    vectors_df = create_df(
        spark,
        "track_id string, vector array<float>",
        [(str(track), [1, 0]) for track in range(300)],
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df, count=2, cell_tracks=20
    ).filter("track_id != neighbour_id")
    assert (
        rows(neighbours_df, "neighbour_rank", "similarity")
        == [(1, 1.0)] * 300 + [(2, 1.0)] * 300
    )
