from datetime import timedelta

import pytest

from playstats.operators import rollups
from tests.support import make_timestamp, event, create_plays_df, rows

SECOND_TRACK = {
    "track_id": "t2",
    "track_name": "Second Song",
    "artist_id": "a2",
    "artist_name": "Second Band",
}
EARLY = (make_timestamp("00:00:00"), make_timestamp("00:05:00"))
LATE = (make_timestamp("00:05:00"), make_timestamp("00:10:00"))


@pytest.fixture
def plays(spark):
    return create_plays_df(
        spark,
        [
            event("00:00:00"),
            event("00:01:00", skipped=True, completion_rate=0.1),
            event(
                "00:04:59.999999",
                user_id="u2",
                skipped=True,
                completion_rate=0.5,
                device="desktop",
                country="IN",
            ),
            event(
                "00:05:00",
                user_id="u2",
                completion_rate=0.9,
                device="desktop",
                country="IN",
                **SECOND_TRACK,
            ),
            event(
                "00:06:00",
                user_id=None,
                skipped=None,
                completion_rate=None,
                device=None,
                country="GB",
                **SECOND_TRACK,
            ),
            event(event_ts="not a time", user_id="u3", **SECOND_TRACK),
        ],
    )


def test_artist_rollup(plays):
    assert rows(rollups.artist_plays(plays)) == [
        (*EARLY, "a1", "First Band", 3, 2, 0.533, 2, 0.667),
        (*LATE, "a2", "Second Band", 2, 1, 0.9, 0, 0.0),
    ]


def test_track_rollup(plays):
    assert rows(rollups.track_plays(plays)) == [
        (*EARLY, "t1", "First Song", "First Band", 3, 2, 0.533, 2),
        (*LATE, "t2", "Second Song", "Second Band", 2, 1, 0.9, 0),
    ]


def test_device_rollup(plays):
    assert rows(rollups.device_stats(plays)) == [
        (*EARLY, "desktop", "IN", 1, 1),
        (*EARLY, "mobile", "US", 2, 1),
        (*LATE, "desktop", "IN", 1, 1),
        (*LATE, None, "GB", 1, 0),
    ]


def test_listener_is_counted_once_in_longer_window(plays):
    hourly_df = rollups.device_stats(plays, timedelta(hours=1)).filter(
        "device = 'desktop'"
    )
    assert rows(hourly_df) == [
        (make_timestamp("00:00:00"), make_timestamp("01:00:00"), "desktop", "IN", 2, 1)
    ]


def test_artist_name_variants_and_null_are_grouped_separately(spark):
    names = ["Band", "band", "Band ", "", None]
    rollup_df = rollups.artist_plays(
        create_plays_df(
            spark, [event(artist_name=name, completion_rate=None) for name in names]
        )
    )
    assert rows(rollup_df, "play_count", "avg_completion_rate") == [(1, None)] * len(
        names
    )


def test_ranking_breaks_ties_by_track_with_nulls_last(spark):
    plays_df = create_plays_df(
        spark, [event(track_id=track_id) for track_id in (None, "b", "a", "c", "c")]
    )
    ranked_df = rollups.top_tracks_per_window(rollups.track_play_counts(plays_df), 3)
    assert rows(ranked_df, "track_rank", "track_id", "play_count") == [
        (1, "c", 2),
        (2, "a", 1),
        (3, "b", 1),
    ]


def test_each_play_falls_in_three_sliding_windows(spark):
    skip_rates_df = rollups.sliding_skip_rates(
        create_plays_df(spark, [event("01:00:00", skipped=True), event("01:10:00")])
    )
    assert [
        row[1:]
        for row in rows(skip_rates_df, "window_start", "play_count", "skip_rate")
    ] == [
        *[(1, 1.0)] * 2,
        (2, 0.5),
        *[(1, 0.0)] * 2,
    ]


def test_optimized_top_n_matches_full_rollup(spark):
    keys = [None, "x", "y"]
    play_events = [
        event(
            f"00:{minute:02d}:00",
            user_id=f"u{minute % 2}",
            track_id=keys[minute % 3],
            artist_id=keys[minute % 2],
        )
        for minute in [*range(30), 40, 50]
    ]
    plays_df = create_plays_df(spark, [*play_events, event(event_ts=None)])
    assert rows(rollups.latest_artist_plays(plays_df, 3)) == rows(
        rollups.get_latest_rows(rollups.artist_plays(plays_df), 3)
    )
    assert rows(rollups.top_track_plays(plays_df, 3)) == rows(
        rollups.get_most_played_rows(rollups.track_plays(plays_df), 3)
    )
