"""Check the invariants of plans that generate IDs, sample randomly or keep an arbitrary row when deduplicating."""

import json
import math
from collections import Counter

import pytest

from playstats.schemas import EVENT_FIELDS, PAYLOAD_KEYS, PLAY_TOPIC, TRACK_DETAILS
from tests.support import assert_same_rows, query

pytestmark = pytest.mark.parametrize("dataset", ["sample", "odd"])


@pytest.mark.parametrize("plan", ["publish_play_events"])
def test_published_messages_match_enriched_listens(result, data_dir):
    expected = query(
        data_dir,
        """SELECT unnest(if(skipped, ['play-events', 'skip-events'], ['play-events'])), listen_id, user_id, played_at,
                  user_id, track_id, track_name, artist_id, artist_name, duration_ms, played_ms, skipped, device,
                  country, strftime(played_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), 'simulator', completion_rate
           FROM ${enriched_listens}""",
    )
    published = []
    for row in result.rows:
        payload = json.loads(row.msg_value)
        assert list(payload) == list(PAYLOAD_KEYS.values())
        for field in (
            "event_id",
            "track_id",
            *TRACK_DETAILS,
            "played_ms",
            "skipped",
            "completion_rate",
        ):
            assert row[field] == payload[field]
        published.append(
            (
                row.topic,
                row.listen_id,
                row.msg_key,
                row.played_at,
                *list(payload.values())[1:],
            )
        )
    assert_same_rows(published, expected)

    play_messages = {
        row.listen_id: row for row in result.rows if row.topic == PLAY_TOPIC
    }
    assert len({row.event_id for row in play_messages.values()} - {None, ""}) == len(
        play_messages
    )
    assert all(
        row.msg_value == play_messages[row.listen_id].msg_value for row in result.rows
    )


@pytest.mark.parametrize("plan", ["export_events_json"])
def test_json_export_round_trips_losslessly(result, data_dir):
    statement = "SELECT user_id, ${event_fields} FROM (SELECT * REPLACE (${fresh_rate} AS completion_rate) FROM %s)"
    expected = query(data_dir, statement % "play_events")
    assert_same_rows(
        [(row.msg_key, *(row[field] for field in EVENT_FIELDS)) for row in result.rows],
        expected,
    )
    assert_same_rows(
        [(row.msg_key, *json.loads(row.msg_value).values()) for row in result.rows],
        expected,
    )
    for row in result.rows:
        assert all(
            char in row.msg_value for char in row.track_name or "" if not char.isascii()
        )


@pytest.mark.parametrize("plan", ["fill_event_ids"])
def test_generated_ids_are_shared_only_by_identical_events(result, data_dir):
    statement = "SELECT event_id, coalesce(event_id, '') = '', user_id, track_id, event_ts, consumed_at FROM ${plays}"
    assert_same_rows([row[1:] for row in result.rows], query(data_dir, statement))
    assert all(
        row.event_id == row.sent_id for row in result.rows if not row.id_generated
    )

    generated_counts = Counter(
        (row.event_id, row.user_id, row.track_id, row.event_ts)
        for row in result.rows
        if row.id_generated
    )
    generated_ids = {event_id for event_id, *_ in generated_counts}
    assert len(generated_ids) == len(generated_counts) and generated_ids.isdisjoint(
        {None, "", *(row.sent_id for row in result.rows)}
    )
    expected_counts = query(
        data_dir,
        """SELECT user_id, track_id, event_ts, count(*) FROM ${plays}
           WHERE coalesce(event_id, '') = '' GROUP BY ${event_fields}""",
    )
    assert_same_rows(
        [(*key[1:], count) for key, count in generated_counts.items()], expected_counts
    )


@pytest.mark.parametrize("plan", ["load_track_catalog"])
def test_loaded_catalog_matches_conformed_snapshot_with_weights(result, data_dir):
    expected = query(
        data_dir,
        """SELECT entry_id, track_id, track_name, artist_id, artist_name, duration_ms,
                  greatest(popularity, 1) / sum(greatest(popularity, 1)) OVER ()
           FROM ${conformed_entries} JOIN ${first_root_snapshots} USING (root_rank, snapshot_name) WHERE age = 1""",
    )
    assert_same_rows([(*row[:2], *row[3:]) for row in result.rows], expected)
    source_ids = {row.listed_id for row in result.rows}
    for row in result.rows:
        assert (
            row.track_id == row.listed_id
            if row.listed_id
            else row.track_id not in source_ids | {""}
        )


@pytest.mark.parametrize("plan", ["weighted_track_sample"])
def test_sample_is_weighted_by_popularity(result, data_dir):
    statement = "SELECT track_id, greatest(popularity, 1) / sum(greatest(popularity, 1)) OVER () FROM %s"
    weights = dict(query(data_dir, statement % "${current_catalog}"))
    sample_size = 10 * len(weights)
    assert sorted(row.draw_no for row in result.rows) == list(range(1, sample_size + 1))
    assert all(math.isclose(row.weight, weights[row.track_id]) for row in result.rows)

    sample_counts = Counter(row.track_id for row in result.rows)
    less_popular_half = sorted(weights, key=weights.get)[: len(weights) // 2]
    for tracks in [less_popular_half, *([track] for track in weights)]:
        expected = sample_size * sum(weights[track] for track in tracks)
        assert (
            abs(sum(sample_counts[track] for track in tracks) - expected)
            <= 5 * math.sqrt(expected) + 5
        )


@pytest.mark.parametrize("plan", ["stream_dedupe_events"])
def test_deduplication_keeps_one_intact_message_per_event_id(result, data_dir):
    candidates = query(
        data_dir,
        """SELECT event_id, partition_id, msg_offset, user_id, track_id, played_ms, skipped, event_time
           FROM ${play_topic} WHERE event_id IS NOT NULL AND event_time IS NOT NULL""",
    )
    assert sorted(row.event_id for row in result.rows) == sorted(
        {event_id for event_id, *_ in candidates}
    )
    assert set(map(tuple, result.rows)) <= set(candidates)


@pytest.mark.parametrize("plan", ["stream_late_device_stats"])
def test_late_events_are_counted_only_while_window_is_open(result, data_dir):
    # Spark finalizes a window one micro-batch before it starts dropping that window's late events.
    statement = """
        WITH events AS (SELECT *, dense_rank() OVER (ORDER BY time_bucket(INTERVAL 30 MINUTE, logged_at)) AS batch
                        FROM ${play_topic}),
        judged AS (
            SELECT *, window_start + INTERVAL 7 MINUTE <= max(event_time) OVER (
                ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS refused
            FROM events QUALIFY ${window_is_closed})
        SELECT ${device_columns} FROM judged WHERE %s GROUP BY ALL"""
    assert_same_rows(result.rows, query(data_dir, statement % "refused IS NOT TRUE"))
    assert query(data_dir, statement % "refused")


@pytest.mark.parametrize("plan", ["drain_topic_backlog"])
def test_backlog_is_fully_drained_in_offset_order_within_batch_limit(result, data_dir):
    statement = "SELECT partition_id, msg_offset, event_id, user_id, track_id, event_time FROM ${play_topic}"
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in result.rows], query(data_dir, statement)
    )
    batch_sizes = Counter(row.batch_no for row in result.rows)
    assert (
        sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
        and max(batch_sizes.values()) <= 1000
    )
    sorted_by_offset = sorted(row[:3] for row in result.rows)
    assert sorted_by_offset == sorted(
        sorted_by_offset, key=lambda row: (row[0], row[2])
    )
