from playstats.operators import events, payouts, publishing
from playstats.schemas import (
    LISTEN,
    PLAY_EVENT,
    PLAY_TOPIC,
    SKIP_TOPIC,
    TRACK,
    TRACK_DETAILS,
)
from tests.support import assert_same_rows, make_timestamp, event, create_df, rows


def test_dedupe_keeps_earliest_consumed_event_and_breaks_ties_by_value(spark):
    input_events = [
        event(event_id="a", user_id="late", consumed_at=make_timestamp("02:00:00")),
        event(event_id="a", user_id=None, consumed_at=make_timestamp("01:00:00")),
        event(event_id="a", user_id="tied", consumed_at=make_timestamp("01:00:00")),
        event(event_id="A", user_id="other", consumed_at=make_timestamp("03:00:00")),
        *[
            event(
                event_id=None,
                user_id="unmatched",
                consumed_at=make_timestamp("01:00:00"),
            )
        ]
        * 2,
    ]
    deduped_df = events.dedupe_events(create_df(spark, PLAY_EVENT, input_events))
    assert rows(deduped_df, "event_id", "user_id") == [
        ("A", "other"),
        ("a", "tied"),
        *[(None, "unmatched")] * 2,
    ]
    assert rows(events.dedupe_events(deduped_df)) == rows(deduped_df)


def test_generated_ids_depend_only_on_event_fields(spark):
    input_events = [
        event(
            event_id=None, completion_rate=None, consumed_at=make_timestamp("01:00:00")
        ),
        event(
            event_id=None,
            completion_rate=float("nan"),
            consumed_at=make_timestamp("02:00:00"),
        ),
        event(
            event_id="", completion_rate=None, consumed_at=make_timestamp("03:00:00")
        ),
        event(event_id="sent", consumed_at=make_timestamp("04:00:00")),
    ]

    def get_filled_ids(records):
        filled_df = events.fill_event_ids(create_df(spark, PLAY_EVENT, records))
        return [event_id for _, event_id in rows(filled_df, "consumed_at", "event_id")]

    first_id, duplicate_id, other_id, provided_id = get_filled_ids(input_events)
    assert first_id == duplicate_id != other_id and provided_id == "sent"
    assert get_filled_ids(input_events[::-1]) == [
        first_id,
        duplicate_id,
        other_id,
        provided_id,
    ]

    # On a collision, the producer-supplied ID is preserved and the generated ID changes.
    *generated_ids, _, colliding_id = get_filled_ids(
        [
            *input_events,
            event(event_id=first_id, consumed_at=make_timestamp("05:00:00")),
        ]
    )
    assert (
        colliding_id == first_id
        and first_id not in generated_ids
        and generated_ids[0] == generated_ids[1]
    )


def test_listens_are_enriched_from_catalog_or_with_defaults(spark):
    catalog_df = create_df(
        spark, TRACK, [("t1", "First Song", None, "First Band", 200_000, 9)]
    )
    track_ids = ["t1", "T1", None]
    listens = [
        {"listen_id": i, "track_id": track_id, "played_ms": 105_000}
        for i, track_id in enumerate(track_ids)
    ]
    enriched_df = publishing.enrich_listens(
        create_df(spark, LISTEN, listens), catalog_df
    )
    defaults = (False, "Unknown Track", None, "Unknown Artist", 210_000, 0.5)
    assert rows(
        enriched_df, "listen_id", "matched", *TRACK_DETAILS, "completion_rate"
    ) == [
        (0, True, "First Song", None, "First Band", 200_000, 0.525),
        (1, *defaults),
        (2, *defaults),
    ]


def test_only_flagged_skips_are_copied_to_the_skip_topic(spark):
    flags = [True, False, None]
    events_df = create_df(
        spark,
        PLAY_EVENT,
        [event(played_ms=i, skipped=flag) for i, flag in enumerate(flags)],
    )
    routed = rows(
        publishing.route_events(events_df, "played_ms"),
        "sequence",
        "topic",
        "msg_key",
        "msg_value",
    )
    assert [row[:2] for row in routed] == [
        (0, PLAY_TOPIC),
        (0, SKIP_TOPIC),
        (1, PLAY_TOPIC),
        (2, PLAY_TOPIC),
    ]
    assert routed[0][2:] == routed[1][2:]
    assert rows(events.filter_skipped(events_df), "played_ms") == [(0,)]


def test_high_volume_user_skews_only_the_pro_rata_share(spark):
    plays = [
        event(event_id=f"loop {i}", user_id="tireless", artist_id="looped")
        for i in range(8)
    ]
    plays += [
        event(event_id=user, user_id=user, artist_id="liked")
        for user in ("u1", "u2", "u2")
    ]
    plays += [
        event(event_id="short", played_ms=30_000),
        event(event_id="nobody", user_id=None),
    ]
    shares_df = payouts.payout_shares(create_df(spark, PLAY_EVENT, plays))
    assert_same_rows(
        rows(shares_df), [("liked", 2, 2, 0.2, 2 / 3), ("looped", 8, 1, 0.8, 1 / 3)]
    )
