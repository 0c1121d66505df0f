"""A small synthetic test dataset with a high rate of edge cases.

It contains frequent nulls, duplicate rows and keys, tied timestamps, skewed keys (one listener and one
track each account for a third of all plays), and deliberately malformed payloads.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from playstats.schemas import DEVICES, EVENT_FIELDS, PLAY_TOPIC, SKIP_TOPIC
from playstats.sources.dataset import INPUT_TABLES
from tests.support import create_arrow_table, make_timestamp, make_payload

USERS = ["shared", "", "Émile", "émile", *(f"user_{i}" for i in range(26))]
TRACKS = ["hit", "", "lfm:écho", "HIT", *(f"track_{i}" for i in range(26))]
EDGE_CASE_VALUES = {
    "event_id": ["", "resent", "gen:"],
    "track_name": ['say "hi" \\ \n\t', " Song ", "🎵" * 300],
    "artist_name": ["BAND", "Band ", "Bénd", "Bénd"],
    "duration_ms": [0, -5, 1, 2**31 - 1],
    "played_ms": [0, -1, 100, 900, 30_000, 2**31 - 1, -(2**31)],
    "device": ["Mobile", "", "car"],
    "country": ["us", "USA", "", "DE\n"],
    "event_ts": [
        "",
        "yesterday",
        "2025-02-30T10:00:00",
        "2025-03-10",
        "2001-01-01T00:00:03Z",
    ],
    "completion_rate": [
        float("nan"),
        float("inf"),
        -0.25,
        0.1235,
        1 / 3,
        0.0014999999999999998,
        2147483.647,
    ],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"event_id": "e"}]',
    "{}",
    "<html>",
    '{"event_id": "cut',
]


def write(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    tables = {
        "play_events": _generate_play_events(rng),
        "topic_messages": messages,
        "raw_events": _generate_raw_events(rng, messages),
        "listens": _generate_listens(rng),
        "catalog_entries": _generate_catalog_entries(rng),
        "chart_responses": _generate_chart_responses(rng),
        "fallback_tracks": [
            ("spare", "Spare Song", "spare_artist", "Spare Band", 180_000, 5)
        ],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        pq.write_table(
            create_arrow_table(INPUT_TABLES[name], records),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    for name, columns in INPUT_TABLES.items():
        pq.write_table(create_arrow_table(columns, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_time_after(rng: random.Random, start: datetime, minutes: int) -> datetime:
    """Return a timestamp on or near a five-minute boundary, so that ties and exact gaps are frequent."""
    jitter_us = rng.choice([0, 0, 0, 1, -1, 4_000_000, 10_000_000, 95_500_000])
    return start + timedelta(
        minutes=rng.randrange(0, minutes, 5), microseconds=jitter_us
    )


def _generate_event(rng: random.Random, event_time: datetime) -> dict:
    track_index = 0 if rng.random() < 1 / 3 else rng.randrange(len(TRACKS))
    played_ms = rng.choice([5_000, 30_001, 100_100, 159_999, 160_000, 200_000])
    local_time = event_time.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=-5, minutes=-30))
    )
    fields = {
        "event_id": f"event_{rng.getrandbits(40)}",
        "user_id": USERS[0] if rng.random() < 1 / 3 else rng.choice(USERS),
        "track_id": TRACKS[track_index],
        "track_name": f"Song {track_index}",
        "artist_id": f"artist_{track_index % 7}",
        "artist_name": f"Band {track_index % 7}",
        "duration_ms": 200_000,
        "played_ms": played_ms,
        "skipped": played_ms < 160_000,
        "device": rng.choice(DEVICES),
        "country": rng.choice(["US", "US", "US", "IN", "DE"]),
        "event_ts": rng.choice(
            [
                f"{event_time.isoformat()}+00:00",
                f"{event_time.isoformat()}Z",
                str(event_time),
                str(local_time),
            ]
        ),
        "source": "player",
        "completion_rate": round(played_ms / 200_000, 3),
    }
    for name in EVENT_FIELDS:
        if rng.random() < 0.08:
            fields[name] = rng.choice([None, None, *EDGE_CASE_VALUES.get(name, [])])
    return fields


def _generate_play_events(rng: random.Random) -> list[dict]:
    records = [{"consumed_at": make_timestamp("12:00:00", 10)}] * 3
    for _ in range(2500):
        event_time = _random_time_after(
            rng, make_timestamp("22:30:00", rng.randrange(2, 17)), 180
        )
        delay = timedelta(minutes=rng.choice([1, 1, 1, 1, 2, 7, 8, 3000]))
        records.append(
            _generate_event(rng, event_time) | {"consumed_at": event_time + delay}
        )
    retries = [
        record | {"consumed_at": make_timestamp("00:00:00", 17)}
        for record in rng.sample(records, 80)
    ]
    return records + retries + rng.sample(records, 80) + [records[-1]] * 100


def _generate_payload(rng: random.Random, fields: dict) -> str | None:
    payload = make_payload(fields)
    corrupted_payloads = [
        rng.choice(MALFORMED_PAYLOADS),
        payload[:-1],
        make_payload(fields, without=rng.sample(list(EVENT_FIELDS), 2)),
        make_payload(fields, without=["source"]),
        make_payload(
            fields
            | {
                "played_ms": rng.choice(["12", 1.5, 3_000_000_000, True]),
                "skipped": "true",
            }
        ),
        make_payload(fields | {"user_id": 42, "completion_rate": "0.5"}),
        make_payload(
            fields
            | {
                "client": rng.choice(
                    [{"app_version": "1.2", "network": None}, {"network": 5}, "web"]
                )
            }
        ),
        make_payload(fields | {"Device": "tablet", "experiments": [1, 2]}),
    ]
    return rng.choice(corrupted_payloads) if rng.random() < 0.25 else payload


def _generate_serializable_event(rng: random.Random, event_time: datetime) -> dict:
    """Generate an event without NaN or infinite values, which JSON cannot represent."""
    fields = _generate_event(rng, event_time)
    return (
        fields
        if abs(fields["completion_rate"] or 0) < float("inf")
        else fields | {"completion_rate": 1}
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for _ in range(900):
        logged_at = _random_time_after(rng, make_timestamp("21:00:00"), 240)
        fields = _generate_serializable_event(
            rng, logged_at - timedelta(minutes=rng.choice([0, 0, 0, 0, 1, 3, 40, 100]))
        )
        payload = _generate_payload(rng, fields)
        key = rng.choice([fields["user_id"]] * 8 + [None, USERS[2]])
        message = {
            "topic": PLAY_TOPIC,
            "partition_id": rng.choice([len(key or "") % 3] * 20 + [0]),
            "msg_key": None if key is None else key.encode(),
            "msg_value": None if payload is None else payload.encode(),
            "logged_at": logged_at,
        }
        messages += [message] * rng.choice([1] * 12 + [2, 3])
        for _ in range(
            rng.choice([1] * 8 + [0, 2])
            if fields["skipped"]
            else rng.choice([0] * 20 + [1])
        ):
            lag = timedelta(seconds=rng.choice([0, 1, -120, 120, 120.000001]))
            messages.append(
                message | {"topic": SKIP_TOPIC, "logged_at": logged_at + lag}
            )
    messages.append(messages[0] | {"msg_value": b"\xff\xfe not text"})
    messages.sort(key=lambda message: message["logged_at"])
    return [
        message | {"msg_offset": 2**40 + i + 70_000 * (i // 400)}
        for i, message in enumerate(messages)
    ]


def _generate_raw_events(rng: random.Random, messages: list[dict]) -> list[tuple]:
    records = []
    for _ in range(500):
        event_time = _random_time_after(
            rng,
            rng.choice(
                [
                    make_timestamp("05:30:00", 17),
                    make_timestamp("19:30:00", 17),
                    make_timestamp("23:30:00", 17),
                ]
            ),
            60,
        )
        delay = timedelta(seconds=rng.choice([-3, 20, 20, 120, 121, 90_000]))
        records.append(
            (
                _generate_payload(rng, _generate_serializable_event(rng, event_time)),
                event_time + delay,
            )
        )
    for message in messages:
        if message["topic"] == PLAY_TOPIC and message["logged_at"] < make_timestamp(
            "22:00:00"
        ):
            payload = (
                None
                if message["msg_value"] is None
                else message["msg_value"].decode(errors="replace")
            )
            records += [(payload, message["logged_at"])] * rng.choice([1] * 8 + [0, 2])
    return records + [
        (payload, make_timestamp("08:00:00")) for payload, _ in rng.sample(records, 30)
    ]


def _generate_listens(rng: random.Random) -> list[dict]:
    records = []
    for i in range(400):
        played_at = _random_time_after(rng, make_timestamp("03:00:00", 19), 60)
        records.append(
            _generate_event(rng, played_at)
            | {"listen_id": 3 * i - 9, "played_at": played_at if i % 30 else None}
        )
    return records


def _generate_catalog_entries(rng: random.Random) -> list[dict]:
    records = []
    for root_rank, snapshot_name in [
        (3, "2025-03-01"),
        (3, "2025-03-08"),
        (3, "2025-03-15 a/b"),
        (5, "9"),
        (5, "10"),
        (5, ""),
    ]:
        for track_index in rng.choices(range(len(TRACKS)), k=45):
            entry = {
                "entry_id": len(records),
                "root_rank": root_rank,
                "snapshot_name": snapshot_name,
                rng.choice(["track_id", "id"]): TRACKS[track_index],
                rng.choice(["track_name", "name"]): f"Song {track_index}",
                rng.choice(
                    ["artist_id", "primary_artist_id"]
                ): f"artist_{track_index % 7}",
                rng.choice(
                    ["artist_name", "primary_artist_name", "artist"]
                ): f"Band {track_index % 7}",
                "duration_ms": rng.choice([200_000] * 10 + [0, None, 20_000]),
                "popularity": rng.choice([None, 0, -4, 10, 2**31, 2**33]),
            }
            overrides = [
                {"track_id": f"{TRACKS[track_index]}_new", "id": TRACKS[track_index]},
                {
                    "track_id": f"twin_{track_index}",
                    "id": None,
                    "track_name": f" SONG {track_index} ",
                },
                {"track_id": "", "id": None},
                {"track_name": "", "name": None},
                {"artist_id": "", "primary_artist_id": None},
            ]
            records.append(
                entry | (rng.choice(overrides) if rng.random() < 0.25 else {})
            )
    return records


def _generate_chart_responses(rng: random.Random) -> list[tuple]:
    def generate_entry() -> dict:
        track_index = rng.randrange(len(TRACKS))
        fields = {
            "mbid": TRACKS[track_index],
            "name": rng.choice([f"Song {track_index}", "Écho", ""]),
            "duration": rng.choice(
                ["200", 185, "0", "3:41", "-1", "1" * 16, 1.5, None]
            ),
            "playcount": rng.choice([str(rng.getrandbits(40)), 7, "", " 7"]),
            "artist": rng.choice(
                [
                    {"mbid": f"artist_{track_index % 7}", "name": "Band"},
                    {"name": "Other"},
                    {},
                    None,
                ]
            ),
        }
        return {key: value for key, value in fields.items() if rng.random() < 0.9}

    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"error": 29}',
        '{"tracks": {"track": []}}',
        '{"tracks": {"track": [{"name": "Cu',
    ]
    bodies = invalid_bodies + [
        json.dumps({"tracks": {"track": [generate_entry() for _ in range(12)]}})
        for _ in range(60)
    ]
    burst_times = [
        make_timestamp("23:00:00", 9) + timedelta(seconds=second)
        for second in range(30)
    ]
    sparse_times = [
        _random_time_after(rng, make_timestamp("23:00:00", rng.randrange(4, 15)), 15)
        for _ in range(36)
    ]
    return [
        (i, fetched_at, body)
        for i, (fetched_at, body) in enumerate(zip(burst_times + sparse_times, bodies))
    ]
