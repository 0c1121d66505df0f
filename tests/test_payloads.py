"""Test payload decoding, validation, encoding and raw ingestion. All corrupt payloads here are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playstats.operators import charts, payloads, quality, raw
from playstats.schemas import CHART_RESPONSE, EVENT_FIELDS, RAW_EVENT
from tests.support import (
    make_timestamp,
    event,
    create_df,
    sort_rows,
    create_messages_df,
    make_payload,
    rows,
)

VALID_PAYLOAD = make_payload(event())
NON_OBJECT_JSON = ["null", "12", '"text"', "[]", f"[{VALID_PAYLOAD}]"]
INVALID_JSON = [
    "",
    " ",
    "<html>",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:40],
    VALID_PAYLOAD + "}",
    VALID_PAYLOAD + " junk",
    VALID_PAYLOAD * 2,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
]
INVALID_JSON += [
    "{'event_id': 'e1'}",
    '{"event_id": "e1",}',
    '{"event_id": "e1", "completion_rate": NaN}',
]
INVALID_JSON += [
    VALID_PAYLOAD + suffix
    for suffix in ('],"x":[1', '],"closed":true} garbage', ",1]}", '],"items":[{}')
]


def decode_to_dicts(spark, values) -> list[dict]:
    events_df = payloads.decode_events(create_messages_df(spark, values)).orderBy(
        "msg_offset"
    )
    return [row.asDict() for row in events_df.select(*EVENT_FIELDS).collect()]


def test_non_object_payloads_decode_to_nulls(spark):
    values = [None, b"\xff\xfe", *NON_OBJECT_JSON, *INVALID_JSON]
    assert decode_to_dicts(spark, values) == [dict.fromkeys(EVENT_FIELDS)] * len(values)


def test_invalid_value_nulls_only_its_own_field(spark):
    overrides = [
        ("played_ms", value)
        for value in ("12", 1.5, 12.0, 2**31, True, [1], {"ms": {"deep": 1}}, None, "")
    ]
    overrides += [
        ("skipped", "true"),
        ("skipped", 1),
        ("completion_rate", "0.5"),
        ("completion_rate", "NaN"),
    ]
    input_events = [event(**{name: value}) for name, value in overrides]
    assert decode_to_dicts(spark, input_events) == [
        event(**{name: None}) for name, _ in overrides
    ]


def test_string_fields_decode_non_string_values_as_json_text(spark):
    input_event = event(
        user_id=42,
        track_id=True,
        track_name=[1, "b"],
        device={"os": None},
        completion_rate=1,
    )
    expected = event(
        user_id="42", track_id="true", track_name='[1,"b"]', device='{"os":null}'
    )
    assert decode_to_dicts(spark, [input_event]) == [expected]


def test_string_fields_preserve_numeric_literals(spark):
    numbers = [
        "1.10",
        "1e3",
        "-0",
        "0.12345678901234567890123",
        "1E+400",
        "12345678901234567890123",
        "-2.50e-3",
        "7",
    ]
    template = '{"a": {"user_id": 9.90}, "track_name": "\\"2.50\\"", "device": "3.0", "user_id": %s, "played_ms": 5}'
    decoded = decode_to_dicts(spark, [template % number for number in numbers])
    assert [fields["user_id"] for fields in decoded] == numbers
    assert {
        (fields["track_name"], fields["device"], fields["played_ms"])
        for fields in decoded
    } == {('"2.50"', "3.0", 5)}


def test_string_fields_preserve_nested_numeric_literals(spark):
    values = [
        "[1.10]",
        '[1e3,"1e3",-0,7]',
        '{"a":{"b":[2.50,true]},"1.10":1E+400}',
        '{"c":0.12345678901234567890123}',
    ]
    decoded = decode_to_dicts(
        spark,
        [
            '{"device": %s, "track_name": "[1.0,2.50]", "played_ms": 5}' % value
            for value in values
        ],
    )
    assert [fields["device"] for fields in decoded] == values
    assert {(fields["track_name"], fields["played_ms"]) for fields in decoded} == {
        ("[1.0,2.50]", 5)
    }


def parse_json_strict(text: str) -> list:
    """Return the parsed value in a single-element list, or an empty list if the text is not valid JSON."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


CHART_PAYLOAD = '{"event_id": "e1", "played_ms": 1, "x": [{"y": "z"}], "tracks": {"track": [{"mbid": "t1", "name": "Song"}]}}'
JSON_FRAGMENTS = st.lists(
    st.sampled_from(
        [*'[]{},:" 1\\\t', '"x":', '"closed":true', '"items":[', "null", "{}"]
    ),
    max_size=4,
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_FRAGMENTS.map("".join), min_size=30, max_size=30, unique=True))
def test_all_readers_match_strict_parser_on_fuzzed_json(spark, fragments):
    texts = [
        CHART_PAYLOAD[:position] + fragment + CHART_PAYLOAD[position:]
        for fragment in fragments
        for position in range(len(CHART_PAYLOAD) + 1)
    ]
    object_offsets = {
        offset
        for offset, text in enumerate(texts)
        if dict in map(type, parse_json_strict(text))
    }
    messages_df = create_messages_df(spark, texts)

    validated_rows = rows(
        payloads.validate_events(messages_df),
        "msg_offset",
        "reject_reason",
        "event_id",
        "played_ms",
    )
    assert [
        texts[offset]
        for offset, reason, *_ in validated_rows
        if (reason != "not_object") != (offset in object_offsets)
    ] == []
    assert {
        tuple(fields)
        for offset, _, *fields in validated_rows
        if offset not in object_offsets
    } == {(None, None)}
    raw_rows = rows(
        raw.land_messages(messages_df).dropna(subset="raw_data"), "raw_data"
    )
    assert raw_rows == sorted((text,) for text in texts if parse_json_strict(text))
    responses_df = create_df(
        spark,
        CHART_RESPONSE,
        [
            (offset, make_timestamp("00:00:00"), text)
            for offset, text in enumerate(texts)
        ],
    )
    assert {
        offset
        for (offset,) in rows(charts.parse_chart_entries(responses_df), "response_id")
    } <= object_offsets


def test_keys_are_case_sensitive_and_unknown_keys_are_ignored(spark):
    payload = make_payload(
        event(Device="tablet", client={"device": "car"}, items=[], flawed="x"),
        without=["device", "source"],
    )
    assert decode_to_dicts(spark, [f" \n{payload}\t"]) == [
        event(device=None, source=None)
    ]


def test_duplicate_json_keys_use_last_value(spark):
    suffixes = [
        '"played_ms": 7',
        '"played_ms": "7"',
        '"played_ms": null',
        '"skipped": 1',
        '"user_id": "u2"',
    ]
    expected_overrides = [
        {"played_ms": 7},
        {"played_ms": None},
        {"played_ms": None},
        {"skipped": None},
        {"user_id": "u2"},
    ]
    input_payloads = [f"{VALID_PAYLOAD[:-1]}, {suffix}}}" for suffix in suffixes] + [
        '{"played_ms": "bad", ' + VALID_PAYLOAD[1:]
    ]
    assert decode_to_dicts(spark, input_payloads) == [
        *(event(**overrides) for overrides in expected_overrides),
        event(),
    ]


def test_invalid_utf8_replaces_only_affected_characters(spark):
    assert decode_to_dicts(
        spark, [VALID_PAYLOAD.encode().replace(b"Song", b"S\xffng")]
    ) == [event(track_name="First S�ng")]


def test_validation_reports_first_matching_reject_reason(spark):
    valid_cases = {
        VALID_PAYLOAD: (None, "player", 1.0),
        make_payload(event(played_ms=100, completion_rate=0.9)): (
            None,
            "player",
            0.001,
        ),
        make_payload(event(), without=["source", "completion_rate"]): (
            None,
            "simulator",
            1.0,
        ),
        make_payload(event(source=None, artist_id=None, played_ms="12")): (
            None,
            None,
            None,
        ),
        json.dumps(json.loads(VALID_PAYLOAD), sort_keys=True): (None, "player", 1.0),
    }
    rejected_cases = {
        make_payload(event(), without=["artist_id"]): "missing_key",
        make_payload(event(debug=1), without=["artist_id"]): "missing_key",
        "{}": "missing_key",
        make_payload(event(Source="player")): "unknown_key",
    } | dict.fromkeys([None, *NON_OBJECT_JSON, *INVALID_JSON], "not_object")
    validated_df = payloads.validate_events(
        create_messages_df(spark, [*valid_cases, *rejected_cases])
    )
    actual = [
        row[1:]
        for row in rows(
            validated_df, "msg_offset", "reject_reason", "source", "completion_rate"
        )
    ]
    assert actual[: len(valid_cases)] == list(valid_cases.values())
    assert [reason for reason, *_ in actual[len(valid_cases) :]] == list(
        rejected_cases.values()
    )


def test_rejection_causes_report_every_missing_or_unknown_key(spark):
    input_payloads = [
        VALID_PAYLOAD,
        "<html>",
        make_payload(event(debug=1), without=["device", "source"]),
        event(debug=2),
    ]
    causes_df = quality.rejection_causes(
        payloads.validate_events(create_messages_df(spark, input_payloads))
    )
    assert rows(causes_df, "cause", "key_name", "messages", "first_offset") == [
        ("missing_key", "device", 1, 2),
        ("not_object", None, 1, 1),
        ("unknown_key", "debug", 2, 2),
    ]


STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "boolean": st.booleans(),
}
STORED_FIELDS = {
    name: data_type
    for name, data_type in EVENT_FIELDS.items()
    if name != "completion_rate"
}


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            *(
                st.none() | STRATEGIES_BY_TYPE[data_type]
                for data_type in STORED_FIELDS.values()
            )
        ),
        min_size=12,
        max_size=30,
    )
)
def test_encode_decode_round_trip_is_lossless(spark, events):
    messages_df = payloads.encode_events(
        create_df(spark, STORED_FIELDS, events)
    ).select("msg_key", "msg_value")
    assert rows(payloads.decode_events(messages_df), *STORED_FIELDS) == sort_rows(
        events
    )


def test_encoding_writes_all_keys_and_recomputes_completion_rate(spark):
    input_event = event(
        user_id="Émile", artist_id=None, played_ms=900, completion_rate=0.7
    )
    [(key, value)] = rows(
        payloads.encode_events(create_df(spark, EVENT_FIELDS, [input_event])),
        "msg_key",
        "msg_value",
    )
    assert key == "Émile".encode() and key in value
    assert json.loads(value) == json.loads(
        make_payload(input_event | {"completion_rate": 0.004})
    )


def test_raw_ingestion_preserves_original_payloads(spark):
    valid_json = [
        VALID_PAYLOAD,
        f" {VALID_PAYLOAD}\n",
        '{"a": 1, "a": 2}',
        *NON_OBJECT_JSON,
    ]
    raw_df = raw.land_messages(
        create_messages_df(spark, [*valid_json, *INVALID_JSON, None, b"\xff"])
    )
    expected = [(text, None) for text in valid_json] + [
        (None, text) for text in [*INVALID_JSON, None, "�"]
    ]
    assert rows(
        raw_df.filter("consumed_at is not null"), "raw_data", "raw_text"
    ) == sort_rows(expected)


def test_replay_filters_by_event_time_with_optional_bounds(spark):
    input_events = [
        event("00:59:59.999999"),
        event("01:00:00"),
        event("02:00:00"),
        event(event_ts="soon"),
    ]
    raw_df = create_df(
        spark,
        RAW_EVENT,
        [
            (make_payload(fields), make_timestamp("00:00:00", 25))
            for fields in input_events
        ],
    )
    start = make_timestamp("01:00:00")
    end = make_timestamp("02:00:00")
    assert rows(raw.replay(raw_df, start, end), "event_time") == [(start,)]
    assert [
        raw.replay(raw_df, *bounds).count()
        for bounds in [(start, None), (None, end), (None, None)]
    ] == [2, 2, 4]


def test_field_breakdown_groups_by_arbitrary_json_paths(spark):
    input_events = [
        event(client={"os": {"name": "one"}}, skipped=True),
        event(client={"os": {"name": "one"}}),
        event(client=5),
    ]
    raw_df = create_df(
        spark,
        RAW_EVENT,
        [(make_payload(fields), make_timestamp("00:00:00")) for fields in input_events],
    )
    breakdown_df = raw.field_breakdown(
        raw_df, {"system": "client.os.name", "place": "country"}
    )
    assert rows(breakdown_df) == [("one", "US", 2, 1, 1), (None, "US", 1, 1, 0)]
    with pytest.raises(ValueError, match="inside another"):
        raw.field_breakdown(raw_df, {"whole": "client", "part": "client.os"})


def test_variant_fields_are_extracted_without_type_coercion(spark):
    input_payloads = [
        '{"event_id": 1, "played_ms": 5.0, "skipped": "true", "experiments": "[1]", "client": "{}", "z": 1, "Z": 2}',
        '{"played_ms": 1, "played_ms": 9223372036854775807, "experiments": [null], "client": {"app_version": "1"}}',
        '"{\\"event_id\\": \\"e1\\"}"',
        "{} junk",
    ]
    raw_df = create_df(
        spark,
        RAW_EVENT,
        [
            (text, make_timestamp(f"00:00:0{i}"))
            for i, text in enumerate(input_payloads)
        ],
    )
    assert [
        row[1:]
        for row in rows(
            raw.summarize_parsed_payloads(raw.parse_payloads_as_variant(raw_df))
        )
    ] == [
        (
            None,
            "object",
            ["Z", "client", "experiments", "z"],
            None,
            None,
            None,
            None,
            None,
        ),
        (None, "object", ["client", "experiments"], None, "1", 2**63 - 1, None, 1),
        (None, "string", *[None] * 6),
        ("{} junk", *[None] * 7),
    ]
