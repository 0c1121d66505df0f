import json
from collections import Counter

from pyspark.sql.functions import col, raise_error

from playstats.operators import catalog, charts, sampling
from playstats.schemas import CATALOG_ENTRY, CHART_RESPONSE, TRACK, TRACK_DETAILS
from playstats.sources import snapshots
from tests.support import make_timestamp, event, create_df, create_plays_df, rows


def create_catalog_entries_df(spark, *entries: dict):
    defaults = {"root_rank": 1, "snapshot_name": "1"}
    records = [
        defaults | entry | {"entry_id": entry_id}
        for entry_id, entry in enumerate(entries)
    ]
    return create_df(spark, CATALOG_ENTRY, records)


def make_chart_response(response_id: int, time_of_day: str, *tracks) -> tuple:
    return (
        response_id,
        make_timestamp(time_of_day),
        json.dumps({"tracks": {"track": tracks}}),
    )


def test_conform_entries_uses_first_non_empty_field_or_default(spark):
    entries_df = create_catalog_entries_df(
        spark,
        {
            "track_id": "",
            "id": "x",
            "name": "N",
            "primary_artist_name": "P",
            "artist": "Q",
            "duration_ms": 0,
        },
        {
            "track_id": "y",
            "id": "z",
            "track_name": " ",
            "artist_id": "",
            "primary_artist_id": "a",
            "duration_ms": -1,
        },
        {},
    )
    assert rows(catalog.conform_entries(entries_df), "listed_id", *TRACK_DETAILS) == [
        ("x", "N", None, "P", 210_000),
        ("y", " ", "a", "Unknown Artist", -1),
        (None, "Unknown Track", None, "Unknown Artist", 210_000),
    ]


def test_current_catalog_uses_max_snapshot_name_in_first_root(spark):
    entries_df = create_catalog_entries_df(
        spark,
        {"snapshot_name": "10", "id": "older"},
        {"snapshot_name": "9", "id": "kept", "name": "First"},
        {"snapshot_name": "9", "id": "kept", "name": "Repeat"},
        {"snapshot_name": "9", "name": "No id"},
        {"snapshot_name": "99", "id": "other root", "root_rank": 2},
    )
    assert rows(catalog.get_current_catalog(entries_df), "track_id", "track_name") == [
        ("kept", "First")
    ]


def test_weights_are_positive_and_do_not_overflow(spark):
    def compute_weights(*popularities):
        tracks_df = create_df(
            spark, "popularity bigint", [(popularity,) for popularity in popularities]
        )
        return [weight for (weight,) in rows(catalog.with_weights(tracks_df), "weight")]

    assert compute_weights(7, 0, None, -3) == [0.1, 0.1, 0.1, 0.7]
    assert compute_weights(2**63 - 1, 2**63 - 1) == [0.5, 0.5]


def test_fallback_skips_empty_catalogs_and_short_circuits(spark):
    empty_df = spark.range(0)
    non_empty_df = spark.range(2)
    failing_df = non_empty_df.filter(raise_error("computed").isNull())
    assert (
        catalog.first_non_empty_catalog(empty_df, non_empty_df, failing_df, empty_df)
        is non_empty_df
    )
    assert catalog.first_non_empty_catalog(empty_df, empty_df).isEmpty()


def test_track_history_starts_new_version_when_track_reappears(spark):
    records = [("1", "back", "Song"), ("3", "back", "Song")]
    records += [("1", "new", "Old"), ("2", "new", "New"), ("3", "new", "New")]
    entries_df = create_catalog_entries_df(
        spark,
        *(
            {"snapshot_name": snapshot, "id": track_id, "name": title}
            for snapshot, track_id, title in records
        ),
    )
    assert rows(
        catalog.build_track_history(entries_df),
        "track_id",
        "valid_from",
        "valid_to",
        "track_name",
    ) == [
        ("back", "1", "2", "Song"),
        ("back", "3", None, "Song"),
        ("new", "1", "2", "Old"),
        ("new", "2", None, "New"),
    ]


def test_reads_only_latest_snapshot_directory(spark, tmp_path):
    files = {
        "first/10/tracks.json": "[broken on purpose",
        "first/9/tracks.json": json.dumps(
            [{"id": "b", "genre": "pop"}, {"track_id": "a", "name": ""}], indent=1
        ),
        "first/9/notes.txt": "not a list of tracks",
        "first/99/notes.txt": "a folder without tracks",
        "first/zzz.json": "[]",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    entries_df = snapshots.read_newest_snapshots(
        spark, {1: str(tmp_path / "first"), 2: str(tmp_path / "missing")}
    )
    assert rows(
        entries_df, "entry_id", "root_rank", "snapshot_name", "track_id", "id", "name"
    ) == [
        (0, 1, "9", None, "b", None),
        (1, 1, "9", "a", None, ""),
    ]


def test_large_snapshot_is_split_into_multiple_json_files(spark, tmp_path):
    entries_df = create_catalog_entries_df(
        spark, *({"id": f"t{i}", "snapshot_name": "a=b: 100%"} for i in range(50))
    )
    roots = snapshots.write_snapshots(
        entries_df, str(tmp_path / "out"), entries_per_file=10
    )
    entry_counts = [
        len(json.loads(file.read_text())) for file in tmp_path.rglob("part-*")
    ]
    assert len(entry_counts) == 5 and sum(entry_counts) == 50
    assert rows(snapshots.read_newest_snapshots(spark, roots)) == rows(entries_df)


def test_chart_entries_get_fallback_ids_and_defaults(spark):
    tracks = [
        {
            "mbid": "",
            "name": "Écho",
            "duration": "0",
            "playcount": 7,
            "artist": {"name": "Band"},
        },
        {
            "mbid": "m",
            "name": "",
            "duration": "3:41",
            "playcount": "9" * 15,
            "artist": "not an object",
        },
        {},
        None,
    ]
    entries_df = charts.parse_chart_entries(
        create_df(spark, CHART_RESPONSE, [make_chart_response(1, "00:00:00", *tracks)])
    )
    assert rows(entries_df, "position", *TRACK) == [
        (1, "lfm:écho", "Écho", "lfm:band", "Band", 0, 7),
        (2, "m", "", "lfm:", "Unknown", 210_000, 10**15 - 1),
        (3, "lfm:", "Unknown", "lfm:", "Unknown", 210_000, 0),
        (4, "lfm:", "Unknown", "lfm:", "Unknown", 210_000, 0),
    ]


def test_chart_standing_is_joined_as_of_event_time(spark):
    responses = [
        make_chart_response(1, "01:00:00", {"mbid": "t1", "playcount": 1}),
        make_chart_response(
            2,
            "01:00:00",
            {},
            {"mbid": "t1", "playcount": 2},
            {"mbid": "t1", "playcount": 3},
        ),
        make_chart_response(0, "09:01:00", {"mbid": "t1", "playcount": 4}),
    ]
    play_times = ["00:59:59.999999", "01:00:00", "09:00:30", "09:01:00"]
    plays_df = create_plays_df(
        spark,
        [
            *map(event, play_times),
            event("10:00:00", track_id=None),
            event(event_ts=None),
        ],
    )
    enriched_df = charts.with_chart_standing(
        plays_df,
        charts.parse_chart_entries(create_df(spark, CHART_RESPONSE, responses)),
    )
    assert [
        popularity
        for _, popularity in rows(enriched_df, "event_time", "chart_popularity")
    ] == [None, 2, 2, 4, None, None]


def test_weighted_sample_is_proportional_and_depends_only_on_items_and_seed(spark):
    items = [("hit", 5000), *((f"rare {i}", 1) for i in range(5000))]

    def sample_tracks(records, seed):
        tracks_df = create_df(spark, "track string, plays bigint", records)
        return rows(
            sampling.weighted_sample(tracks_df, "track", col("plays"), 4000, seed)
        )

    sample = sample_tracks(items, seed=1)
    assert [draw_no for draw_no, *_ in sample] == list(range(1, 4001))
    sample_counts = Counter(track for _, track, _ in sample)
    assert 1850 < sample_counts.pop("hit") < 2150 and max(sample_counts.values()) < 8
    assert sample_tracks(items[::-1], seed=1) == sample != sample_tracks(items, seed=2)
