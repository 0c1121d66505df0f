import json
import re
import shlex
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from playstats import cli
from playstats.plans.registry import PLANS
from playstats.schemas import CHART_RESPONSE, LISTEN, TRACK
from playstats.sources import tables
from tests.support import make_timestamp, list_data_files, get_data_dir, create_df, rows


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that uses the test Spark session. Arguments prefixed with ~ are paths under tmp_path."""

    def run_command(command_line: str) -> None:
        argv = [
            str(tmp_path / arg[1:]) if arg.startswith("~") else arg
            for arg in shlex.split(command_line)
        ]
        args = cli.build_parser().parse_args(argv)
        args.action(spark, args)

    return run_command


def test_end_to_end_pipeline_from_snapshot_to_rollups(
    spark, command, warehouse, tmp_path, capsys
):
    (tmp_path / "root/2025-03-01").mkdir(parents=True)
    (tmp_path / "root/2025-03-01/tracks.json").write_text(
        json.dumps([{"id": "t1", "artist": "Band"}, {"id": "t1"}])
    )
    listens = [
        (i, "u1", "t1", 21_000, True, "mobile", "US", make_timestamp(f"0{i}:00:00"))
        for i in range(2)
    ]
    create_df(spark, LISTEN, listens).write.parquet(str(tmp_path / "listens"))

    def read_artist_rollup():
        return rows(
            warehouse.read(tables.AGG_ARTIST_PLAYS),
            "artist_name",
            "play_count",
            "avg_completion_rate",
        )

    command("setup --warehouse ~warehouse")
    command("catalog --warehouse ~warehouse ~missing ~root")
    command("publish --listens ~listens --warehouse ~warehouse --topics ~topics")
    command(
        "stream raw rollups --topics ~topics --warehouse ~warehouse --checkpoints ~state --start earliest --once"
    )
    assert read_artist_rollup() == [("Band", 1, 0.1)]
    command("compact --warehouse ~warehouse play_events")
    assert len(list_data_files(warehouse.read(tables.RAW_PLAY_EVENTS))) == 1
    command("backfill --warehouse ~warehouse --start 2025-03-18 --end 2025-03-19")
    assert read_artist_rollup() == [("Band", 1, 0.1)] * 2
    command("replay --warehouse ~warehouse --end 2025-03-18T00:05")
    assert read_artist_rollup() == [("Band", 1, 0.1)]

    command(
        "sql --warehouse ~warehouse --output ~answer 'SELECT sum(raw_data:played_ms::int) AS ms FROM play_events'"
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(42_000,)]
    command("peek --topics ~topics --topic skip-events --count 1")
    assert capsys.readouterr().out.count('"artist_name":"Band"') == 1
    command("verify --warehouse ~warehouse")
    report = capsys.readouterr().out
    assert "window_total_short" in report and "false" not in report


def test_catalog_falls_back_to_chart_then_builtin_tracks(
    spark, command, warehouse, tmp_path
):
    def append_chart_response(response_id: int, body: str):
        create_df(
            spark, CHART_RESPONSE, [(response_id, make_timestamp("00:00:00"), body)]
        ).write.parquet(str(tmp_path / "charts"), "append")

    def load_catalog() -> list[tuple]:
        command(
            "catalog --warehouse ~warehouse ~missing --charts ~charts --builtin ~builtin"
        )
        return rows(warehouse.read(tables.TRACK_CATALOG), "track_id", "duration_ms")

    create_df(spark, TRACK, [("spare", "Song", "a1", "Band", 1000, 1)]).write.parquet(
        str(tmp_path / "builtin")
    )
    append_chart_response(
        1, json.dumps({"tracks": {"track": [{"name": "Hit", "duration": "9" * 15}]}})
    )
    assert load_catalog() == [("lfm:hit", 210_000)]
    append_chart_response(2, "<html>")
    assert load_catalog() == [("spare", 1000)]
    with pytest.raises(SystemExit, match="unchanged"):
        command("catalog --warehouse ~warehouse ~missing")


def test_run_command_applies_settings_and_writes_output(spark, command, tmp_path):
    command(
        f"run peek_topic --data {get_data_dir('sf0.001')} --set count=2 --set topic=skip-events --output ~out"
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_reads_arguments_from_file(tmp_path):
    (tmp_path / "places").write_text(
        "--warehouse=jdbc:postgresql://database.invalid/plays\n"
    )
    args = cli.build_parser().parse_args(["setup", f"@{tmp_path}/places"])
    assert args.warehouse == "jdbc:postgresql://database.invalid/plays"


def test_plan_settings_are_parsed_as_declared_types():
    settings = cli.parse_plan_settings(
        PLANS["replay_raw_range"], {"start": "2025-03-17T06:00", "end": "null"}
    )
    assert settings == {"start": datetime(2025, 3, 17, 6), "end": None}
    assert cli.parse_plan_settings(PLANS["user_sessions"], {"gap": "90"}) == {
        "gap": timedelta(seconds=90)
    }
    assert cli.parse_plan_settings(
        PLANS["raw_field_breakdown"], {"paths": '{"os": "a.b"}'}
    ) == {"paths": {"os": "a.b"}}
    with pytest.raises(SystemExit, match="it has: gap"):
        cli.parse_plan_settings(PLANS["user_sessions"], {"pause": "90"})


def test_plans_command_lists_every_plan_with_documented_description(capsys):
    cli.main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == PLANS.keys()
    plan_docs = (Path(__file__).parents[1] / "docs/plans.md").read_text()
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", plan_docs, re.MULTILINE))
        == descriptions
    )
