"""Commands for running the play event flow: `python -m playstats <command>`."""

import argparse
import inspect
import json
import logging
import signal
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from playstats import loads, schemas, verification
from playstats.locations import Location
from playstats.operators import charts, delivery, publishing, rollups
from playstats.operators.catalog import (
    as_snapshot,
    first_non_empty_catalog,
    unique_tracks,
)
from playstats.plans.registry import PLANS
from playstats.session import build_session
from playstats.sources import tables
from playstats.sources.folder_warehouse import FolderWarehouse
from playstats.sources.parquet import read_parquet, stream_parquet
from playstats.sources.snapshots import read_newest_snapshots
from playstats.sources.topics import Intake, open_topics
from playstats.sources.warehouse import (
    WarehouseReader,
    open_warehouse,
    initialize_warehouse,
)
from playstats.streaming import queries, supervision
from playstats.streaming.job import LIVE, StreamJob, StreamSettings

# The live jobs that the `stream` command can run, alone or together.
STREAMS = {
    "raw": (queries.raw_landing,),
    "parsed-raw": (queries.parsed_landing,),
    "rollups": queries.WINDOW_ROLLUPS,
    "top-tracks": (queries.top_tracks,),
    "skip-rates": (queries.sliding_skip_rates,),
    "skip-stats": (queries.track_skips,),
    "skip-copies": (queries.skip_copies,),
    "approx-listeners": (queries.approx_artist_listeners,),
    "sessions": (queries.user_sessions,),
    "listener-totals": (queries.listener_totals,),
    "dedupe": (queries.unique_events, queries.set_aside_messages),
}

_COMPACTABLE_TABLES = {
    table.name: table for table in tables.ALL_TABLES if table.appendable or table.key
}
_LOCATION_OPTIONS = {
    "data": "folder of input tables",
    "listens": "Parquet folder of player reports",
    "topics": "kafka://host:port, or a folder",
    "warehouse": "a folder[?format=...], a jdbc: URL, or connector:<format>?<options>",
    "checkpoints": "shared folder for the queries' positions and state",
    "output": "new folder for the result, as Parquet",
}


def setup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the warehouse's layers and core tables. Safe to repeat."""
    initialize_warehouse(open_warehouse(spark, arguments.warehouse))


def catalog(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the track catalog from the first source that has tracks: snapshot roots, chart, built-in list."""
    sources = [
        read_newest_snapshots(spark, {rank: root})
        for rank, root in enumerate(arguments.roots, 1)
    ]
    if arguments.charts:
        responses = read_parquet(
            Location(spark, arguments.charts), schemas.CHART_RESPONSE
        )
        sources.append(
            as_snapshot(
                charts.parse_chart_entries(charts.get_latest_response(responses)),
                "chart",
            )
        )
    if arguments.builtin:
        sources.append(
            as_snapshot(
                read_parquet(Location(spark, arguments.builtin), schemas.TRACK),
                "builtin",
            )
        )
    entries = first_non_empty_catalog(*sources)
    if entries.isEmpty():
        raise SystemExit("No source has any tracks; the stored catalog is unchanged")
    loads.refresh_catalog(open_warehouse(spark, arguments.warehouse), entries)


def publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Complete player reports from the warehouse's catalog and publish them to the play and skip topics."""
    topics = open_topics(spark, arguments.topics)
    warehouse = open_warehouse(spark, arguments.warehouse)
    listens = Location(spark, arguments.listens)
    tracks = unique_tracks(warehouse.read(tables.TRACK_CATALOG))
    if arguments.checkpoints:
        settings = StreamSettings(
            interval=None if arguments.once else arguments.interval
        )
        starter = partial(
            queries.published_events,
            listens=stream_parquet(listens, schemas.LISTEN),
            catalog=tracks,
        )
        _run_until_interrupted(
            StreamJob(topics, warehouse, arguments.checkpoints, settings), [starter]
        )
    else:
        events = publishing.events_from_listens(
            read_parquet(listens, schemas.LISTEN), tracks
        )
        topics.publish(publishing.route_events(events, "listen_id"))


def peek(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the first messages of a topic."""
    messages = open_topics(spark, arguments.topics).read(arguments.topic)
    delivery.get_earliest_messages(messages, arguments.count).show(
        arguments.count, truncate=False, vertical=True
    )


def stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run live jobs from the topics into the warehouse until one fails or the process is interrupted."""
    settings = StreamSettings(
        Intake(
            arguments.start, arguments.max_messages or None, arguments.max_files or None
        ),
        interval=None if arguments.once else arguments.interval,
        window=arguments.window,
        lateness=arguments.lateness,
        state_partitions=arguments.state_partitions,
    )
    topics = open_topics(spark, arguments.topics)
    warehouse = open_warehouse(spark, arguments.warehouse)
    starters = [
        starter for name in dict.fromkeys(arguments.jobs) for starter in STREAMS[name]
    ]
    typed = FolderWarehouse(spark, arguments.typed) if arguments.typed else None
    job = StreamJob(topics, warehouse, arguments.checkpoints, settings, typed=typed)
    _run_until_interrupted(
        job, [queries.typed_events, *starters] if typed else starters
    )


def _run_until_interrupted(
    job: StreamJob, starters: Sequence[supervision.QueryStarter]
) -> None:
    stop = Event()
    former = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        supervision.run(job, starters, stop)
    finally:
        for number, handler in former.items():
            signal.signal(number, handler)


def replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the three rollup tables from the warehouse's raw table."""
    warehouse = open_warehouse(spark, arguments.warehouse)
    loads.rebuild_rollups(
        warehouse,
        warehouse.read(tables.RAW_PLAY_EVENTS),
        arguments.end,
        arguments.window,
    )


def backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Recompute one period of the three rollup tables from the raw table, leaving the rest as it is."""
    warehouse = open_warehouse(spark, arguments.warehouse)
    raw = warehouse.read(tables.RAW_PLAY_EVENTS)
    loads.backfill_rollups(
        warehouse, raw, arguments.start, arguments.end, arguments.window
    )


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the small files of a table whose job has stopped cleanly. Days that are compact stay untouched."""
    open_warehouse(spark, arguments.warehouse).compact(
        _COMPACTABLE_TABLES[arguments.table], quiet=timedelta(0)
    )


def readmit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Move quarantined messages that meet the extended event contract to the valid events. Safe to repeat."""
    loads.reprocess_quarantined_messages(open_warehouse(spark, arguments.warehouse))


def verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the core tables' row counts, the newest artist rows, the busiest track rows and the rollup tests."""
    warehouse = open_warehouse(spark, arguments.warehouse)
    verification.table_counts(warehouse).show()
    rollups.get_latest_rows(warehouse.read(tables.AGG_ARTIST_PLAYS)).show()
    rollups.get_most_played_rows(warehouse.read(tables.AGG_TRACK_PLAYS)).show()
    verification.run_rollup_checks(warehouse).show(truncate=False)


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables, and print its first rows or save them all."""
    _show_or_save(
        WarehouseReader(spark, arguments.warehouse).sql(arguments.query),
        arguments.output,
    )


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a plan over a dataset, and print its first rows or save them all."""
    plan = PLANS[arguments.plan]
    _show_or_save(
        plan(spark, arguments.data, **parse_plan_settings(plan, dict(arguments.set))),
        arguments.output,
    )


def _show_or_save(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def parse_plan_settings(
    plan: Callable[..., DataFrame], texts: dict[str, str]
) -> dict[str, object]:
    """Read settings as the types that the plan declares: ISO times, seconds, text, or else JSON."""
    parameters = dict(list(inspect.signature(plan).parameters.items())[2:])
    readers = {datetime: datetime.fromisoformat, timedelta: _seconds, str: str}
    settings = {}
    for name, text in texts.items():
        if name not in parameters:
            raise SystemExit(
                f"{plan.__name__} has no setting {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        declared = parameters[name].annotation
        kind = (
            typing.get_args(declared)[0]
            if type(None) in typing.get_args(declared)
            else declared
        )
        if kind is StreamSettings:
            raise SystemExit("For live settings, use the command `stream`")
        settings[name] = None if text == "null" else readers.get(kind, json.loads)(text)
    return settings


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    assignments = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(
        prog="playstats",
        description="Analytics for music play events.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *needs: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for name in needs:
            options.add_argument(
                f"--{name}", required=True, help=_LOCATION_OPTIONS[name]
            )
        return options

    def duration(options: argparse.ArgumentParser, name: str, purpose: str) -> None:
        default = getattr(LIVE, name)
        text = f"{purpose} (default {default.total_seconds():.0f})"
        options.add_argument(
            f"--{name}", type=_seconds, default=default, metavar="SECONDS", help=text
        )

    def trigger(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--once", action="store_true", help="process what is there, then stop"
        )
        duration(options, "interval", "time between batches")

    command(setup, "warehouse")

    options = command(catalog, "warehouse")
    options.add_argument(
        "roots", nargs="+", help="folders of JSON snapshots, most trusted first"
    )
    options.add_argument(
        "--charts", help="Parquet folder of chart responses, used if no root has tracks"
    )
    options.add_argument("--builtin", help="Parquet file of tracks, the last resort")

    options = command(publish, "listens", "warehouse", "topics")
    options.add_argument(
        "--checkpoints",
        help="keep publishing new reports, saving the position in this folder",
    )
    trigger(options)

    options = command(peek, "topics")
    options.add_argument("--topic", default=schemas.PLAY_TOPIC)
    options.add_argument("--count", type=int, default=5)

    options = command(stream, "topics", "warehouse", "checkpoints")
    options.add_argument("jobs", nargs="+", choices=STREAMS)
    options.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default=LIVE.intake.start,
        help="on a first start",
    )
    options.add_argument(
        "--max-messages",
        type=int,
        default=LIVE.intake.max_messages,
        help="per batch from a broker; 0 for no cap",
    )
    options.add_argument(
        "--max-files",
        type=int,
        default=LIVE.intake.max_files,
        help="per batch from a folder; 0 for no cap",
    )
    options.add_argument(
        "--state-partitions",
        type=int,
        help="width of each query's state, fixed at its first start",
    )
    options.add_argument(
        "--typed",
        metavar="FOLDER",
        help="decode once, into a table there that all jobs stream from",
    )
    trigger(options)
    duration(options, "window", "length of a rollup window")
    duration(options, "lateness", "how long a window waits for late events")

    time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    options = command(replay, "warehouse")
    options.add_argument(
        "--end",
        help="leave out windows from here on, which a live job has yet to write",
        **time,
    )
    duration(options, "window", "length of a rollup window")

    options = command(backfill, "warehouse")
    options.add_argument("--start", required=True, help="first window, in UTC", **time)
    options.add_argument(
        "--end", required=True, help="first window to leave alone", **time
    )
    duration(options, "window", "length of a rollup window")

    command(compact, "warehouse").add_argument("table", choices=_COMPACTABLE_TABLES)
    command(readmit, "warehouse")
    command(verify, "warehouse")

    options = command(sql, "warehouse")
    options.add_argument(
        "query", help="tables go by <layer>.<table>, or by their names alone"
    )
    options.add_argument("--output", help=_LOCATION_OPTIONS["output"])

    options = command(run, "data")
    options.add_argument(
        "plan", choices=PLANS, metavar="plan", help="see the command `plans`"
    )
    options.add_argument("--set", help="a setting of the plan", **assignments)
    options.add_argument("--output", help=_LOCATION_OPTIONS["output"])

    commands.add_parser("plans", help="List the plans that `run` knows.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.action is None:
        for name, plan in PLANS.items():
            print(f"{name:<30}{inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playstats").setLevel(logging.INFO)
    with build_session(arguments.master, dict(arguments.conf)) as spark:
        arguments.action(spark, arguments)
