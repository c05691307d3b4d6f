"""Command-line interface. See ``python -m kerbline <command> --help``."""

import json
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from kerbline import commands
from kerbline.plans.compaction import TARGET_FILE_BYTES
from kerbline.plans.stages import STAGES
from kerbline.queries.catalogue import QUERIES
from kerbline.session import build_session

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_INPUT_ARG = {"metavar": "DIR", "help": "folder of Parquet input tables"}
_RESPONSES_ARG = {"metavar": "DIR", "help": "folder of responses saved as files"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    result = args.handler(build_session(dict(args.conf)), args)
    if result is not None:
        print(json.dumps(result, default=_json_default, ensure_ascii=False))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kerbline", description="Public-transport analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    lake_options = _lake_options()
    poll_options = _poll_options()

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=text, description=text
        )
        subparser.set_defaults(handler=handler)
        return subparser

    land = add_command("land", commands.land, poll_options, lake_options)
    land.add_argument(
        "--since", help="spares reading the polls of earlier dates again", **_DATE_ARG
    )
    add_command("refresh", commands.refresh, poll_options, lake_options)

    silver = add_command("silver", commands.build_silver, lake_options)
    scope = silver.add_mutually_exclusive_group(required=True)
    scope.add_argument("--run-date", **_DATE_ARG)
    scope.add_argument("--rebuild", action="store_true")
    silver.add_argument(
        "--days", type=int, default=1, help="days before the run date to add"
    )

    add_command("infer-dimensions", commands.infer_dimensions, lake_options)
    add_command("gold", commands.build_gold, lake_options)
    add_command("publish", commands.publish, lake_options)

    run = add_command("run", commands.run, poll_options, lake_options)
    run.add_argument(
        "--name", required=True, help="names the run, such as today's date"
    )
    run.add_argument("--stage", choices=STAGES)

    operate = add_command("operate", commands.operate, poll_options, lake_options)
    operate.add_argument(
        "--since", required=True, help="first day of the calendar", **_DATE_ARG
    )
    operate.add_argument(
        "--now", type=datetime.fromisoformat, help="in UTC; default: the clock"
    )
    operate.add_argument(
        "--zone", default="UTC", help="of the calendar, such as Europe/Bucharest"
    )

    compact = add_command("compact", commands.compact, lake_options)
    compact.add_argument("--target-mb", type=int, default=TARGET_FILE_BYTES // 1024**2)
    compact.add_argument(
        "--before", help="first date to leave alone; default: today", **_DATE_ARG
    )

    add_command("quarantine", commands.quarantine, lake_options)
    harvest = add_command("harvest", commands.harvest_files, lake_options)
    harvest.add_argument("--input", required=True, **_INPUT_ARG)

    export = add_command("export-gtfs", commands.export_gtfs)
    export.add_argument("--input", required=True, **_INPUT_ARG)
    export.add_argument("--output", required=True, metavar="DIR")
    export.add_argument("--agency", required=True, help="the operator's name")
    export.add_argument("--agency-url", required=True, metavar="URL")

    stream = add_command("stream", commands.stream, lake_options)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--inbox", metavar="DIR", help="arriving Parquet files; default: bronze"
    )
    stream.add_argument("--responses", **_RESPONSES_ARG)
    stream.add_argument("--every", metavar="INTERVAL", help='such as "10 minutes"')
    add_command("close-feed", commands.close_feed).add_argument(
        "--inbox", metavar="DIR", required=True
    )

    route_options = _route_options()
    timetable = add_command(
        "timetable", commands.timetable, route_options, lake_options
    )
    timetable.add_argument("--weekend", action="store_true")
    for name, handler in (("arrivals", commands.arrivals), ("speed", commands.speed)):
        lookup = add_command(name, handler, route_options, lake_options)
        lookup.add_argument("--from", dest="date_from", metavar="YYYY-MM-DD")
        lookup.add_argument("--to", dest="date_to", metavar="YYYY-MM-DD")

    query = add_command("query", commands.query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--input", required=True, **_INPUT_ARG)
    query.add_argument(
        "--output", metavar="DIR", help="a folder that does not exist yet"
    )
    query.add_argument(
        "--format", default="parquet", help="any format that Spark can write"
    )
    return parser


def _lake_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--lake", required=True, metavar="DIR", help="root folder of the lake"
    )
    for layer in ("bronze", "silver", "gold"):
        options.add_argument(
            f"--{layer}", metavar="DIR", help=f"default: <lake>/{layer}"
        )
    return options


def _poll_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", **_INPUT_ARG)
    source.add_argument("--responses", **_RESPONSES_ARG)
    return options


def _route_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("route", type=int)
    options.add_argument(
        "--database", action="store_true", help="answer from the published copy"
    )
    return options


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _json_default(value: Decimal | date) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()
