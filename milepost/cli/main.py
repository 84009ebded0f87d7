"""The arguments of each command, and running the one that is asked for."""

import inspect
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime

from milepost.cli import commands
from milepost.jobs.build import BUILT_LAYERS, DERIVED_TABLES
from milepost.quality.suite import TEST_GROUPS, DataTestFailure
from milepost.registry import QUERIES
from milepost.session import get_spark_session
from milepost.settings import RunSettings
from milepost.sources.feeds import FEEDS
from milepost.storage import tables
from milepost.storage.scratch import scratch_scope
from milepost.storage.warehouse import ConcurrentWrite, MissingTable

_USER_FACING_ERRORS = (
    commands.UsageError,
    MissingTable,
    ConcurrentWrite,
    DataTestFailure,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:42}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = get_spark_session()
    try:
        with scratch_scope(spark):
            return args.run(commands.Call(spark, args)) or 0
    except _USER_FACING_ERRORS as error:
        print(f"milepost {args.command}: {error}", file=sys.stderr)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "milepost", description="Load, build and query a loyalty warehouse."
    )
    choice = parser.add_subparsers(dest="command", required=True, metavar="command")
    settings = _build_settings_parser()
    inboxes = _build_inbox_parser()
    result = _build_result_parser()

    def add(run: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = _get_docstring_summary(run)
        command = choice.add_parser(
            name, parents=options, help=summary, description=summary
        )
        command.add_argument("folder", help="the warehouse's root folder")
        command.set_defaults(run=run)
        return command

    add(commands.daily, settings, inboxes, result)
    add(commands.intraday, settings, inboxes)
    add(commands.run_feed, settings, inboxes)
    add(commands.quarantine, settings, inboxes).add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the stamp of new rows (default: now)",
    )

    land = add(commands.land, inboxes, result)
    land.add_argument(
        "--force", action="store_true", help="also land files that loaded before"
    )

    selection = add(commands.build, settings, result).add_mutually_exclusive_group()
    layers = [layer.value for layer in BUILT_LAYERS]
    selection.add_argument("--layer", action="append", type=str.upper, choices=layers)
    selection.add_argument(
        "--table", action="append", choices=[t.name for t in DERIVED_TABLES]
    )

    add(commands.test, result).add_argument(
        "--group", action="append", choices=TEST_GROUPS
    )

    stream = add(commands.stream, settings, inboxes)
    stream.add_argument(
        "name", choices=[*commands.FILE_STREAM_JOBS, *commands.RECORD_STREAM_JOBS]
    )
    stream.add_argument(
        "--interval", help='how often to look for files, such as "5 minutes"'
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="the size at which a batch is full"
    )

    add(commands.adopt).add_argument("export", help="a folder of <table>.parquet files")
    add(commands.load_mapping).add_argument("csv", help="the mapping file")
    add(commands.change_mapping, settings, result).add_argument(
        "csv", help="the mapping file"
    )
    add(commands.replay_orphans, settings, result)
    add(commands.publish_reports, settings)

    backfill = add(commands.backfill, settings)
    backfill.add_argument(
        "--month-end", action="append", type=date.fromisoformat, metavar="DAY"
    )

    choice.add_parser("queries", help="List the named queries.")
    query = add(commands.query, settings, result)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `milepost queries`"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    add(commands.sql, result).add_argument("statement")
    add(commands.register).add_argument("--prefix", default="", help="such as dev_")

    whole_tables = [name for name, table in tables.BY_NAME.items() if not table.part_of]
    add(commands.compact).add_argument("table", choices=whole_tables, metavar="table")
    add(commands.superseded)
    return parser


def _build_settings_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    usual = RunSettings()
    options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=usual.run_date,
        metavar="DAY",
        help="the day from which ages and staleness are measured (default: today)",
    )
    options.add_argument(
        "--home-partner",
        default=usual.home_partner,
        metavar="NAME",
        help="the programme's own airline (default: %(default)s)",
    )
    options.add_argument(
        "--lenient",
        action="store_true",
        help="do not quarantine rows for a null code alone",
    )
    return options


def _build_inbox_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    for feed in FEEDS:
        options.add_argument(
            f"--{feed.name}", metavar="FOLDER", help="where this feed arrives"
        )
    return options


def _build_result_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--output", metavar="FOLDER", help="write the result here, as Parquet"
    )
    options.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="or print so many"
    )
    return options


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
