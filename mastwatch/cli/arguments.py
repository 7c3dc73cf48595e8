"""The commands and their options. A command's help text is the docstring of its function."""

import argparse
import json
from collections.abc import Callable
from datetime import date
from pathlib import Path

from mastwatch.catalog import discover_queries
from mastwatch.cli import commands
from mastwatch.config import COUNTER_FEEDS, DEFAULTS, Settings
from mastwatch.models.jobs import MODELS

_DESCRIPTION = (
    "Check hourly mobile-network measurements for missing and contradictory numbers."
)


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 1, not {text!r}"
        )
    return int(text)


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_SHARED_OPTIONS = {
    "--landing": {
        "required": True,
        "help": "folder that holds the dated folders (YYYYMMDD)",
    },
    "--warehouse": {
        "required": True,
        "help": "folder that holds the tables (NAME.parquet)",
    },
    "--output": {"required": True, "help": "folder of the published tables"},
    "--register": {"required": True, "help": "site register: CSV, Parquet or table"},
    "--settings": {
        "type": _settings_file,
        "default": DEFAULTS,
        "help": "JSON file of settings",
    },
    "--days": {
        "nargs": "+",
        "help": "only these run days (default: all)",
        **_DATE_ARG_KWARGS,
    },
    "--files-per-batch": {
        "type": _positive,
        "help": "most new files in one micro-batch",
    },
    "--rows": {"type": _positive, "default": 40, "help": "rows to print (default: 40)"},
}
_FILE_INPUT_OPTIONS = ("--landing", "--output", "--settings")
_TABLE_INPUT_OPTIONS = ("--warehouse", "--output", "--settings")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mastwatch", description=_DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    report = command(
        commands.report, *_FILE_INPUT_OPTIONS, "--register", "--days", "--rows"
    )
    report.add_argument(
        "--deactivated", help="deactivation list: CSV, Parquet or table"
    )
    report.add_argument("--unsync", help="unsync sheet: CSV, Parquet or table")
    report.add_argument(
        "--counters", help="warehouse with counters, if attach_counters is set"
    )

    backfill = command(commands.backfill, *_TABLE_INPUT_OPTIONS, "--rows")
    backfill.add_argument("--first-day", **_DATE_ARG_KWARGS)
    backfill.add_argument("--last-day", **_DATE_ARG_KWARGS)
    backfill.add_argument("--days-per-step", type=_positive, default=7)

    rerun = command(commands.rerun, *_TABLE_INPUT_OPTIONS, "--landing", "--rows")
    rerun.add_argument("day", **_DATE_ARG_KWARGS)

    command(commands.sheets, "--output", "--settings", "--days", "--rows")

    diagnose = command(commands.diagnose, *_TABLE_INPUT_OPTIONS, "--days", "--rows")
    diagnose.add_argument(
        "tech", type=int, choices=sorted({feed.tech for feed in COUNTER_FEEDS})
    )

    command(commands.mend, *_TABLE_INPUT_OPTIONS, "--rows")

    ingest = command(commands.ingest, *_FILE_INPUT_OPTIONS, "--days", "--rows")
    ingest.add_argument("kind", choices=commands.LOADERS)

    lists = command(commands.lists, "--output", "--settings", "--register")
    lists.add_argument(
        "--deactivated", required=True, help="deactivation list, likewise"
    )
    lists.add_argument("day", **_DATE_ARG_KWARGS)

    watch = command(commands.watch, *_FILE_INPUT_OPTIONS, "--files-per-batch")
    watch.add_argument(
        "--every", help="keep running and look this often, as in '5 minutes'"
    )

    stream = command(commands.stream, *_TABLE_INPUT_OPTIONS, "--files-per-batch")
    stream.add_argument("name", choices=commands.STREAMS)

    update = command(commands.update, *_TABLE_INPUT_OPTIONS, "--days")
    update.add_argument("table", choices=commands.UPDATES)

    command(commands.export, *_TABLE_INPUT_OPTIONS, "--days")

    train = command(commands.train, *_TABLE_INPUT_OPTIONS, "--days")
    predict = command(commands.predict, *_TABLE_INPUT_OPTIONS, "--days", "--rows")
    forecast = command(commands.forecast, *_TABLE_INPUT_OPTIONS, "--days", "--rows")
    for subparser in (train, predict):
        subparser.add_argument("model", choices=MODELS)
    for subparser in (train, predict, forecast):
        subparser.add_argument("day", **_DATE_ARG_KWARGS)

    query = command(commands.query, "--warehouse", "--rows")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--output", help="folder in which to publish the result")
    subparsers.add_parser("queries", help="List the ready-made queries.")

    read = command(commands.read, "--output", "--rows")
    read.add_argument("table")
    read.add_argument("--csv", metavar="FOLDER", help="new folder for the CSV files")

    compact = command(commands.compact, "--output")
    compact.add_argument("table")
    return parser
