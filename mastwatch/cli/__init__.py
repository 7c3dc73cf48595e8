"""Command-line interface. See ``python -m mastwatch --help``."""

import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from mastwatch.catalog import discover_queries
from mastwatch.cli.arguments import build_parser
from mastwatch.session import build_session
from mastwatch.validation import InputError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if its input is missing or invalid."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:<26}{query.__doc__}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (InputError, AnalysisException) as error:
        print(f"mastwatch: {error}", file=sys.stderr)
        return 1
    return 0
