"""Validate, store and analyse vessel position reports."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wakeline.cli import analysis, loading, reporting
from wakeline.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--app-name", default="wakeline", help="name of the Spark application"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--shuffle-partitions",
        type=int,
        help="partitions of a shuffle before small ones are merged",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (loading, analysis, reporting):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. If it fails on an invalid value or path, print the error without a stack trace and return 1."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.app_name, options.master, options.shuffle_partitions)
    try:
        options.run(spark, options)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"wakeline {options.command}: {error}", file=sys.stderr)
        return 1
    return 0
