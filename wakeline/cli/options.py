"""Shared CLI options and output helpers."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.raw_layout import SAMPLE_MARKER
from wakeline.operators.filters import Filters
from wakeline.sources.raw_csv import read_raw_files


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_raw_input_options(parser: ArgumentParser) -> None:
    """Add options for selecting raw CSV input files."""
    parser.add_argument(
        "--input",
        required=True,
        nargs="+",
        help="raw CSV files, folders or glob patterns",
    )
    parser.add_argument(
        "--exclude-file-regex",
        default=SAMPLE_MARKER,
        help="skip files with this pattern anywhere in their path; empty for none (default: %(default)s)",
    )
    parser.add_argument(
        "--full-paths",
        action="store_true",
        help="record whole paths in source_file, not just names",
    )


def delivery(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read position reports from the files selected by the raw input options."""
    return read_raw_files(
        spark, options.input, options.exclude_file_regex, full_paths=options.full_paths
    )


def add_filter_options(parser: ArgumentParser) -> None:
    """Add an option for the clean table path and one for each field of `Filters`."""
    parser.add_argument("--input", required=True, help="the clean table")
    group = parser.add_argument_group("filters", "All must hold. Bounds are inclusive.")
    for flag, arg_type, help_text in (
        ("--vessel-id", str, "only this vessel; empty for all"),
        ("--from-ts", int, "earliest time, in epoch milliseconds"),
        ("--to-ts", int, "latest time, in epoch milliseconds"),
        ("--year", int, "UTC year"),
        ("--month", int, "UTC month"),
        ("--min-speed", float, "lowest speed in knots"),
        ("--max-speed", float, "highest speed in knots"),
    ):
        group.add_argument(flag, type=arg_type, help=help_text)
    group.add_argument(
        "--where",
        action="append",
        default=[],
        metavar="SQL",
        help="a free condition; may be repeated",
    )


def filters(options: Namespace) -> Filters:
    """Build `Filters` from the parsed options."""
    return Filters(
        **{field.name: getattr(options, field.name) for field in fields(Filters)}
    )


def display(df: DataFrame, limit: int) -> None:
    """Print up to `limit` rows without truncating values."""
    df.show(max(limit, 0), truncate=False)
