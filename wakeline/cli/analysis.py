"""CLI commands for querying stored data."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from wakeline.cli.options import add_command, add_filter_options, display, filters
from wakeline.operators import analytics
from wakeline.operators.analytics import name_list
from wakeline.plans import catalog
from wakeline.schema import CLEAN_SCHEMA
from wakeline.sources.partitioned import SAVE_MODES, read_positions
from wakeline.sources.raw_csv import write_export


def _read_clean_table(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_positions(spark, options.input, CLEAN_SCHEMA)


def count(spark: SparkSession, options: Namespace) -> None:
    """Count the clean positions that match the filters."""
    print(
        analytics.count_positions(_read_clean_table(spark, options), filters(options))
        .first()
        .records
    )


def show(spark: SparkSession, options: Namespace) -> None:
    """List clean positions that match the filters."""
    positions_df = analytics.list_positions(
        _read_clean_table(spark, options),
        filters(options),
        options.select,
        options.sort_by,
        options.sort_desc,
        options.limit,
    )
    display(positions_df, options.limit)


def stats(spark: SparkSession, options: Namespace) -> None:
    """Compute the count, min, max, mean and standard deviation of metrics for each group of clean positions."""
    stats_df = analytics.compute_grouped_statistics(
        _read_clean_table(spark, options),
        filters(options),
        options.group_by,
        options.metrics,
        options.order_by,
        options.order_desc,
        options.limit,
    )
    display(stats_df, options.limit)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export all clean positions that match the filters as CSV in the raw layout."""
    write_export(
        filters(options).apply(_read_clean_table(spark, options)),
        options.output,
        options.mode,
    )


def queries(spark: SparkSession, options: Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, plan in catalog().items():
        print(f"{name}: {plan.__doc__}")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    plan = catalog().get(options.name)
    if plan is None:
        raise ValueError(
            f"There is no query named {options.name}; the command `queries` lists them"
        )
    result_df = plan(spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output, options.mode)
    else:
        display(result_df, options.limit)


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    add_filter_options(add_command(subparsers, "count", count))

    parser = add_command(subparsers, "show", show)
    add_filter_options(parser)
    parser.add_argument(
        "--select",
        type=name_list,
        default=analytics.DEFAULT_COLUMNS,
        help="columns as a,b,c or *",
    )
    parser.add_argument("--sort-by", help="any column, shown or not")
    parser.add_argument("--sort-desc", action="store_true", help="greatest first")
    parser.add_argument(
        "--limit",
        type=int,
        default=analytics.DEFAULT_ROW_LIMIT,
        help="rows (default: %(default)s)",
    )

    parser = add_command(subparsers, "stats", stats)
    add_filter_options(parser)
    parser.add_argument(
        "--group-by",
        type=name_list,
        default=(),
        help="keys as a,b; none for one overall row",
    )
    parser.add_argument(
        "--metrics",
        type=name_list,
        default=analytics.DEFAULT_METRICS,
        help="as a,b (default: speed)",
    )
    parser.add_argument("--order-by", help="any column of the result")
    parser.add_argument("--order-desc", action="store_true", help="greatest first")
    parser.add_argument(
        "--limit",
        type=int,
        default=analytics.DEFAULT_GROUP_LIMIT,
        help="rows (default: %(default)s)",
    )

    parser = add_command(subparsers, "export", export)
    add_filter_options(parser)
    parser.add_argument("--output", required=True, help="folder for the CSV parts")
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="what to do if the folder exists",
    )

    add_command(subparsers, "queries", queries)

    parser = add_command(subparsers, "query", query)
    parser.add_argument("name", help="a name that the command `queries` lists")
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of <name>.parquet tables, or output of preprocess",
    )
    parser.add_argument(
        "--output",
        help="write the whole result here as Parquet instead of printing its start",
    )
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="what to do if the output exists",
    )
    parser.add_argument(
        "--limit", type=int, default=20, help="rows to print (default: %(default)s)"
    )
