"""CLI commands for ingesting raw data into tables."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.cli.options import add_command, add_raw_input_options, delivery, display
from wakeline.jobs.preprocess import preprocess_files
from wakeline.jobs.resumable import ResumableLoad
from wakeline.jobs.store import PositionStore
from wakeline.operators import merge
from wakeline.operators.classify import repair_reports
from wakeline.operators.sampling import uniform_sample
from wakeline.schema import INGESTED_SCHEMA, RAW_LINE_SCHEMA
from wakeline.sources.landing import land_files, verify_landing
from wakeline.sources.partitioned import SAVE_MODES
from wakeline.sources.raw_csv import stage_raw_files, write_sample_file
from wakeline.streaming import alerts, traffic, validation
from wakeline.streaming.inbox import copy_unsupported_files, read_inbox, read_raw_inbox
from wakeline.streaming.job import StreamJob

_STREAM_JOBS = {
    "preprocess": validation.Preprocess,
    "file-quality": validation.FileQuality,
    "hourly-stats": traffic.HourlyStats,
    "latest-positions": traffic.LatestPositions,
    "reporting-gaps": alerts.ReportingGaps,
}
_ZONE_STREAM_JOBS = {
    "zone-occupancy": traffic.ZoneOccupancy,
    "speeding-episodes": alerts.SpeedingEpisodes,
}
_ROWS_SHOWN = 1000
_SECONDS_BETWEEN_ADMISSIONS = 60


def _print_counters(counters: dict[str, int]) -> None:
    for name, value in counters.items():
        print(f"{name}: {value}")


def land(spark: SparkSession, options: Namespace) -> None:
    """Write a table of raw lines to files in the raw directory and verify them."""
    manifest_df = land_files(
        spark.read.schema(RAW_LINE_SCHEMA).parquet(options.lines), options.raw_dir
    )
    verify_landing(manifest_df, options.raw_dir)
    display(manifest_df.orderBy("source_file"), _ROWS_SHOWN)


def sample(spark: SparkSession, options: Namespace) -> None:
    """Write a reproducible uniform sample of raw records to a single CSV file that preprocessing skips."""
    sample_df = uniform_sample(delivery(spark, options), options.size, options.seed)
    print(write_sample_file(sample_df, options.raw_dir, options.name))


def preprocess(spark: SparkSession, options: Namespace) -> None:
    """Process raw CSV files into a clean table, a quarantine table and a quality report."""
    counters = preprocess_files(
        spark,
        options.input,
        options.output_base,
        options.mode,
        options.exclude_file_regex,
        full_paths=options.full_paths,
    )
    _print_counters(counters)


def resume(spark: SparkSession, options: Namespace) -> None:
    """Preprocess raw files in batches, resuming where the previous run stopped."""
    reports_df = stage_raw_files(
        spark, options.input, options.exclude_file_regex, full_paths=options.full_paths
    )
    load = ResumableLoad(reports_df, options.output_base, options.files_per_batch)
    load.run()
    _print_counters(
        {"finished_files": load.finished_files().count(), **load.write_report()}
    )


def append(spark: SparkSession, options: Namespace) -> None:
    """Append clean reports from the input to the store, skipping existing records."""
    PositionStore(spark, options.store).append_new(delivery(spark, options))


def replace_months(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the given month partitions of the store with clean reports from the input."""
    PositionStore(spark, options.store).replace_months(
        delivery(spark, options), options.months
    )


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the input into the store by vessel and timestamp, so corrections replace existing values."""
    merged_df = PositionStore(spark, options.store).upsert(delivery(spark, options))
    display(merged_df.groupBy("outcome").count().orderBy("outcome"), _ROWS_SHOWN)


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the input against the store by month, without modifying the store."""
    diff_df = merge.reconcile(
        repair_reports(delivery(spark, options)),
        PositionStore(spark, options.store).read(),
    )
    display(diff_df.orderBy("year", "month"), _ROWS_SHOWN)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the store and compact small files, keeping the old table as a backup."""
    display(
        PositionStore(spark, options.store).compact().orderBy("year", "month"),
        _ROWS_SHOWN,
    )


def _create_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    if options.job in _STREAM_JOBS:
        return _STREAM_JOBS[options.job](spark, options.output)
    if not options.zones:
        raise ValueError(f"{options.job} needs --zones")
    return _ZONE_STREAM_JOBS[options.job](
        spark, options.output, spark.read.parquet(options.zones)
    )


def _read_input_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.job == "file-quality":
        if options.csv:
            raise ValueError("file-quality reads numbered lines from Parquet, not CSV")
        return read_inbox(spark, options.inbox, RAW_LINE_SCHEMA)
    if options.csv:
        return read_raw_inbox(
            spark, options.inbox, every_line=options.job == "preprocess"
        )
    return read_inbox(spark, options.inbox, INGESTED_SCHEMA)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates its output as files arrive in a directory."""
    job = _create_stream_job(spark, options)
    stream_df = _read_input_stream(spark, options)
    if options.every:
        query = job.start(stream_df, processingTime=options.every)
        while not query.awaitTermination(_SECONDS_BETWEEN_ADMISSIONS):
            if options.csv:
                copy_unsupported_files(spark, options.inbox)
    else:
        job.catch_up(stream_df)
        display(job.result(), options.limit)


def year_and_month(text: str) -> tuple[int, int]:
    """Parse a YYYY-MM string into a (year, month) tuple."""
    month_start = datetime.strptime(text, "%Y-%m")
    return month_start.year, month_start.month


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = add_command(subparsers, "land", land)
    parser.add_argument(
        "--lines", required=True, help="Parquet table of source_file, line_no and line"
    )
    parser.add_argument("--raw-dir", required=True, help="folder for the files")

    parser = add_command(subparsers, "sample", sample)
    add_raw_input_options(parser)
    parser.add_argument("--raw-dir", required=True, help="folder for the sample")
    parser.add_argument(
        "--name",
        default="smoke_test_sample.csv",
        help="its file name (default: %(default)s)",
    )
    parser.add_argument(
        "--size", type=int, default=10_000, help="rows to draw (default: %(default)s)"
    )
    parser.add_argument(
        "--seed", type=int, default=42, help="picks the draw (default: %(default)s)"
    )

    parser = add_command(subparsers, "preprocess", preprocess)
    add_raw_input_options(parser)
    parser.add_argument(
        "--output-base",
        required=True,
        help="folder for clean, quarantine and quality_report",
    )
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="overwrite",
        help="what to do with existing output",
    )

    parser = add_command(subparsers, "resume", resume)
    add_raw_input_options(parser)
    parser.add_argument(
        "--output-base", required=True, help="folder for the outputs and the ledger"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=1000, help="(default: %(default)s)"
    )

    for handler in (append, replace_months, upsert, reconcile, compact):
        parser = add_command(subparsers, handler.__name__.replace("_", "-"), handler)
        parser.add_argument(
            "--store",
            required=True,
            help="table of positions, partitioned by year and month",
        )
        if handler is not compact:
            add_raw_input_options(parser)
        if handler is replace_months:
            parser.add_argument(
                "--months",
                required=True,
                nargs="+",
                type=year_and_month,
                metavar="YYYY-MM",
            )

    parser = add_command(subparsers, "stream", stream)
    parser.add_argument("job", choices=[*_STREAM_JOBS, *_ZONE_STREAM_JOBS])
    parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which reports arrive, or lines for file-quality",
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        help="reports arrive as raw CSV files rather than as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result and its checkpoint"
    )
    parser.add_argument(
        "--zones", help="Parquet table of sea zones, for the jobs that need them"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else catch up and stop",
    )
    parser.add_argument(
        "--limit",
        type=int,
        default=20,
        help="rows to print after catching up (default: %(default)s)",
    )
