"""Report job: summarize finished benchmark runs as CSV, JSON and Markdown tables."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wakeline.functions.aggregates import total
from wakeline.functions.text import format_ratio
from wakeline.operators.finished_runs import (
    parse_finished_runs,
    get_latest_runs,
    aggregate_run_timings,
)
from wakeline.operators.run_timings import run_display_columns, formatted_timing_columns
from wakeline.session import run_concurrently
from wakeline.sources import reports
from wakeline.sources.run_files import read_run_files
from wakeline.sources.scratch import materialize_and_measure

# The columns of the CSV export, in order.
CSV_COLUMNS = (
    "mode",
    "run_timestamp",
    "benchmark_name",
    "benchmark_program",
    "benchmark_command_shell",
    "master",
    "raw_input_path",
    "raw_content_size_bytes",
    "raw_content_size_human",
    "processed_input_path",
    "processed_content_size_bytes",
    "processed_content_size_human",
    "repeats",
    "iterations_total",
    "iterations_ok",
    "iterations_failed",
    "duration_avg_seconds_ok",
    "duration_min_seconds_ok",
    "duration_max_seconds_ok",
    "run_dir",
)


@dataclass(frozen=True)
class RunReport:
    """A generated report: its output directory, the included runs and their aggregated timings."""

    folder: str
    runs: DataFrame
    groups: DataFrame


def _run_cells() -> dict[str, Column]:
    detail_columns = (
        "raw_input_path",
        "processed_input_path",
        "benchmark_command_shell",
    )
    return {**run_display_columns(), **{name: col(name) for name in detail_columns}}


def _group_cells() -> dict[str, Column]:
    return {
        **{
            name: col(name)
            for name in (
                "benchmark_name",
                "mode",
                "runs_included",
                "raw_size",
                "processed_size",
            )
        },
        "ok_total": format_ratio(col("iterations_ok_total"), col("iterations_total")),
        **formatted_timing_columns(),
    }


def write_run_report(
    spark: SparkSession, runs_location: str, output_root: str, latest_only: bool = False
) -> RunReport:
    """Read runs from a directory or a Parquet archive of run files and write a report to a new timestamped directory.

    The output contains `runs` as CSV, JSON (with the duration lists) and Markdown, the aggregated `summary` as JSON and
    Markdown, and `totals.json` with the counts of runs found and included. With `latest_only`, only the latest run
    per campaign and mode is included.
    """
    all_runs = parse_finished_runs(read_run_files(spark, runs_location))
    included_runs = get_latest_runs(all_runs) if latest_only else all_runs
    materialized, counts = materialize_and_measure(
        included_runs,
        "runs",
        rows_total=total("runs_found") if latest_only else count("*"),
        rows_included=count("*"),
    )
    runs = materialized.orderBy("mode", "run_timestamp", "run_dir")
    summary = aggregate_run_timings(materialized)
    metadata = {
        "generated_at_utc": datetime.now(timezone.utc).isoformat(),
        "runs_dir": runs_location,
        **counts,
    }
    totals = spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in metadata.items()]
    )

    report_dir = reports.new_report_folder(spark, output_root)
    run_concurrently(
        spark,
        lambda: reports.write_csv(runs.select(*CSV_COLUMNS), f"{report_dir}/runs.csv"),
        lambda: reports.write_json(runs, f"{report_dir}/runs.json"),
        lambda: reports.write_markdown(
            runs, f"{report_dir}/runs.md", "Runs", _run_cells()
        ),
        lambda: reports.write_json(summary, f"{report_dir}/summary.json"),
        lambda: reports.write_markdown(
            summary, f"{report_dir}/summary.md", "Pooled timings", _group_cells()
        ),
        lambda: reports.write_json(totals, f"{report_dir}/totals.json"),
    )
    return RunReport(report_dir, runs, summary)
