"""Plans that report on benchmark runs and their input datasets."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.run_report import CSV_COLUMNS, RunReport, write_run_report
from wakeline.operators import run_timings, storage
from wakeline.sources.reports import write_json
from wakeline.sources.scratch import scratch_folder
from wakeline.sources.tables import load_table, table_path


def _load_iterations_and_meta(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "run_iterations"), load_table(
        spark, data_dir, "run_meta"
    )


def _generate_report(
    spark: SparkSession, data_dir: str, latest_only: bool = False
) -> RunReport:
    return write_run_report(
        spark,
        table_path(data_dir, "run_files"),
        scratch_folder(spark, "reports"),
        latest_only,
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's iterations, write the summaries as JSON and read them back."""
    summaries = run_timings.summarize_runs(
        load_table(spark, data_dir, "run_iterations")
    )
    path = f"{scratch_folder(spark, 'reports')}/summaries.json"
    write_json(summaries, path)
    return spark.read.schema(summaries.schema).json(path)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for all completed runs and return one row per run."""
    return _generate_report(spark, data_dir).runs.select(*CSV_COLUMNS)


def run_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the latest completed run per runs directory and mode, and return those runs."""
    result_columns = (
        "benchmark_name",
        "iterations_total",
        "iterations_ok",
        "duration_avg_seconds_ok",
    )
    runs = _generate_report(spark, data_dir, latest_only=True).runs
    return runs.select(
        "runs_dir", "mode", "run_timestamp", "runs_found", *result_columns
    )


def run_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for all completed runs and return timings aggregated by benchmark and mode."""
    return _generate_report(spark, data_dir).groups


def run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs with their data sizes and timings, formatted for display."""
    return run_timings.list_runs(*_load_iterations_and_meta(spark, data_dir))


def run_iteration_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's iterations with formatted duration, outcome and log paths, to debug failed or slow ones."""
    return run_timings.list_iterations(*_load_iterations_and_meta(spark, data_dir))


def run_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster and standalone timings for each benchmark."""
    return run_timings.compare_modes(*_load_iterations_and_meta(spark, data_dir))


def run_scale_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workload's timings on the small and large datasets, including the data size ratios."""
    return run_timings.compare_scales(*_load_iterations_and_meta(spark, data_dir))


def run_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each workload's fixed overhead, time per GiB and the data size above which cluster mode is faster."""
    return run_timings.estimate_break_even(*_load_iterations_and_meta(spark, data_dir))


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, timeouts, incomplete runs and time lost to failures, by benchmark and mode."""
    return run_timings.summarize_reliability(
        *_load_iterations_and_meta(spark, data_dir)
    )


def dataset_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive directory count, file count and size in bytes of each directory."""
    return storage.compute_folder_sizes(load_table(spark, data_dir, "storage_entries"))


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directories with more Parquet files than their size requires, to prioritize compaction."""
    return storage.find_compaction_candidates(
        load_table(spark, data_dir, "storage_entries")
    )
