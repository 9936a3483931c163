"""Parse and aggregate finished benchmark runs from their output files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
)

from wakeline.functions.aggregates import total
from wakeline.functions.paths import parent
from wakeline.functions.text import label
from wakeline.operators.run_timings import DATA_STAGES, data_size_columns
from wakeline.sources.run_files import parse_run_documents


def parse_finished_runs(files: DataFrame) -> DataFrame:
    """Return one flat row per run with a valid summary, joined to its metadata where that is also valid."""
    metadata = parse_run_documents(files, "meta.json").withColumns(data_size_columns())
    summaries = parse_run_documents(files, "summary.json").withColumns(
        {
            "runs_dir": coalesce(parent(parent(col("run_dir"))), lit("")),
            "durations_seconds_ok": coalesce("durations_seconds_ok", array()),
        }
    )
    return summaries.join(
        metadata.drop("mode", "run_timestamp", "data_sizes"), "run_dir", "left"
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each `runs_dir` and mode, with the group's run count in `runs_found`."""
    return (
        runs.groupBy("runs_dir", "mode")
        .agg(
            max_by(struct(*runs.columns), "run_timestamp").alias("run"),
            count("*").alias("runs_found"),
        )
        .select("run.*", "runs_found")
    )


def _distinct_labels(column_name: str) -> Column:
    return array_join(sort_array(collect_set(label(col(column_name)))), ", ")


def aggregate_run_timings(runs: DataFrame) -> DataFrame:
    """Aggregate timings over all successful iterations per benchmark and mode, rather than averaging per-run means.

    Each run's array is first reduced to its sum, count, min and max, so a benchmark's durations are never collected.
    """
    durations = array_compact("durations_seconds_ok")
    run_seconds = aggregate(durations, lit(0.0), lambda acc, duration: acc + duration)
    sizes = [
        _distinct_labels(f"{stage}_content_size_human").alias(f"{stage}_size")
        for stage in DATA_STAGES
    ]
    return (
        runs.groupBy(label(col("benchmark_name")).alias("benchmark_name"), "mode")
        .agg(
            count("*").alias("runs_included"),
            total("iterations_ok").alias("iterations_ok_total"),
            total("iterations_total").alias("iterations_total"),
            try_divide(F.sum(run_seconds), F.sum(array_size(durations))).alias(
                "duration_avg_seconds_ok"
            ),
            F.min(array_min(durations)).alias("duration_min_seconds_ok"),
            F.max(array_max(durations)).alias("duration_max_seconds_ok"),
            *sizes,
        )
        .orderBy("benchmark_name", "mode")
    )


def parse_iterations(files: DataFrame) -> DataFrame:
    """One row per iteration in the runs' `results.json` files, which exist even for runs that never finished."""
    return parse_run_documents(files, "results.json").select(
        "run_dir", "mode", "run_timestamp", inline("results")
    )
