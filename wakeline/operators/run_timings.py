"""Summaries and comparisons of timed benchmark iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    isnotnull,
    left,
    length,
    lit,
    regexp_replace,
    regr_avgy,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from wakeline.functions.aggregates import total
from wakeline.functions.text import label, seconds_text, format_ratio
from wakeline.sources.run_files import RUN_MODES

# The two inputs whose sizes are recorded for each run.
DATA_STAGES = ("raw", "processed")
# Benchmark name suffix for each dataset size.
SIZE_SUFFIXES = {"small": "_1gb", "large": "_5gb"}
_NEGLIGIBLE_SECONDS = 1e-6


def _is_ok() -> Column:
    return col("return_code") == 0


def _ok_seconds() -> Column:
    return when(_is_ok(), col("duration_seconds"))


def summarize_runs(iterations: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each run's iteration counts and its successful durations in iteration order, with min, max and mean."""
    sorted_ok_iterations = sort_array(
        collect_list(when(_is_ok(), struct("iteration", "duration_seconds")))
    )
    return iterations.groupBy("mode", "run_dir", *extra_keys).agg(
        count("*").alias("iterations_total"),
        count_if(_is_ok()).alias("iterations_ok"),
        (count("*") - count_if(_is_ok())).alias("iterations_failed"),
        sorted_ok_iterations["duration_seconds"].alias("durations_seconds_ok"),
        F.min(_ok_seconds()).alias("duration_min_seconds_ok"),
        F.max(_ok_seconds()).alias("duration_max_seconds_ok"),
        avg(_ok_seconds()).alias("duration_avg_seconds_ok"),
    )


def formatted_timing_columns() -> dict[str, Column]:
    """Return `avg_s`, `min_s` and `max_s` for a run or group of runs, formatted as strings."""
    return {
        f"{stat}_s": seconds_text(col(f"duration_{stat}_seconds_ok"))
        for stat in ("avg", "min", "max")
    }


def data_size_columns() -> dict[str, Column]:
    """Flatten the nested `data_sizes` in a run's metadata into columns."""
    fields = {
        "input_path": "path",
        **{name: name for name in ("content_size_bytes", "content_size_human")},
    }
    return {
        f"{stage}_{name}": col("data_sizes")[stage][field]
        for stage in DATA_STAGES
        for name, field in fields.items()
    }


def run_display_columns() -> dict[str, Column]:
    """Return the display columns for a run, with `n/a` for missing values."""
    return {
        "mode": col("mode"),
        "run_timestamp": col("run_timestamp"),
        "benchmark_name": label(col("benchmark_name")),
        **{
            f"{stage}_size": label(col(f"{stage}_content_size_human"))
            for stage in DATA_STAGES
        },
        "ok_total": format_ratio(col("iterations_ok"), col("iterations_total")),
        **formatted_timing_columns(),
        "run_dir": col("run_dir"),
    }


def list_runs(iterations: DataFrame, meta: DataFrame) -> DataFrame:
    """Return a display row per run that has iterations, even if its metadata is missing, ordered by mode and time."""
    settings = meta.select("run_dir", "benchmark_name", "data_sizes").withColumns(
        data_size_columns()
    )
    runs = summarize_runs(iterations, "run_timestamp").join(settings, "run_dir", "left")
    listing = runs.select(
        *[column.alias(name) for name, column in run_display_columns().items()]
    )
    return listing.orderBy("mode", "run_timestamp", "run_dir")


def iteration_display_columns() -> dict[str, Column]:
    """Return the display columns for an iteration."""
    return {
        "iteration": col("iteration"),
        "started_at_utc": col("started_at_utc"),
        "duration_s": seconds_text(col("duration_seconds")),
        "return_code": col("return_code"),
        "outcome": when(_is_ok(), "ok")
        .when(col("timed_out"), "timed out")
        .otherwise("failed"),
        "stdout_file": col("stdout_file"),
        "stderr_file": col("stderr_file"),
    }


def list_iterations(iterations: DataFrame, meta: DataFrame) -> DataFrame:
    """Return a display row per iteration with its benchmark name and log files, ordered by run and iteration."""
    enriched = iterations.join(
        meta.select("run_dir", "benchmark_name"), "run_dir", "left"
    )
    display_cols = {
        "benchmark_name": label(col("benchmark_name")),
        **iteration_display_columns(),
    }
    return (
        enriched.withColumns(display_cols)
        .select("run_dir", *display_cols)
        .orderBy("run_dir", "iteration")
    )


def _aggregate_ok_iterations(iterations: DataFrame) -> DataFrame:
    """Sum and count successful durations per run. Pre-aggregating stops a long run from skewing the metadata join."""
    return iterations.groupBy("run_dir", "mode").agg(
        F.sum(_ok_seconds()).alias("ok_seconds"), count_if(_is_ok()).alias("ok_count")
    )


def _pooled_mean(run_filter: Column) -> Column:
    return try_divide(total("ok_seconds", run_filter), total("ok_count", run_filter))


def compare_modes(iterations: DataFrame, meta: DataFrame) -> DataFrame:
    """Return each benchmark's mean duration in standalone and cluster mode, with their ratio and difference."""
    standalone = col("standalone_avg")
    cluster = col("cluster_avg")
    return (
        _aggregate_ok_iterations(iterations)
        .join(meta.select("run_dir", "benchmark_name"), "run_dir", "left")
        .groupBy(label(col("benchmark_name")).alias("benchmark_name"))
        .agg(
            *[
                _pooled_mean(col("mode") == mode).alias(f"{mode}_avg")
                for mode in RUN_MODES
            ]
        )
        .withColumns(
            {
                "ratio": try_divide(cluster, standalone),
                "delta_seconds": cluster - standalone,
            }
        )
    )


def compare_scales(iterations: DataFrame, meta: DataFrame) -> DataFrame:
    """Return each workload's mean duration by dataset size and mode, with the large-to-small size ratios."""
    name = col("benchmark_name")
    is_size = {size: name.endswith(suffix) for size, suffix in SIZE_SUFFIXES.items()}
    workload = coalesce(
        *[
            when(is_size[size], left(name, length(name) - len(suffix)))
            for size, suffix in SIZE_SUFFIXES.items()
        ]
    )
    runs = meta.select(
        "run_dir", name, "data_sizes", workload.alias("workload")
    ).filter(isnotnull("workload"))

    def size_ratio(stage: str) -> Column:
        size_bytes = col("data_sizes")[stage]["content_size_bytes"]
        return try_divide(
            avg(when(is_size["large"], size_bytes)),
            avg(when(is_size["small"], size_bytes)),
        )

    ratios = runs.groupBy("workload").agg(
        *[size_ratio(stage).alias(f"{stage}_size_ratio") for stage in DATA_STAGES]
    )
    means = [
        _pooled_mean(is_size[size] & (col("mode") == mode)).alias(f"{size}_{mode}_avg")
        for size in SIZE_SUFFIXES
        for mode in RUN_MODES
    ]
    timings = (
        runs.join(_aggregate_ok_iterations(iterations), "run_dir")
        .groupBy("workload")
        .agg(*means)
    )
    return timings.join(ratios, "workload", "right")


def estimate_break_even(iterations: DataFrame, meta: DataFrame) -> DataFrame:
    """Estimate each workload's fixed overhead and seconds per GiB by mode, and the cluster's break-even data size.

    Each mode gets a least-squares fit of its successful, non-dry-run iterations, if their sizes span at least a factor
    of two. The break-even size is null unless the cluster has a higher fixed overhead and a lower cost per GiB.
    """
    size_bytes = col("data_sizes.processed.content_size_bytes")
    workload = regexp_replace("benchmark_name", r"_[0-9]+gb\z", "").alias("workload")
    valid_meta = meta.filter((col("benchmark_name") != "") & (size_bytes > 0))
    runs = valid_meta.select("run_dir", workload, (size_bytes / 2**30).alias("gib"))
    timings = iterations.filter(
        _is_ok() & ~col("dry_run") & (F.abs("duration_seconds") < float("inf"))
    )

    coefficients = []
    for mode in RUN_MODES:
        gib = when(col("mode") == mode, col("gib"))
        covariance = when(
            F.max(gib) >= 2 * F.min(gib), covar_pop("duration_seconds", gib)
        )
        slope = try_divide(covariance, var_pop(gib))
        intercept = regr_avgy("duration_seconds", gib) - slope * avg(gib)
        coefficients += [
            intercept.alias(f"{mode}_fixed_seconds"),
            slope.alias(f"{mode}_seconds_per_gib"),
        ]
    overhead = col("cluster_fixed_seconds") - col("standalone_fixed_seconds")
    savings = col("standalone_seconds_per_gib") - col("cluster_seconds_per_gib")
    break_even = when(
        (overhead > _NEGLIGIBLE_SECONDS) & (savings > _NEGLIGIBLE_SECONDS),
        overhead / savings,
    )
    return (
        timings.join(runs, "run_dir")
        .groupBy("workload")
        .agg(*coefficients)
        .withColumn("break_even_gib", break_even)
    )


def summarize_reliability(iterations: DataFrame, meta: DataFrame) -> DataFrame:
    """Count failures, timeouts and unfinished runs per benchmark and mode, and sum the seconds lost to failures."""
    outcome_aggs = {
        "iterations_total": count("*"),
        "iterations_failed": count_if(~_is_ok()),
        "iterations_timed_out": count_if("timed_out"),
        "failed_seconds": total("duration_seconds", ~_is_ok()),
    }
    stopped_early = coalesce("iterations_total", lit(0)) < col("repeats")
    return (
        iterations.groupBy("run_dir", "mode")
        .agg(*[agg.alias(name) for name, agg in outcome_aggs.items()])
        .join(
            meta.select("run_dir", "mode", "benchmark_name", "repeats"),
            ["run_dir", "mode"],
            "full",
        )
        .groupBy(label(col("benchmark_name")).alias("benchmark_name"), "mode")
        .agg(
            count("*").alias("runs"),
            count_if(stopped_early).alias("unfinished_runs"),
            *[total(name).alias(name) for name in outcome_aggs],
        )
    )
