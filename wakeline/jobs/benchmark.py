"""Benchmark a workload over several iterations and write the result files that the report job reads.

Runs are timed inside the current Spark application, so startup time is excluded. To compare a single machine with a
cluster, submit the same benchmark once to each.
"""

import io
import json
import shlex
import threading
import time
import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from wakeline.operators.finished_runs import parse_iterations
from wakeline.operators.run_timings import iteration_display_columns, summarize_runs
from wakeline.operators.storage import compute_folder_sizes
from wakeline.sources import filesystem, reports
from wakeline.sources.listing import list_tree
from wakeline.sources.run_files import read_run_files

# Iteration return codes, following shell conventions.
OK, FAILED, TIMED_OUT = 0, 1, 124

Request = Callable[[], object]


@dataclass(frozen=True)
class Benchmark:
    """Benchmark run configuration. `inputs` holds the `raw` and `processed` directories whose sizes are recorded."""

    name: str
    command: Sequence[str]
    inputs: Mapping[str, str] = field(default_factory=dict)
    repeats: int = 3
    timeout_sec: int = 0
    dry_run: bool = False


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


def _size_snapshot(spark: SparkSession, path: str) -> dict:
    if not filesystem.exists(spark, path):
        return {"path": path, "available": False, "error": "No such folder"}
    root_row = (
        compute_folder_sizes(list_tree(spark, path))
        .filter(col("path") == path.rstrip("/"))
        .first()
    )
    return {**root_row.asDict(), "available": True}


def _build_run_metadata(spark: SparkSession, benchmark: Benchmark, mode: str) -> dict:
    return {
        "mode": mode,
        "master": spark.sparkContext.master,
        "created_at_utc": _utc_now_iso(),
        "benchmark_name": benchmark.name,
        "benchmark_program": benchmark.command[0],
        "benchmark_command": list(benchmark.command),
        "benchmark_command_shell": shlex.join(benchmark.command),
        "data_sizes": {
            stage: _size_snapshot(spark, path)
            for stage, path in benchmark.inputs.items()
        },
        **{
            name: getattr(benchmark, name)
            for name in ("repeats", "timeout_sec", "dry_run")
        },
    }


@contextmanager
def _time_limit(spark: SparkSession, seconds: int) -> Iterator[None]:
    """Cancel Spark jobs started in this block once `seconds` have elapsed. Zero disables the timeout."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    done_event = threading.Event()

    def cancel_on_timeout() -> None:
        done_event.wait(seconds or None)
        while not done_event.is_set():
            sc.cancelJobsWithTag(job_tag)
            done_event.wait(1)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        done_event.set()
        sc.removeJobTag(job_tag)


def _run_iteration(
    spark: SparkSession,
    benchmark: Benchmark,
    workload: Request,
    run_dir: str,
    iteration: int,
) -> dict:
    """Run the workload once and save its logs. Failures are recorded in the result and do not abort the run."""
    stdout_buffer = io.StringIO()
    error = ""
    started_at = _utc_now_iso()
    timer_start = time.perf_counter()
    try:
        with _time_limit(spark, benchmark.timeout_sec), redirect_stdout(stdout_buffer):
            if not benchmark.dry_run:
                workload()
    except Exception:
        error = traceback.format_exc()
    duration_sec = 0.0 if benchmark.dry_run else time.perf_counter() - timer_start
    finished_at = _utc_now_iso()
    timed_out = 0 < benchmark.timeout_sec <= duration_sec

    result = {
        "iteration": iteration,
        "started_at_utc": started_at,
        "finished_at_utc": finished_at,
        "duration_seconds": duration_sec,
        "return_code": TIMED_OUT if timed_out else FAILED if error else OK,
        "timed_out": timed_out,
    }
    for stream, text in (("stdout", stdout_buffer.getvalue()), ("stderr", error)):
        result[f"{stream}_file"] = file_name = f"{stream}-{iteration}.log"
        filesystem.write_text(spark, f"{run_dir}/{file_name}", text)
    return result


def run_benchmark(
    spark: SparkSession, benchmark: Benchmark, workload: Request, runs_dir: str
) -> str:
    """Benchmark `workload`, write the results to a new `<runs_dir>/<mode>/<time>` directory and return its path.

    `meta.json` is written first and `results.json` after every iteration. `summary.json` is written last and marks the
    run as finished.
    """
    if benchmark.repeats < 1:
        raise ValueError("A run needs at least one iteration")
    mode = (
        "standalone"
        if spark.sparkContext.master.partition("[")[0] == "local"
        else "cluster"
    )
    run_dir = reports.new_report_folder(spark, f"{runs_dir}/{mode}")

    def save_json(file_name: str, payload: dict) -> None:
        filesystem.write_text(
            spark, f"{run_dir}/{file_name}", json.dumps(payload, indent=2) + "\n"
        )

    save_json("meta.json", _build_run_metadata(spark, benchmark, mode))
    results = []
    while len(results) < benchmark.repeats:
        results.append(
            _run_iteration(spark, benchmark, workload, run_dir, len(results) + 1)
        )
        save_json("results.json", {"results": results})

    iterations_df = parse_iterations(read_run_files(spark, run_dir)).orderBy(
        "iteration"
    )
    reports.write_markdown(
        iterations_df,
        f"{run_dir}/iterations.md",
        benchmark.name,
        iteration_display_columns(),
    )
    save_json("summary.json", summarize_runs(iterations_df).first().asDict())
    return run_dir
