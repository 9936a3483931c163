import json
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.support import assert_rows_equal, make_df, report
from wakeline.jobs.benchmark import Benchmark, run_benchmark
from wakeline.jobs.preprocess import write_clean_table
from wakeline.jobs.run_report import write_run_report


def document(run_dir, filename):
    return json.loads(Path(run_dir, filename).read_text())


def test_benchmark_run_appears_in_run_report(spark, wakeline, tmp_path):
    clean_dir = str(tmp_path / "clean")
    runs_dir = str(tmp_path / "runs")
    write_clean_table(make_df(spark, [report(), report(speed=30.0)]), clean_dir)
    command = f"count --input {clean_dir} --min-speed 20"
    wakeline(
        f"benchmark --runs-dir {runs_dir} --repeats 2 --raw-input {tmp_path}/gone {command}"
    )

    (run_dir,) = Path(runs_dir, "standalone").iterdir()
    assert (run_dir / "stdout-2.log").read_text() == "1\n"
    stored_bytes = sum(
        path.stat().st_size for path in Path(clean_dir).rglob("*") if path.is_file()
    )
    runs_df = write_run_report(spark, runs_dir, str(tmp_path / "reports")).runs
    columns = [
        "benchmark_name",
        "iterations_ok",
        "raw_content_size_bytes",
        "processed_content_size_bytes",
    ]
    assert_rows_equal(runs_df.select(columns), [("count", 2, None, stored_bytes)])


def test_records_failures_and_timeouts_and_continues(spark, tmp_path):
    slow_df = spark.range(10**15).agg(F.max(xxhash64("id")))
    actions = iter([lambda: 1 / 0, slow_df.collect, lambda: None])
    settings = Benchmark("mixed", ["test"], timeout_sec=1)
    run_dir = run_benchmark(spark, settings, lambda: next(actions)(), str(tmp_path))

    assert [
        result["return_code"] for result in document(run_dir, "results.json")["results"]
    ] == [1, 124, 0]
    assert "ZeroDivisionError" in Path(run_dir, "stderr-1.log").read_text()
    assert document(run_dir, "summary.json")["iterations_failed"] == 2


def test_dry_run_skips_execution(spark, tmp_path):
    run_dir = run_benchmark(
        spark, Benchmark("dry", ["test"], dry_run=True), lambda: 1 / 0, str(tmp_path)
    )
    assert document(run_dir, "summary.json")["durations_seconds_ok"] == [0.0] * 3
