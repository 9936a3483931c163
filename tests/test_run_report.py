import csv
import json
import re
from pathlib import Path

import pytest

from tests.support import assert_rows_equal
from wakeline.jobs.run_report import CSV_COLUMNS, write_run_report
from wakeline.operators.finished_runs import parse_iterations
from wakeline.operators.run_timings import summarize_runs
from wakeline.sources.run_files import read_run_files


@pytest.fixture
def runs_dir(tmp_path):
    """Create synthetic benchmark run directories."""
    meta = {
        "benchmark_name": "a|b",
        "benchmark_command_shell": ' run "x", y',
        "data_sizes": {"raw": {"path": "/raw"}},
    }
    timings = [
        {"iteration": 2, "duration_seconds": 1.5, "return_code": 0},
        {"iteration": 1, "return_code": 124},
    ]
    documents = {
        "cluster/t1/summary.json": {
            "iterations_total": 3,
            "iterations_ok": 3,
            "durations_seconds_ok": [1, 1, 1.0],
        },
        "cluster/t1/meta.json": meta,
        "cluster/t2/summary.json": {
            "iterations_total": 2,
            "iterations_ok": 1,
            "durations_seconds_ok": [5.0],
        },
        "cluster/t2/meta.json": {**meta, "repeats": "many"},
        "cluster/t3/results.json": {"results": timings},
        "standalone/t1/summary.json": {"iterations_total": 1, "iterations_ok": 0},
    }
    for name, document in documents.items():
        path = tmp_path / "my runs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(document, indent=2))
    return str(tmp_path / "my runs")


def read_output_lines(report, output_name):
    return "".join(
        part.read_text()
        for part in sorted(Path(report.folder, output_name).glob("part-*"))
    ).splitlines()


def test_writes_report_in_all_formats(spark, runs_dir, tmp_path):
    report = write_run_report(spark, runs_dir, str(tmp_path / "reports"))

    header, *rows = csv.reader(read_output_lines(report, "runs.csv"))
    assert tuple(header) == CSV_COLUMNS
    assert [row[:2] for row in rows] == [
        ["cluster", "t1"],
        ["cluster", "t2"],
        ["standalone", "t1"],
    ]
    assert rows[0][header.index("benchmark_command_shell")] == ' run "x", y'
    assert [
        json.loads(line)["durations_seconds_ok"]
        for line in read_output_lines(report, "runs.json")
    ] == [[1, 1, 1], [5], []]
    assert [
        json.loads(line)["duration_avg_seconds_ok"]
        for line in read_output_lines(report, "summary.json")
    ] == [2.0, None]
    assert read_output_lines(report, "summary.md")[2:] == [
        "| benchmark_name | mode | runs_included | raw_size | processed_size | ok_total | avg_s | min_s | max_s |",
        "|" + " --- |" * 9,
        "| a\\|b | cluster | 2 | n/a | n/a | 4/5 | 2.000 | 1.000 | 5.000 |",
        "| n/a | standalone | 1 | n/a | n/a | 0/1 | n/a | n/a | n/a |",
    ]
    assert len(read_output_lines(report, "runs.md")) == 4 + 3


def test_each_report_uses_new_directory_and_counts_total_and_included_runs(
    spark, runs_dir, tmp_path
):
    reports = [
        write_run_report(spark, runs_dir, f"{runs_dir}/reports", latest_only)
        for latest_only in (False, True)
    ]
    assert reports[0].folder < reports[1].folder
    assert all(
        re.fullmatch(r"\d{8}T\d{6}\.\d{6}Z", Path(report.folder).name)
        for report in reports
    )
    totals = [
        json.loads(*read_output_lines(report, "totals.json")) for report in reports
    ]
    assert [(counts["rows_total"], counts["rows_included"]) for counts in totals] == [
        (3, 3),
        (3, 2),
    ]
    assert_rows_equal(
        reports[1].runs.select("mode", "run_timestamp"),
        [("cluster", "t2"), ("standalone", "t1")],
    )


def test_summarizes_unfinished_run_from_recorded_iterations(spark, runs_dir):
    summaries = summarize_runs(parse_iterations(read_run_files(spark, runs_dir)))
    assert_rows_equal(
        summaries.drop("run_dir"), [("cluster", 2, 1, 1, [1.5], 1.5, 1.5, 1.5)]
    )
