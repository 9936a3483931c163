from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import DAY, JULY_START_MS, assert_rows_equal, make_df, report
from wakeline.jobs import resumable
from wakeline.jobs.preprocess import OutputPaths, preprocess_reports
from wakeline.jobs.resumable import ResumableLoad
from wakeline.plans.preprocessing import land_raw_files, preprocess_output_sizes
from wakeline.session import session_settings
from wakeline.sources.tables import load_reports


def list_parquet_dirs(root):
    return sorted(
        {str(part.parent.relative_to(root)) for part in root.rglob("*.parquet")}
    )


def test_writes_four_outputs_with_expected_layout(spark, tmp_path):
    rows = [
        report(),
        report(),
        report(JULY_START_MS - 1, speed=-1.0),
        report(None, lon=200.0),
    ]
    counters = preprocess_reports(make_df(spark, rows), str(tmp_path))

    assert list_parquet_dirs(tmp_path) == [
        "clean/year=2018/month=6",
        "clean/year=2018/month=7",
        "quality_report/reason_counts",
        "quality_report/summary",
        "quarantine/quarantine_reason_primary=duplicate_row",
        "quarantine/quarantine_reason_primary=missing_required",
    ]
    outputs = OutputPaths(str(tmp_path))
    assert list(counters.values()) == [4, 2, 2, 1, 0, 0, 1, 1, 1]
    assert spark.read.parquet(outputs.summary).first().asDict() == counters
    expected_reasons = [
        ("duplicate_row", 1),
        ("invalid_geo", 1),
        ("missing_required", 1),
    ]
    assert_rows_equal(
        spark.read.parquet(outputs.reason_counts), expected_reasons, ordered=True
    )


def test_large_month_is_range_partitioned_by_timestamp(spark, tmp_path):
    df = make_df(spark, [report(JULY_START_MS + n * 7919 % 5000) for n in range(5000)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        preprocess_reports(df, str(tmp_path))
    by_file = spark.read.parquet(OutputPaths(str(tmp_path)).clean).groupBy(
        "_metadata.file_path"
    )
    time_ranges = sorted(
        row[1:] for row in by_file.agg(F.min("timestamp"), F.max("timestamp")).collect()
    )
    assert len(time_ranges) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(earlier[1] < later[0] for earlier, later in pairwise(time_ranges))


def test_overwrite_clears_all_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        preprocess_reports(make_df(spark, [report(), report(None)]), str(tmp_path))
        preprocess_reports(
            make_df(spark, [report(JULY_START_MS + 40 * DAY)]), str(tmp_path)
        )
    assert_rows_equal(
        OutputPaths(str(tmp_path)).read_rows(spark).select("destination", "month"),
        [("clean", 8)],
    )


def test_error_mode_writes_nothing_if_any_output_exists(spark, tmp_path):
    (tmp_path / "quality_report" / "reason_counts").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="reason_counts"):
        preprocess_reports(make_df(spark, [report()]), str(tmp_path), "error")
    assert list_parquet_dirs(tmp_path) == []


def test_rejects_unknown_save_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="Save mode"):
        preprocess_reports(make_df(spark, [report()]), str(tmp_path), "merge")


def test_output_sizes_match_landed_files(spark, gulf_dir):
    sizes = {
        row.path: row for row in preprocess_output_sizes(spark, gulf_dir).collect()
    }
    landed_sizes = [row.size_bytes for row in land_raw_files(spark, gulf_dir).collect()]
    assert (sizes["raw"].file_count, sizes["raw"].content_size_bytes) == (
        len(landed_sizes),
        sum(landed_sizes),
    )
    output_sizes = [
        sizes[f"processed/{name}"].content_size_bytes
        for name in ("clean", "quarantine", "quality_report")
    ]
    assert (
        min(output_sizes) > 0
        and sum(output_sizes) == sizes["processed"].content_size_bytes
    )


def test_load_resumed_with_different_batch_size_matches_single_pass(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reports = load_reports(spark, awkward_dir)
    written_batch_ids = []
    original_write_batch = resumable.write_batch

    def crash_after_second_write(validated_df, outputs, batch_id):
        original_write_batch(validated_df, outputs, batch_id)
        written_batch_ids.append(batch_id)
        if len(written_batch_ids) == 2:
            raise ConnectionError

    monkeypatch.setattr(resumable, "write_batch", crash_after_second_write)
    with pytest.raises(ConnectionError):
        ResumableLoad(reports, str(tmp_path / "batched"), files_per_batch=2).run()
    resumed_load = ResumableLoad(reports, str(tmp_path / "batched"), files_per_batch=1)
    assert resumed_load.finished_files().count() == 2
    resumed_load.run()
    resumed_load.run()

    assert written_batch_ids == [0, 1, 1, 2, 3]
    assert resumed_load.write_report() == preprocess_reports(
        reports, str(tmp_path / "whole")
    )
    assert_rows_equal(
        resumed_load.outputs.read_rows(spark),
        OutputPaths(str(tmp_path / "whole")).read_rows(spark),
    )


def test_loads_late_files_without_reprocessing_finished_files(spark, tmp_path):
    initial_rows = [report(heading=511.0, file="b.csv")]
    ResumableLoad(make_df(spark, initial_rows), str(tmp_path), 5).run()
    late_rows = [
        report(heading=511.0, file="a.csv"),
        report(heading=400.0, file="c.csv"),
    ]
    load = ResumableLoad(make_df(spark, initial_rows + late_rows), str(tmp_path), 5)
    load.run()
    assert_rows_equal(
        load.records_by_file(), [("a.csv", 0, 1), ("b.csv", 1, 0), ("c.csv", 1, 0)]
    )


def test_batches_read_back_only_duplicate_records(spark, tmp_path, monkeypatch):
    rows = [
        report(JULY_START_MS + 20 * file_no + n, file=f"{file_no:02}.csv")
        for file_no in range(30)
        for n in range(22)
    ]
    load = ResumableLoad(
        make_df(spark, rows).coalesce(1), str(tmp_path), files_per_batch=1
    )
    read_back_counts = []
    original_judge = resumable.judge

    def judge_spy(df, loaded_before, **options):
        read_back_counts.append(df.filter(loaded_before).count())
        return original_judge(df, loaded_before, **options)

    monkeypatch.setattr(resumable, "judge", judge_spy)
    load.run()
    assert (
        read_back_counts == [0] + [2] * 29
        and len(list(tmp_path.glob("ledger/repeats-*"))) == 1
    )
    assert_rows_equal(
        load.records_by_file(),
        [
            ("00.csv", 22, 0),
            *[(f"{file_no:02}.csv", 20, 2) for file_no in range(1, 30)],
        ],
    )


def test_keeps_next_duplicate_when_pending_file_is_removed(spark, tmp_path):
    rows = [report(1, file="a.csv"), report(file="b.csv"), report(file="c.csv")]
    interrupted_load = ResumableLoad(make_df(spark, rows), str(tmp_path), 1)
    interrupted_load.mark_done(interrupted_load.write_next_batch())
    load = ResumableLoad(make_df(spark, rows[::2]), str(tmp_path), 1)
    load.run()
    assert_rows_equal(load.records_by_file(), [("a.csv", 1, 0), ("c.csv", 1, 0)])


def test_deduplication_prefilters_by_hash_and_handles_collisions(spark, tmp_path):
    # Hashing skips nulls, so these two distinct records have the same hash.
    colliding_rows = [
        report(heading=None, speed=5.0),
        report(heading=5.0, speed=None, file="b.csv"),
    ]
    duplicate_rows = [report(None), report(None, file="b.csv")]
    unique_rows = [report(JULY_START_MS + n) for n in range(1, 50)]
    reports = make_df(spark, colliding_rows + duplicate_rows + unique_rows)
    assert_rows_equal(
        resumable._find_duplicate_candidates(reports), colliding_rows + duplicate_rows
    )
    load = ResumableLoad(reports, str(tmp_path), 1)
    load.run()
    assert_rows_equal(load.records_by_file(), [("a.csv", 50, 1), ("b.csv", 1, 1)])
    assert load.write_report()["duplicate_records"] == 1
