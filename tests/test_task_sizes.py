"""Tests that task count, not task size, grows with row count, regardless of the shuffle partition setting."""

import pytest

from tests.support import (
    DAY,
    JULY_START_MS,
    MINUTE,
    PLANS,
    assert_rows_equal,
    make_df,
    measure_max_stage_tasks,
    report,
)
from wakeline.learning import routes
from wakeline.operators import partitioning
from wakeline.operators.tracks import track_points
from wakeline.sources.tables import load_reports

ZONE_SCHEMA = (
    "zone_id bigint, min_lon double, max_lon double, min_lat double, max_lat double"
)


@pytest.fixture(scope="module")
def ferry_dir(spark, tmp_path_factory):
    """Write 1,600 reports plus three duplicates for 20 ferries that each cross one zone in July and October."""
    data_dir = tmp_path_factory.mktemp("ferries")
    rows = [
        report(
            JULY_START_MS + day * DAY + minute * MINUTE,
            f"ferry-{ferry}",
            lon=23 + minute / 200,
            speed=14.0,
        )
        for ferry in range(20)
        for day in (1, 100)
        for minute in range(60, 100)
    ]
    make_df(spark, rows + rows[:3]).write.parquet(
        f"{data_dir}/position_reports.parquet"
    )
    make_df(spark, rows[::7]).write.parquet(f"{data_dir}/stored_positions.parquet")
    make_df(spark, [(1, 23.35, 23.4, 37.0, 38.0)], ZONE_SCHEMA).write.parquet(
        f"{data_dir}/sea_zones.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "zone_visits",
        "forecast_positions",
        "upsert_corrections",
        "quality_by_file",
        "resume_preprocess",
        "quality_summary",
        "quality_by_vessel",
        "quarantine_reason_counts",
        "reconcile_store",
        "discover_routes",
        "unusual_trips",
    ],
)
def test_task_count_scales_with_rows_without_changing_result(
    spark, ferry_dir, monkeypatch, name
):
    baseline_task_count, expected = measure_max_stage_tasks(
        spark, lambda: PLANS[name](spark, ferry_dir).toArrow()
    )
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 25)
    task_count, result = measure_max_stage_tasks(
        spark, lambda: PLANS[name](spark, ferry_dir).toArrow()
    )
    assert (
        task_count >= 800 / 25
        and task_count > baseline_task_count
        and expected.num_rows
    )
    assert_rows_equal(result, expected)


@pytest.fixture
def ferry_marks(spark, ferry_dir, monkeypatch):
    """Return the resampled points of the 40 ferry trips, targeting 25 reports per task."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 25)
    return routes.resample_trips(track_points(load_reports(spark, ferry_dir)))


def test_trip_shapes_partitions_scale_with_report_count(ferry_marks):
    shapes = routes.trip_shapes(ferry_marks)
    assert shapes.rdd.getNumPartitions() >= 1600 / 25
    assert shapes.columns == ["vessel_id", "start_ts", "end_ts", "length_km", "line"]
    assert len(rows := sorted(shapes.collect())) == 40
    assert rows == sorted(routes.trip_shapes(ferry_marks.drop("bundle")).collect())


def test_lane_crossings_partitions_scale_with_report_count(ferry_marks):
    crossings = routes.lane_crossings(ferry_marks)
    assert crossings.rdd.getNumPartitions() >= 1600 / 25
    assert_rows_equal(
        crossings, routes.lane_crossings(ferry_marks.drop("bundle")).toArrow()
    )
