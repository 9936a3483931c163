"""Hot keys and high-volume vessels use separate skew-handling paths in many jobs, which must not change the results."""

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.support import (
    JULY_START_MS,
    PLANS,
    SQL_STATEMENTS,
    assert_rows_equal,
    get_physical_plan,
    report,
    run_sql,
)
from wakeline.operators import classify, floods, profiling, tracks
from wakeline.schema import INGESTED_FIELDS
from wakeline.sources.tables import load_reports


def force_skew_handling(monkeypatch, chunk_size):
    monkeypatch.setattr(floods, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(floods, "MIN_FLOOD_ROWS", 2)
    monkeypatch.setattr(floods, "COPIES_PER_LOT", chunk_size)


@pytest.fixture(scope="module")
def stuck_feed(spark):
    """Return 900,000 reports in which every third row is a duplicate of the same record."""
    columns = [lit(value).alias(name) for name, value in zip(INGESTED_FIELDS, report())]
    timestamp = JULY_START_MS + when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(900_000).select(timestamp.alias("timestamp"), *columns[1:])


def test_split_isolates_only_hot_key_rows(stuck_feed):
    assert [df.count() for df in floods.split_hot_keys(stuck_feed)] == [
        600_000,
        300_000,
    ]


def test_track_points_deduplicates_hot_key_rows(stuck_feed):
    assert tracks.track_points(stuck_feed).count() == 600_001


@pytest.mark.parametrize("job", [classify.classify, profiling.numbered_copies])
def test_hot_key_duplicates_are_distributed_across_partitions(stuck_feed, job):
    counts = (
        job(stuck_feed)
        .groupBy(spark_partition_id())
        .agg(count_if(col("timestamp") == JULY_START_MS))
        .collect()
    )
    assert sum(count for _, count in counts) == 300_000
    assert (
        max(count for _, count in counts)
        <= 3 * 300_000 / stuck_feed.sparkSession.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("lot_size", [1, 2, 7])
@pytest.mark.parametrize("name", ["classify_reports", "duplicate_ranks"])
def test_chunk_size_does_not_affect_results(
    spark, awkward_dir, monkeypatch, name, lot_size
):
    force_skew_handling(monkeypatch, lot_size)
    assert_rows_equal(
        PLANS[name](spark, awkward_dir), run_sql(awkward_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_table",
        "quarantine_table",
        "append_new_reports",
        "stream_preprocess",
        "duplicate_groups",
        "file_overlaps",
        "conflicting_reports",
    ],
)
def test_skew_handling_preserves_results(spark, awkward_dir, monkeypatch, name):
    force_skew_handling(monkeypatch, 2)
    assert_rows_equal(
        PLANS[name](spark, awkward_dir), run_sql(awkward_dir, SQL_STATEMENTS[name])
    )


def test_classification_is_exact_when_hot_key_limit_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    force_skew_handling(monkeypatch, 2)
    monkeypatch.setattr(floods, "MAX_HEAVY_KEYS", 3)
    expected = run_sql(awkward_dir, SQL_STATEMENTS["classify_reports"])
    assert_rows_equal(classify.classify(load_reports(spark, awkward_dir)), expected)


@pytest.mark.parametrize(
    "name",
    [
        "vessel_daily_distance",
        "position_spikes",
        "vessel_trips",
        "vessel_stops",
        "resample_tracks",
        "zone_visits",
        "port_flows",
        "close_encounters",
        "simplify_tracks",
        "forecast_positions",
        "estimate_speed",
        "predict_port_arrival",
        "discover_routes",
        "unusual_trips",
    ],
)
def test_cutting_busy_vessels_by_the_hour_gives_the_same_result(
    spark, awkward_dir, monkeypatch, name
):
    plan = PLANS[name]
    expected = (
        run_sql(awkward_dir, SQL_STATEMENTS[name])
        if name in SQL_STATEMENTS
        else plan(spark, awkward_dir).toArrow()
    )
    monkeypatch.setattr(floods, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(tracks, "BUSY_DAY_REPORTS", 5)
    assert_rows_equal(plan(spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["discover_routes", "unusual_trips"])
def test_hourly_partitioning_preserves_gulf_routes_and_ranks(
    spark, gulf_dir, monkeypatch, name
):
    test_cutting_busy_vessels_by_the_hour_gives_the_same_result(
        spark, gulf_dir, monkeypatch, name
    )


def linked_fixes(reports):
    return tracks.with_neighbours(tracks.track_points(reports))


@pytest.mark.parametrize(
    "job",
    [
        classify.classify,
        profiling.duplicate_groups,
        profiling.numbered_copies,
        profiling.conflicting_reports,
        linked_fixes,
    ],
)
def test_plan_has_one_scan_and_one_shuffle_without_hot_keys(spark, gulf_dir, job):
    plan = get_physical_plan(job(load_reports(spark, gulf_dir)))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)
