from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, when

from tests.support import DAY, assert_rows_equal, make_df, collect_rows, run_sql
from wakeline.operators.estimates import estimate_active_vessels
from wakeline.operators.sampling import uniform_sample
from wakeline.plans import traffic
from wakeline.plans.quality import smoke_test_sample
from wakeline.plans.traffic_sql import DISTINCT_VESSELS, MONTHLY_SPEEDS
from wakeline.sources.tables import load_reports


@pytest.mark.parametrize("tables", ["gulf_dir", "awkward_dir"])
def test_vessel_estimates_are_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        traffic.approx_distinct_vessels(spark, data_dir),
        run_sql(data_dir, DISTINCT_VESSELS),
    )


def test_vessel_estimates_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    columns = {"vessel_id": col("id").cast("string"), "timestamp": col("id") % 3 * DAY}
    reports = spark.range(300_000).withColumns(columns).drop("id")
    estimates = collect_rows(estimate_active_vessels(reports))
    for period, _, vessel_count in estimates:
        assert vessel_count == pytest.approx(
            100_000 if period == "day" else 300_000, rel=0.03
        )
    assert_rows_equal(
        estimate_active_vessels(
            reports.union(reports.sample(0.5, seed=1)).repartition(5)
        ),
        estimates,
    )


@pytest.mark.parametrize("tables", ["large_gulf_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_speeds_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    monthly_speeds = {
        (year, month): speeds
        for year, month, speeds in collect_rows(run_sql(data_dir, MONTHLY_SPEEDS))
    }
    estimates = collect_rows(traffic.approx_speed_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*month, len(speeds)) for month, speeds in monthly_speeds.items()
    )
    for year, month, count, *quantiles in estimates:
        for probability, speed in zip((0.5, 0.9, 0.99), quantiles):
            low_rank = bisect_left(monthly_speeds[year, month], speed)
            high_rank = bisect_right(monthly_speeds[year, month], speed)
            assert (
                low_rank < high_rank
                and low_rank <= (probability + 0.005) * count + 1
                and high_rank >= (probability - 0.005) * count - 1
            )


def test_sample_is_representative_and_independent_of_input_order(spark, gulf_dir):
    reports = load_reports(spark, gulf_dir)
    population = collect_rows(reports)
    sample = collect_rows(smoke_test_sample(spark, gulf_dir))
    assert len(sample) == 10_000
    assert Counter(map(repr, sample)) <= Counter(map(repr, population))
    for column_index in (
        reports.columns.index("vessel_id"),
        reports.columns.index("source_file"),
    ):
        population_counts, sample_counts = (
            Counter(row[column_index] for row in rows) for rows in (population, sample)
        )
        assert all(
            abs(sample_counts[key] / len(sample) - n / len(population)) < 0.025
            for key, n in population_counts.items()
        )
    assert_rows_equal(
        uniform_sample(reports.repartition(7, "lon"), 10_000, seed=42), sample
    )
    assert Counter(
        map(repr, collect_rows(uniform_sample(reports, 10_000, seed=43)))
    ) != Counter(map(repr, sample))


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(300_000).select(
        when(col("id") >= 200_000, col("id")).alias("value")
    )
    assert uniform_sample(df, 3000, seed=1).filter(
        "value IS NULL"
    ).count() == pytest.approx(2000, abs=100)


def test_sample_larger_than_table_returns_all_rows(spark):
    rows = [(None,), (None,), (1,)]
    assert_rows_equal(
        uniform_sample(make_df(spark, rows, "value int"), 10, seed=1), rows
    )


def test_heavily_duplicated_row_is_sampled_proportionally(spark):
    df = spark.range(60_000).select(greatest("id", lit(40_000)).alias("value"))
    assert uniform_sample(df, 3000, seed=1).filter(
        "value = 40000"
    ).count() == pytest.approx(2000, abs=100)
