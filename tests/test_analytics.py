import re
from collections import Counter

import pytest

from tests.support import (
    DAY,
    JULY_START_MS,
    NAN,
    assert_rows_equal,
    make_df,
    get_physical_plan,
    report,
    collect_rows,
    run_sql,
)
from wakeline.jobs.store import PositionStore
from wakeline.operators.analytics import (
    count_by_filter,
    count_positions,
    compute_grouped_statistics,
    list_raw_positions,
    list_positions,
    filter_raw_reports,
    preview_raw_positions,
)
from wakeline.operators.classify import clean_reports
from wakeline.operators.filters import Filters
from wakeline.plans import analytics as plans
from wakeline.plans.common_sql import CLEAN
from wakeline.sources.tables import load_reports

ROWS = [
    report(JULY_START_MS - 1, "a", speed=1.0),
    report(JULY_START_MS, "b", speed=3.0),
    report(JULY_START_MS, "a", speed=None),
    report(JULY_START_MS + 1, "a", speed=5.0),
    report(JULY_START_MS + 160 * DAY, "A", speed=NAN),
    report(2**62, "far", speed=9.0),
]


@pytest.fixture(scope="module")
def positions(spark, tmp_path_factory):
    return PositionStore.create(
        make_df(spark, ROWS), str(tmp_path_factory.mktemp("store") / "clean")
    ).read()


@pytest.mark.parametrize(
    ("filters", "records"),
    [
        (Filters(), 6),
        (Filters(vessel_id=""), 6),
        (Filters(vessel_id="a"), 3),
        (Filters(vessel_id=" "), 0),
        (Filters(from_ts=JULY_START_MS), 5),
        (Filters(to_ts=JULY_START_MS), 3),
        (Filters(from_ts=-(2**63), to_ts=2**63 - 1), 6),
        (Filters(year=0), 0),
        (Filters(year=2018, month=7), 3),
        (Filters(min_speed=3.0), 4),
        (Filters(max_speed=3.0), 2),
        (Filters(min_speed=0.0), 5),
        (
            Filters(
                vessel_id="a",
                where=["SPEED > 1 OR speed IS NULL", "lon BETWEEN 23 AND 23.5"],
            ),
            2,
        ),
    ],
)
def test_filters(positions, filters, records):
    assert_rows_equal(count_positions(positions, filters), [(records,)])
    assert_rows_equal(count_by_filter(positions, {"it": filters}), [("it", records)])


def test_column_validation_is_case_sensitive_and_sorts_missing_names(positions):
    calls = {
        "Speed, knots": lambda: list_positions(
            positions, columns=["knots", "lon"], sort_by="Speed"
        ),
        "Month, depth": lambda: compute_grouped_statistics(
            positions, group_by=["Month"], metrics=["depth"]
        ),
        "lon": lambda: compute_grouped_statistics(
            positions, group_by=["month"], order_by="lon"
        ),
        "speed, year": lambda: count_positions(
            positions.drop("year", "speed"), Filters(year=1, max_speed=1.0)
        ),
    }
    for missing_columns, call in calls.items():
        with pytest.raises(
            ValueError, match=f"^Missing columns in input dataset: {missing_columns}$"
        ):
            call()


def test_rejects_non_numeric_metrics(positions):
    with pytest.raises(ValueError, match="numeric columns: vessel_id"):
        compute_grouped_statistics(positions, metrics=["speed", "vessel_id"])


@pytest.mark.parametrize("columns", ["*", ["*"], []])
def test_wildcard_or_empty_selection_returns_all_columns(positions, columns):
    assert list_positions(positions, columns=columns).columns == positions.columns


def test_listing_sorts_by_unselected_column_and_breaks_ties_by_selected_columns(
    positions,
):
    listing_df = list_positions(
        positions,
        Filters(month=7),
        ["speed", "vessel_id"],
        "timestamp",
        descending=True,
    )
    assert_rows_equal(listing_df, [(5.0, "a"), (None, "a"), (3.0, "b")], ordered=True)
    assert list_positions(positions, limit=-1).isEmpty()


def test_statistics_ignore_nulls_and_propagate_nan(positions):
    stats_df = compute_grouped_statistics(
        positions,
        Filters(year=2018),
        ["month", "month"],
        ["speed", "speed"],
        "records",
        True,
    )
    expected = [
        (7, 3, 3.0, 5.0, 4.0, 1.0),
        (6, 1, 1.0, 1.0, 1.0, 0.0),
        (12, 1, NAN, NAN, NAN, NAN),
    ]
    assert_rows_equal(stats_df, expected, ordered=True)
    assert_rows_equal(
        compute_grouped_statistics(positions, Filters(year=1)),
        [(0, None, None, None, None)],
    )
    assert_rows_equal(compute_grouped_statistics(positions, metrics=[]), [(6,)])


def test_listing_uses_predicate_pushdown_column_pruning_and_top_n(positions):
    listing_df = list_positions(
        positions, Filters(year=2018, month=7, min_speed=15.0), ["speed"], "timestamp"
    )
    plan = get_physical_plan(listing_df)
    assert re.search(
        r"PartitionFilters: .*\(year#\d+ = 2018\), \(month#\d+ = 7\)", plan
    )
    assert "GreaterThanOrEqual(speed,15.0)" in plan
    assert "ReadSchema: struct<timestamp:bigint,speed:double>" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_time_range_filter_prunes_month_partitions(spark, tmp_path):
    positions_df = PositionStore.create(
        make_df(spark, ROWS), str(tmp_path / "clean")
    ).read()
    for part_file in (tmp_path / "clean" / "year=2018" / "month=12").glob("*.parquet"):
        # Deliberately corrupt the file so the scan fails if the December partition is not pruned.
        part_file.write_bytes(bytes(part_file.stat().st_size))
    assert_rows_equal(
        count_positions(
            positions_df, Filters(from_ts=JULY_START_MS, to_ts=JULY_START_MS + DAY)
        ),
        [(3,)],
    )


@pytest.mark.parametrize(
    ("plan", "condition", "limit"),
    [
        (plans.show_course_sector, "speed >= 12 AND course BETWEEN 45 AND 135", 20),
        (plans.show_speed_floor, "speed >= 15 AND year = 2018 AND month = 7", 10),
        (plans.show_selected_columns, "year = 2018 AND month = 7", 15),
    ],
)
def test_unsorted_listing_returns_distinct_matching_rows(
    spark, gulf_dir, plan, condition, limit
):
    listing_df = plan(spark, gulf_dir)
    matching_rows = run_sql(
        gulf_dir,
        f"WITH {CLEAN} SELECT {', '.join(listing_df.columns)} FROM clean WHERE {condition}",
    )
    row_counts = Counter(collect_rows(listing_df))
    assert row_counts.total() == limit and row_counts <= Counter(
        collect_rows(matching_rows)
    )
    assert not re.search("Sort|TakeOrdered", get_physical_plan(listing_df))


def test_range_filters_are_pushed_down_to_raw_report_scan(spark, gulf_dir):
    filters = Filters(
        min_speed=15.0, where=("speed <= 30", "course >= 45 AND course <= 135")
    )
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_physical_plan(filter_raw_reports(load_reports(spark, gulf_dir), filters)),
    )[0]
    assert all(
        bound in pushed_filters
        for bound in ("Equal(speed,15.0)", "Equal(speed,30.0)", "Equal(course,45.0)")
    )


@pytest.mark.parametrize("copies", [1, 20, 3000])
def test_preview_reaches_limit_when_first_matches_are_duplicates(spark, copies):
    rows = [report(speed=-1.0)] * copies + [
        report(),
        report(None, speed=None),
        report(speed=-2.0),
        report(speed=None),
    ]
    preview_df = preview_raw_positions(
        make_df(spark, rows),
        Filters(where="speed IS NULL"),
        "vessel_id, speed",
        limit=3,
    )
    assert_rows_equal(preview_df, [("v", None)] * 3)


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("limit", [0, 1, 7, 500])
def test_raw_listing_matches_listing_of_cleaned_reports(spark, limit, newest_first):
    rows = [
        report(
            JULY_START_MS + n % 40, f"v{n % 3}", speed=n % 4 - 1.0, file=f"{n % 7}.csv"
        )
        for n in range(600)
    ]
    reports = make_df(
        spark, [*rows, report(0, lon=200.0), report(2 * JULY_START_MS, "")]
    )
    filters = Filters(where="speed < 2")
    expected = list_positions(
        clean_reports(reports), filters, "*", "timestamp", newest_first, limit
    )
    assert_rows_equal(
        list_raw_positions(reports, filters, "*", newest_first, limit),
        expected,
        ordered=True,
    )
