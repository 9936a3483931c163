"""Check that each plan with a reference SQL statement returns the same result as that statement."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    PLANS,
    SQL_STATEMENTS,
    assert_rows_equal,
    get_physical_plan,
    run_sql,
)
from wakeline.jobs.preprocess import OutputPaths

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(autouse=True)
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame a test writes and check it for unscalable operators.

    When a query returns a materialized table, its transformations appear only in these plans.
    """
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for file_format in ("parquet", "csv", "json", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            with_plan_capture(getattr(DataFrameWriter, file_format)),
        )
    yield plans
    assert not [
        operator for operator in UNSCALABLE_STEPS for plan in plans if operator in plan
    ]


def test_captures_write_plans_for_materialized_results(
    spark, awkward_dir, written_plans
):
    assert "Window" not in get_physical_plan(PLANS["clean_table"](spark, awkward_dir))
    assert any("Window" in plan for plan in written_plans)


def _has_order_by(statement):
    return "ORDER BY" in statement.rpartition(")")[2]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["gulf_dir", "awkward_dir", "empty_dir"])
def test_plan_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result = PLANS[name](spark, data_dir)
    physical_plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_STEPS if operator in physical_plan]
    actual = result.toArrow()
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected, ordered=_has_order_by(SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", [name for name in PLANS if name not in SQL_STATEMENTS])
def test_plan_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    result = PLANS[name](spark, empty_dir)
    if name == "preprocess_output_sizes":
        # Output directories are created even when the input is empty.
        output_paths = OutputPaths("processed").paths().values()
        assert {row.path for row in result.collect()} == {
            "raw",
            "processed",
            "processed/quality_report",
            *output_paths,
        }
        assert_rows_equal(result.filter("path = 'raw'"), [("raw", 1, 0, 0, "0 B")])
    else:
        assert_rows_equal(
            result, [("total", None, 0)] if name == "approx_distinct_vessels" else []
        )
