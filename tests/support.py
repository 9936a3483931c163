"""Helpers for building small test inputs and comparing results."""

import importlib
import math
import uuid
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_data import TABLE_NAMES
from wakeline.plans import catalog
from wakeline.schema import INGESTED_SCHEMA

NAN = float("nan")
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
JULY_START_MS = 1_530_403_200_000
FIX_SCHEMA = "vessel_id string, timestamp bigint, lon double, lat double"

PLANS = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


def report(
    timestamp=JULY_START_MS,
    vessel_id="v",
    lon=23.5,
    lat=37.5,
    heading=90.0,
    speed=5.0,
    course=90.0,
    file="a.csv",
):
    """Build a position report tuple, using valid defaults for unspecified fields."""
    return timestamp, vessel_id, lon, lat, heading, speed, course, file


def make_df(spark, rows, schema=INGESTED_SCHEMA):
    """Create a DataFrame from row tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    rows = (
        zip(*[column.to_pylist() for column in table.columns])
        if isinstance(table, pa.Table)
        else table
    )
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-9
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return type(a) is type(b) and a == b


def assert_rows_equal(actual, expected, ordered=False):
    """Assert that rows match, including duplicate counts. Types must match; floats use a 1e-9 tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}, of {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def haversine_km(lon_a, lat_a, lon_b, lat_b):
    """Return the great-circle distance between two points in kilometers."""
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (lon_a, lat_a, lon_b, lat_b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def measure_max_stage_tasks(spark, action) -> tuple[int, object]:
    """Run `action` and return the maximum task count across its stages, along with its result."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage),
        result,
    )


def get_physical_plan(df) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
