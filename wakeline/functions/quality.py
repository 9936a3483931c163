"""Row-level data quality rules for position reports.

Reports with a hard fault are unusable and are quarantined. A soft fault affects one movement value, which is set to
null while the report is kept. Spark orders NaN above all numbers, so NaN fails upper bounds but never lower bounds.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, isnull, lit, trim, when

# Quarantine reasons, highest priority first.
HARD_FAULTS = ("missing_required", "invalid_geo", "duplicate_row")
SOFT_FAULTS = ("invalid_speed", "invalid_heading", "invalid_course")
# Inclusive bounds in degrees.
VALID_RANGES = {
    "lon": (-180.0, 180.0),
    "lat": (-90.0, 90.0),
    "heading": (0.0, 360.0),
    "course": (0.0, 360.0),
}

# Speed thresholds: a vessel is stationary at or below SLOW_KNOTS and fast at or above FAST_KNOTS.
SLOW_KNOTS = 1.0
FAST_KNOTS = 20.0


def _in_range(col_name: str) -> Column:
    return (
        col(col_name) >= 0.0
        if col_name == "speed"
        else col(col_name).between(*VALID_RANGES[col_name])
    )


def _out_of_range(col_name: str) -> Column:
    return _in_range(col_name).eqNullSafe(False)


def has_vessel_id() -> Column:
    """Check that `vessel_id` is not null, empty or all spaces."""
    return col("vessel_id").isNotNull() & (trim("vessel_id") != "")


def is_usable() -> Column:
    """Match reports with a timestamp, a vessel ID and valid coordinates. Supports Parquet predicate pushdown."""
    return (
        col("timestamp").isNotNull()
        & has_vessel_id()
        & _in_range("lon")
        & _in_range("lat")
    )


def fault_flags() -> dict[str, Column]:
    """Return a non-null boolean flag for each row-level fault."""
    return {
        "missing_required": isnull("timestamp")
        | ~has_vessel_id()
        | isnull("lon")
        | isnull("lat"),
        "invalid_geo": _out_of_range("lon") | _out_of_range("lat"),
        **{
            fault: _out_of_range(fault.removeprefix("invalid_"))
            for fault in SOFT_FAULTS
        },
    }


def has_soft_issues() -> Column:
    """Check whether speed, heading or course is out of range."""
    return _out_of_range("speed") | _out_of_range("heading") | _out_of_range("course")


def needs_repair() -> Column:
    """Match reports with a soft fault. Supports Parquet predicate pushdown."""
    return ~_in_range("speed") | ~_in_range("heading") | ~_in_range("course")


def reason_codes() -> Column:
    """Return the names of the hard-fault flags that are set, in priority order; empty for a clean row."""
    empty_array = array().cast("array<string>")
    return concat(
        *[
            when(col(fault), array(lit(fault))).otherwise(empty_array)
            for fault in HARD_FAULTS
        ]
    )


def sanitized_movement_columns() -> dict[str, Column]:
    """Return heading, speed and course with out-of-range values set to null."""
    return {
        name: when(_in_range(name), col(name))
        for name in ("heading", "speed", "course")
    }


def finite_speed() -> Column:
    """Return speed with negative, infinite and NaN values set to null, so it is safe to average."""
    speed = col("speed")
    return when((speed >= 0.0) & (speed < math.inf), speed)
