"""Repair timestamps that pass validation but are decades away from the date of their source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    isnull,
    lit,
    make_date,
    regexp_extract,
    try_add,
    try_multiply,
    try_subtract,
    unix_date,
    when,
)

from wakeline.functions.clock import DAY_MS

# GPS stores the week number in ten bits, so an old receiver's clock jumps by this much when the counter rolls over.
WEEK_ROLLOVER_MS = 1024 * 7 * DAY_MS
MAX_MONTHS_LATE, MAX_MONTHS_EARLY = 12, 1
_FILE_MONTH_PATTERN = r"(\d{4})-(0[1-9]|1[0-2])"


def _file_month_start_ms(month_offset: int) -> Column:
    year, month = (
        regexp_extract("source_file", _FILE_MONTH_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return (
        unix_date(add_months(make_date(year, month, lit(1)), month_offset)).cast(
            "bigint"
        )
        * DAY_MS
    )


def repair_clocks(reports: DataFrame) -> DataFrame:
    """Repair `timestamp` where possible, keeping the original in `reported_ts` and the outcome in `clock_status`.

    A timestamp is `plausible` from twelve months before to one month after the first YYYY-MM in `source_file`.
    Otherwise it is tried as epoch `seconds`, then corrected for a GPS week `rollover`, and is `implausible` if neither
    brings it into range. Without a timestamp or a file month it is `unchecked`.
    """
    ts = col("reported_ts")
    candidates = [
        ("plausible", ts),
        ("seconds", try_multiply(ts, lit(1000))),
        ("rollover", try_add(ts, lit(WEEK_ROLLOVER_MS))),
        ("rollover", try_subtract(ts, lit(WEEK_ROLLOVER_MS))),
    ]
    cannot_check = ts.isNull() | isnull("from_ts")
    status = when(cannot_check, "unchecked")
    repaired_ts = when(cannot_check, ts)
    for status_name, candidate_ts in candidates:
        in_range = (candidate_ts >= col("from_ts")) & (candidate_ts < col("until_ts"))
        status = status.when(in_range, status_name)
        repaired_ts = repaired_ts.when(in_range, candidate_ts)
    bounds = {
        "from_ts": _file_month_start_ms(-MAX_MONTHS_LATE),
        "until_ts": _file_month_start_ms(MAX_MONTHS_EARLY + 1),
    }
    with_bounds = reports.withColumns({"reported_ts": col("timestamp"), **bounds})
    result_columns = {
        "timestamp": repaired_ts.otherwise(ts),
        "clock_status": status.otherwise("implausible"),
    }
    return with_bounds.withColumns(result_columns).drop(*bounds)
