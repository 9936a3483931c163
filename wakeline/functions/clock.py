"""UTC calendar arithmetic on epoch milliseconds.

Dates come from whole days since the epoch rather than from a timestamp, so the session's time zone plays no part.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    timestamp_millis,
    try_subtract,
    when,
    zeroifnull,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# A clock further than this from 1970 (some 285,000 years) has no calendar date.
_CALENDAR_LIMIT_MS = 2**53 - 1
# The years 1 to 9999, which every client can hold as an instant.
_FIRST_INSTANT_MS = -62_135_596_800_000
_LAST_INSTANT_MS = 253_402_300_799_999


def epoch_ms(year: int, month: int = 1, day: int = 1) -> int:
    """Start of a UTC day in epoch milliseconds."""
    return int(datetime(year, month, day, tzinfo=timezone.utc).timestamp()) * 1000


def period_index(ts: Column, length_ms: int | Column) -> Column:
    """Number of the period that holds `ts`, counting periods of the given length from the epoch."""
    return floor(ts / length_ms)


def period_start(ts: Column, length_ms: int) -> Column:
    """Start of the period that holds `ts`, in epoch milliseconds."""
    return try_subtract(ts, pmod(ts, lit(length_ms)))


def elapsed_ms(earlier: Column, later: Column) -> Column:
    """Time between two clock readings as a double, which even absurd readings cannot overflow."""
    return later.cast("double") - earlier.cast("double")


def utc_date(ts: Column) -> Column:
    """The UTC day of `ts`."""
    in_calendar = ts.between(-_CALENDAR_LIMIT_MS, _CALENDAR_LIMIT_MS)
    return date_from_unix_date(when(in_calendar, period_index(ts, DAY_MS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of `ts`, 0 to 23."""
    return (pmod(ts, lit(DAY_MS)) / HOUR_MS).cast("int")


def utc_year_month(ts: Column) -> Column:
    """The UTC month of `ts` as one number, such as 201807; 0 for a clock beyond any calendar."""
    return zeroifnull(F.year(utc_date(ts)) * 100 + F.month(utc_date(ts)))


def month_partition_columns() -> dict[str, Column]:
    """`year` and `month` of the `timestamp` column: the partition keys of stored positions."""
    date = utc_date(col("timestamp"))
    return {"year": F.year(date), "month": F.month(date)}


def event_time_columns() -> dict[str, Column]:
    """The `timestamp` column as an instant, with its UTC year, month, day and hour."""
    ts = col("timestamp")
    return {
        "event_ts": timestamp_millis(
            when(ts.between(_FIRST_INSTANT_MS, _LAST_INSTANT_MS), ts)
        ),
        **month_partition_columns(),
        "day": dayofmonth(utc_date(ts)),
        "hour": utc_hour(ts),
    }
