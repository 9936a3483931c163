"""Batch evaluation of saved count requests in a single scan of the positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    month,
    nullif,
    pmod,
    sequence,
    struct,
    transform,
    try_subtract,
    when,
)

from wakeline.functions.aggregates import total
from wakeline.functions.clock import DAY_MS, utc_date
from wakeline.operators.filters import all_of
from wakeline.operators.joins import broadcast_if_small

# Each entry is a position column and the request columns holding its lower and upper bounds.
_BOUNDS = (
    ("timestamp", "from_ts", "to_ts"),
    ("speed", "min_speed", "max_speed"),
    ("lon", "min_lon", "max_lon"),
    ("lat", "min_lat", "max_lat"),
)
_NO_MONTH = 0


def _candidate_months() -> Column:
    """Return an array of the calendar months a request could match."""
    start, end = (month(utc_date(col(bound))) for bound in ("from_ts", "to_ts"))
    is_short_range = try_subtract("to_ts", "from_ts").between(0, 300 * DAY_MS)
    range_months = transform(
        sequence(start, start + pmod(end - start, lit(12))), lambda m: (m - 1) % 12 + 1
    )
    explicit_month = when(isnotnull("month"), array("month"))
    return coalesce(
        explicit_month,
        when(is_short_range, range_months),
        sequence(lit(_NO_MONTH), lit(12)),
    )


def _matches_request() -> Column:
    request = col("request")
    predicates = [
        request[name].isNull() | (col(name) == request[name])
        for name in ("year", "month")
    ]
    for name, low, high in _BOUNDS:
        predicates.append(request[low].isNull() | (col(name) >= request[low]))
        predicates.append(request[high].isNull() | (col(name) <= request[high]))
    return all_of(predicates)


def count_request_matches(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each `request_id` with the number of `records` matching all its filters. Null filters are ignored.

    Requests are keyed by vessel (an empty string is the wildcard) and candidate month. Each position joins on its month
    and on its own vessel or the wildcard, so it is never compared with requests for other vessels or months.
    """
    filter_cols = [
        "year",
        "month",
        *[bound for _, low, high in _BOUNDS for bound in (low, high)],
    ]
    keyed_requests = requests.select(
        "request_id",
        coalesce("vessel_id", lit("")).alias("filed_vessel"),
        explode(_candidate_months()).alias("filed_month"),
        struct(*filter_cols).alias("request"),
    )
    keyed_positions = positions.withColumn(
        "vessel_key", explode(array(lit(""), nullif(col("vessel_id"), lit(""))))
    )
    join_condition = (col("vessel_key") == col("filed_vessel")) & (
        coalesce("month", lit(_NO_MONTH)) == col("filed_month")
    )
    matches = keyed_positions.join(
        broadcast_if_small(keyed_requests), join_condition & _matches_request()
    ).select("request_id", lit(1).alias("hit"))
    zero_counts = requests.select("request_id", lit(0).alias("hit"))
    return (
        matches.union(zero_counts)
        .groupBy("request_id")
        .agg(total("hit").alias("records"))
    )
