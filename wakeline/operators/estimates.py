"""Fast approximate aggregates for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from wakeline.functions.clock import utc_date
from wakeline.functions.geo import cell_columns
from wakeline.functions.quality import finite_speed
from wakeline.schema import MONTH_KEYS

# A theta sketch keeps 2**14 hashes: exact up to that many vessels, with a standard error of 0.8% beyond.
_SKETCH_LOG_SIZE = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_active_vessels(reports: DataFrame) -> DataFrame:
    """Estimate the number of distinct vessels per day, per month and overall.

    Daily sketches are built once, then merged into monthly and overall sketches. A merged theta sketch holds the
    smallest hashes of its set, so estimates are unaffected by row order or duplicates.
    """
    daily_sketches = reports.groupBy(utc_date(col("timestamp")).alias("day")).agg(
        theta_sketch_agg(xxhash64("vessel_id"), _SKETCH_LOG_SIZE).alias("sketch")
    )
    # A rollup of empty input has no grand total, so always add a placeholder row without a sketch.
    placeholder_row = reports.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("date").alias("day")
    )
    period = (
        when(grouping("month") == 1, "total")
        .when(grouping("day") == 1, "month")
        .otherwise("day")
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LOG_SIZE))
    return (
        daily_sketches.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(period.alias("period"), estimate.alias("vessels_estimate"))
        .select(
            "period", coalesce("day", "month").alias("start_date"), "vessels_estimate"
        )
        .filter(isnotnull("start_date") | (col("period") == "total"))
    )


def estimate_speed_quantiles(positions: DataFrame) -> DataFrame:
    """Return each month's count of finite speeds and their approximate 50th, 90th and 99th percentiles."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        positions.filter(finite_speed().isNotNull())
        .groupBy(*MONTH_KEYS)
        .agg(
            count("*").alias("speed_records"),
            *[
                quantiles[index].alias(f"speed_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def find_busy_cells(
    reports: DataFrame, min_share: float = 0.002, cells_per_degree: int = 1000
) -> DataFrame:
    """Return the grid cells that account for at least `min_share` of all reports.

    Traffic is concentrated in a few cells, so map-side aggregation leaves little to shuffle and the estimate
    can simply be the exact count.
    """
    counts = (
        reports.withColumns(cell_columns(cells_per_degree))
        .groupBy("cell_x", "cell_y")
        .count()
    )
    share = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.filter(share >= min_share).withColumnRenamed(
        "count", "records_estimate"
    )
