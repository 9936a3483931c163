"""Temporal and spatial traffic aggregations over clean positions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    explode,
    grouping,
    lit,
    month,
    percentile,
    sequence,
    try_divide,
    weekday,
    when,
)

from wakeline.functions.aggregates import record_count, total
from wakeline.functions.clock import utc_date, utc_hour
from wakeline.functions.geo import COMPASS_SECTORS, cell_columns, compass_sector
from wakeline.functions.quality import FAST_KNOTS, SLOW_KNOTS, finite_speed
from wakeline.operators.filters import Filters
from wakeline.operators.ranking import compute_volume_and_percentiles


def aggregate_by_vessel(
    positions: DataFrame, keys: list[Column | str], *extra_aggregates: Column
) -> DataFrame:
    """Pre-aggregate record counts and speed metrics by `keys` and vessel.

    Rolling up these partial aggregates gives exact vessel counts, and grouping by vessel spreads a skewed group over
    as many tasks as it has vessels.
    """
    speed = finite_speed()
    return positions.groupBy(*keys, "vessel_id").agg(
        record_count(),
        count_if(speed <= SLOW_KNOTS).alias("slow_records"),
        count_if(speed >= FAST_KNOTS).alias("fast_records"),
        count(speed).alias("speed_count"),
        F.sum(speed).alias("speed_sum"),
        F.max(speed).alias("speed_max"),
        *extra_aggregates,
    )


def mean_speed() -> Column:
    """Compute `speed_avg` from the partial aggregates of `aggregate_by_vessel`."""
    return try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("speed_avg")


def detect_outage_days(
    positions: DataFrame, year: int, baseline_days: int = 14, outage_ratio: float = 0.25
) -> DataFrame:
    """Count records for every day of `year` and flag days below `outage_ratio` times the trailing median."""
    calendar = positions.sparkSession.range(1, numPartitions=1).select(
        explode(sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31)))).alias(
            "event_date"
        ),
        lit(0).alias("records"),
    )
    report_dates = positions.filter(Filters(year=year).implied_times()).select(
        utc_date(col("timestamp")), lit(1)
    )
    baseline_window = (
        Window.partitionBy(F.year("event_date"))
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    return (
        calendar.union(report_dates)
        .groupBy("event_date")
        .agg(F.sum("records").alias("records"))
        .withColumn("baseline", percentile("records", 0.5).over(baseline_window))
        .withColumn(
            "outage", (col("records") < col("baseline") * outage_ratio).eqNullSafe(True)
        )
    )


def compute_period_totals(positions: DataFrame) -> DataFrame:
    """Roll up volume and speed metrics for each day, month and year with traffic, plus a grand total."""
    day = col("event_date")
    daily = aggregate_by_vessel(
        positions, [utc_date(col("timestamp")).alias("event_date")]
    )
    # A rollup over empty input produces no grand total, so always add a zero-count placeholder row.
    placeholder_row = positions.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("records")
    )
    period = when(grouping("year") == 1, "total").when(grouping("month") == 1, "year")
    period = period.when(grouping("day") == 1, "month").otherwise("day")
    measures = {
        "records": total("records"),
        "vessels": count_distinct("vessel_id"),
        "slow_records": total("slow_records"),
        "fast_records": total("fast_records"),
        "speed_avg": mean_speed(),
    }
    return (
        daily.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumns({"year": F.year(day), "month": month(day), "day": dayofmonth(day)})
        .rollup("year", "month", "day")
        .agg(
            period.alias("period"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .filter((col("records") > 0) | (col("period") == "total"))
        .select("period", "year", "month", "day", *measures)
    )


def compute_weekly_profile(positions: DataFrame) -> DataFrame:
    """Compute volume, median speed and 90th-percentile speed for each UTC hour of the week. Monday is weekday 1."""
    ts = col("timestamp")
    speeds_by_hour = positions.select(
        (weekday(utc_date(ts)) + 1).alias("weekday"),
        utc_hour(ts).alias("hour"),
        "vessel_id",
        finite_speed().alias("speed"),
    )
    return compute_volume_and_percentiles(
        speeds_by_hour,
        ["weekday", "hour"],
        "speed",
        {"speed_p50": 0.5, "speed_p90": 0.9},
    )


def compute_density_grid(
    positions: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute volume, mean speed and the compass sector most often reported by moving vessels, per grid cell."""
    sector = when(finite_speed() > SLOW_KNOTS, compass_sector(col("course")))
    binned_positions = positions.withColumns(
        {**cell_columns(cells_per_degree), "sector": sector}
    )
    sector_counts = [
        count_if(col("sector") == n).alias(f"sector_{n}")
        for n in range(COMPASS_SECTORS)
    ]
    sector_totals = array(*[F.sum(f"sector_{n}") for n in range(COMPASS_SECTORS)])
    max_count = array_max(sector_totals)
    return (
        aggregate_by_vessel(binned_positions, ["cell_x", "cell_y"], *sector_counts)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("vessels"),
            mean_speed(),
            when(max_count > 0, array_position(sector_totals, max_count) - 1)
            .cast("int")
            .alias("main_sector"),
        )
    )
