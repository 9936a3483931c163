"""Joins between vessel registry declarations and position reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
)

from wakeline.functions.aggregates import metric_statistics, record_count
from wakeline.functions.clock import DAY_MS, period_index
from wakeline.functions.ordering import newest_first, nulls_last
from wakeline.functions.quality import finite_speed, has_vessel_id
from wakeline.operators.joins import join_as_of
from wakeline.schema import MONTH_KEYS

UNKNOWN_TYPE = "unknown"


def get_declared_types(registry: DataFrame) -> DataFrame:
    """Return the normalized `ship_type` per `vessel_id` and `since_ts`, taking the minimum if declarations conflict."""
    ship_type = lower(trim("ship_type"))
    return (
        registry.filter(has_vessel_id() & isnotnull("declared_ts") & (ship_type != ""))
        .groupBy("vessel_id", col("declared_ts").alias("since_ts"))
        .agg(F.min(ship_type).alias("ship_type"))
    )


def summarize_speeds_by_ship_type(
    positions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute monthly speed statistics by the ship type declared as of each report's timestamp."""
    speeds = positions.select(
        "vessel_id", "timestamp", *MONTH_KEYS, finite_speed().alias("speed")
    )
    return (
        join_as_of(speeds, get_declared_types(registry), "ship_type")
        .groupBy(
            coalesce("ship_type", lit(UNKNOWN_TYPE)).alias("ship_type"), *MONTH_KEYS
        )
        .agg(record_count(), *metric_statistics("speed"))
    )


def build_vessel_directory(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per registered or reporting vessel, with its latest name and length and its activity period."""
    latest = F.min(
        struct(newest_first("declared_ts"), *nulls_last("vessel_name", "length_m"))
    )
    declarations = registry.filter(has_vessel_id() & isnotnull("declared_ts"))
    latest_declarations = declarations.groupBy("vessel_id").agg(latest.alias("latest"))
    activity = reports.groupBy("vessel_id").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        count_distinct(period_index(col("timestamp"), DAY_MS)).alias("active_days"),
    )
    return latest_declarations.join(activity, "vessel_id", "full").select(
        "vessel_id",
        isnotnull("latest").alias("registered"),
        "latest.vessel_name",
        "latest.length_m",
        "first_ts",
        "last_ts",
        coalesce("active_days", lit(0)).alias("active_days"),
    )
