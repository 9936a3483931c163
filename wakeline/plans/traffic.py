"""Query plans for traffic statistics by time, location and ship type."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import anchorages, estimates, registry, traffic, zones
from wakeline.operators.classify import clean_reports, filter_usable_reports
from wakeline.sources.tables import load_reports, load_table


def _load_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reports(load_reports(spark, data_dir))


def _load_usable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_reports(load_reports(spark, data_dir))


def feed_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day of 2018, flagging days when the feed was down or its volume was unusually low."""
    return traffic.detect_outage_days(_load_clean_reports(spark, data_dir), year=2018)


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic volume and speed statistics by day, month and year, with a grand total."""
    return traffic.compute_period_totals(_load_clean_reports(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and p50/p90 speeds by weekday and hour."""
    return traffic.compute_weekly_profile(_load_clean_reports(spark, data_dir))


def traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic density, average speed and prevailing direction per 0.01-degree grid cell."""
    return traffic.compute_density_grid(_load_clean_reports(spark, data_dir))


def zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic counts and speed statistics for each named zone."""
    return zones.summarize_zone_traffic(
        _load_clean_reports(spark, data_dir), load_table(spark, data_dir, "sea_zones")
    )


def anchorage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find berths and anchorages as connected components of grid cells with many stationary reports."""
    return anchorages.find_anchorage_areas(_load_clean_reports(spark, data_dir))


def ship_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly speed statistics by the ship type declared as of each report's timestamp."""
    return registry.summarize_speeds_by_ship_type(
        _load_clean_reports(spark, data_dir),
        load_table(spark, data_dir, "vessel_registry"),
    )


def vessel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vessel, including unregistered vessels and vessels with no reports."""
    return registry.build_vessel_directory(
        _load_usable_reports(spark, data_dir),
        load_table(spark, data_dir, "vessel_registry"),
    )


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active vessels per day, per month and overall."""
    return estimates.estimate_active_vessels(_load_usable_reports(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of speed for each month."""
    return estimates.estimate_speed_quantiles(_load_clean_reports(spark, data_dir))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter grid cells, such as berths, that account for a large share of all reports."""
    return estimates.find_busy_cells(_load_usable_reports(spark, data_dir))
