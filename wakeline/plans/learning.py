"""Models trained on historical data and evaluated on later, held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.clock import epoch_ms
from wakeline.learning import arrival, forecast, routes, speed, vessels
from wakeline.operators.classify import filter_usable_reports
from wakeline.operators.tracks import to_fixes, track_points
from wakeline.sources.tables import load_reports, load_table

# Reports and ship type labels at or after their respective cutoffs are held out from training.
REPORT_CUTOFF_TS = epoch_ms(2018, 10)
LABEL_CUTOFF_TS = epoch_ms(2018)


def classify_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's type from its movement, to impute missing types and validate declared ones."""
    reports = filter_usable_reports(load_reports(spark, data_dir))
    registry = load_table(spark, data_dir, "vessel_registry")
    return vessels.classify_ship_types(reports, registry, LABEL_CUTOFF_TS)


def cluster_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vessels into five behaviour groups by speed profile."""
    return vessels.cluster_by_speed_profile(
        vessels.speed_profiles(to_fixes(load_reports(spark, data_dir), "speed"))
    )


def forecast_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the vessel's position about ten minutes after each held-out fix."""
    return forecast.backtest(
        track_points(load_reports(spark, data_dir), "speed", "course"), REPORT_CUTOFF_TS
    )


def estimate_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict speed from track geometry for fixes with a missing speed and for held-out fixes."""
    return speed.estimate_speeds(
        track_points(load_reports(spark, data_dir), "speed"), REPORT_CUTOFF_TS
    )


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out fixes, flagging speeds that deviate from the historical baseline for their location."""
    fixes = to_fixes(load_reports(spark, data_dir), "speed")
    is_train = col("timestamp") < REPORT_CUTOFF_TS
    return speed.flag_anomalies(
        fixes.filter(~is_train), speed.speed_norms(fixes.filter(is_train))
    )


def predict_port_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the minutes to port for each held-out fix that was followed by an arrival within three hours."""
    points = track_points(load_reports(spark, data_dir), "speed", "course")
    return arrival.backtest(
        points, load_table(spark, data_dir, "sea_zones"), REPORT_CUTOFF_TS
    )


def discover_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster whole trips by shape to find the area's common routes, each with a representative polyline."""
    return routes.discover_routes(
        routes.resample_trips(track_points(load_reports(spark, data_dir)))
    )


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by how much their path, speed and departure hour deviate from normal traffic."""
    return routes.unusual_trips(
        routes.resample_trips(track_points(load_reports(spark, data_dir)))
    )
