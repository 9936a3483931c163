"""Query plans for vessel tracks and vessel-to-vessel encounters."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import encounters, seaways, voyages, zones
from wakeline.operators.simplify import simplify
from wakeline.operators.tracks import track_points
from wakeline.sources.tables import load_reports, load_table


def _load_track_points(
    spark: SparkSession, data_dir: str, *movement_cols: str
) -> DataFrame:
    return track_points(load_reports(spark, data_dir), *movement_cols)


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance sailed and time tracked per vessel and day."""
    return voyages.compute_daily_distance(_load_track_points(spark, data_dir))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier positions that pass the range checks but are implausibly far from the vessel's track."""
    return voyages.position_spikes(_load_track_points(spark, data_dir))


def vessel_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vessel's track into trips, splitting on reporting gaps of more than 30 minutes."""
    return voyages.trips(_load_track_points(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mooring and anchoring stops of at least 20 minutes, with their location and duration."""
    return voyages.detect_stops(_load_track_points(spark, data_dir, "speed"))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned five-minute intervals for replay and comparison."""
    return voyages.resample(_load_track_points(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vessel's daily track to the points needed to preserve its shape."""
    return simplify(_load_track_points(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry and exit times of each vessel visit to a port, anchorage or monitored area."""
    return zones.zone_visits(
        _load_track_points(spark, data_dir), load_table(spark, data_dir, "sea_zones")
    )


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passage count and median transit time for each pair of ports."""
    return zones.port_flows(
        _load_track_points(spark, data_dir), load_table(spark, data_dir, "sea_zones")
    )


def sea_distance_to_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each grid cell to the nearest port along observed vessel routes."""
    return seaways.compute_distance_to_port(
        _load_track_points(spark, data_dir), load_table(spark, data_dir, "sea_zones")
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels that came within 300 metres, such as escorts, rendezvous and near misses."""
    return encounters.close_encounters(_load_track_points(spark, data_dir, "speed"))


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels into connected components, where an edge links two vessels that sailed together."""
    return encounters.find_companion_groups(close_encounters(spark, data_dir))
