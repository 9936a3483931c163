"""Operators on sea zones (named bounding boxes): spatial joins, zone visits and port-to-port passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence

from wakeline.functions.aggregates import total
from wakeline.functions.clock import HOUR_MS, MINUTE_MS
from wakeline.functions.geo import cell_index, clamp
from wakeline.operators import tracks
from wakeline.operators.joins import broadcast_within_limit, estimate_row_bytes
from wakeline.operators.ranking import compute_volume_and_percentiles
from wakeline.operators.traffic import mean_speed, aggregate_by_vessel

BOUNDS = ("min_lon", "max_lon", "min_lat", "max_lat")
# Candidate index resolutions in cells per degree, from finest to coarsest.
_RESOLUTIONS = (64, 16, 4, 1, 1 / 4, 1 / 16, 1 / 64, 1 / 256)
_SMALL_INDEX_ROWS = 20_000
_CELLS_PER_ZONE = 8


def is_inside_zone(lon: Column, lat: Column) -> Column:
    """Return whether a position is within the bounding box of the row's zone, bounds inclusive."""
    return lon.between(col("min_lon"), col("max_lon")) & lat.between(
        col("min_lat"), col("max_lat")
    )


def filter_zones_by_kind(zones: DataFrame, *kinds: str) -> DataFrame:
    """Return the zones of the given kinds."""
    return zones.filter(col("kind").isin(*kinds))


def _cell_span(axis: str, resolution: float) -> list[Column]:
    limit = {"lon": 180.0, "lat": 90.0}[axis]
    return [
        cell_index(clamp(col(f"{bound}_{axis}"), -limit, limit), resolution)
        for bound in ("min", "max")
    ]


def _cell_count(resolution: float) -> Column:
    (west, east), (south, north) = _cell_span("lon", resolution), _cell_span(
        "lat", resolution
    )
    return (east - west + 1).cast("bigint") * (north - south + 1)


def _cell_key(x: Column, y: Column) -> Column:
    return x.cast("bigint") * 2**16 + y


class ZoneIndex:
    """Spatial index of zones by the grid cells they cover, which turns a containment test into an equi-join.

    Uses the finest resolution that keeps the index small or close to the size of the zone table. The index is
    broadcast if its measured size allows; otherwise a shuffle join is used.
    """

    def __init__(self, zones: DataFrame, *columns: str):
        """Index `zones`, retaining `zone_id`, the bounds and any additional `columns`."""
        zones = zones.select("zone_id", *BOUNDS, *columns).filter(
            "min_lon <= max_lon AND min_lat <= max_lat"
        )
        measures = [
            count("*"),
            F.max(estimate_row_bytes(zones)),
            *[total(_cell_count(r)) for r in _RESOLUTIONS],
        ]
        zone_count, max_row_bytes, *index_row_counts = zones.agg(*measures).first()
        max_rows = max(_SMALL_INDEX_ROWS, _CELLS_PER_ZONE * zone_count)
        self._resolution, row_count = next(
            (r, n) for r, n in zip(_RESOLUTIONS, index_row_counts) if n <= max_rows
        )

        cells = (
            zones.withColumn(
                "x", explode(sequence(*_cell_span("lon", self._resolution)))
            )
            .withColumn("y", explode(sequence(*_cell_span("lat", self._resolution))))
            .select(*zones.columns, _cell_key(col("x"), col("y")).alias("zone_cell"))
        )
        self._cells = broadcast_within_limit(cells, row_count * (max_row_bytes or 0))

    def join(self, positions: DataFrame, how: str = "inner") -> DataFrame:
        """Join each position to every zone that contains it. Requires valid coordinates; supports streaming input."""
        lon, lat = col("lon"), col("lat")
        join_key = _cell_key(
            cell_index(lon, self._resolution), cell_index(lat, self._resolution)
        )
        return positions.join(
            self._cells, (join_key == col("zone_cell")) & is_inside_zone(lon, lat), how
        ).drop("zone_cell")


def summarize_zone_traffic(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute volume and speed metrics per zone, including empty zones. A position counts in each containing zone."""
    traffic = (
        aggregate_by_vessel(ZoneIndex(zones).join(positions), ["zone_id"])
        .groupBy("zone_id")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("vessels"),
            F.sum("slow_records").alias("slow_records"),
            mean_speed(),
            F.max("speed_max").alias("speed_max"),
        )
    )
    zone_summary = zones.select("zone_id", "zone_name").join(traffic, "zone_id", "left")
    return zone_summary.fillna(0, ["records", "vessels", "slow_records"])


def zone_visits(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the entry and exit times of each zone visit. One fix outside the zone or a long reporting gap ends it."""
    zone_fixes = ZoneIndex(zones).join(
        tracks.with_slice_neighbours(tracks.partition_into_slices(points))
    )
    was_inside = is_inside_zone(col("previous.lon"), col("previous.lat"))
    return tracks.runs(zone_fixes, ["zone_id"], was_inside).select(
        "zone_id",
        "vessel_id",
        col("start_ts").alias("enter_ts"),
        col("end_ts").alias("leave_ts"),
        "fixes",
    )


def find_port_passages(
    points: DataFrame, zones: DataFrame, max_duration_ms: int = 12 * HOUR_MS
) -> DataFrame:
    """Return each change of port between a vessel's consecutive in-port fixes, with the elapsed `minutes`.

    Where ports overlap, a fix is assigned to the one with the smallest id.
    """
    port_matches = ZoneIndex(filter_zones_by_kind(zones, "port")).join(
        tracks.partition_into_slices(points)
    )
    port_fixes = port_matches.groupBy(*tracks.SLICE_KEYS, "timestamp").agg(
        F.min("zone_id").alias("zone_id")
    )
    is_port_change = col("previous.zone_id") != col("zone_id")
    fixes_with_neighbours = tracks.with_slice_neighbours(
        port_fixes, ("timestamp", "zone_id")
    )
    return (
        tracks.fill_cross_slice_neighbours(
            fixes_with_neighbours.filter(tracks.is_slice_boundary() | is_port_change)
        )
        .filter(is_port_change & (tracks.since_previous_ms() <= max_duration_ms))
        .select(
            col("previous.zone_id").alias("from_zone_id"),
            col("zone_id").alias("to_zone_id"),
            "vessel_id",
            (tracks.since_previous_ms() / MINUTE_MS).alias("minutes"),
        )
    )


def port_flows(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the passage count, vessel count and exact median sailing time per origin-destination port pair."""
    keys = ["from_zone_id", "to_zone_id"]
    flows = compute_volume_and_percentiles(
        find_port_passages(points, zones), keys, "minutes", {"median_minutes": 0.5}
    )
    return flows.withColumnRenamed("records", "passages")
