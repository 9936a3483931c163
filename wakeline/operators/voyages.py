"""Per-vessel track analytics: distances, trips, stops, position outliers and fixed-interval resampling.

Every function takes the output of `tracks.track_points`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    when,
)

from wakeline.functions.aggregates import total
from wakeline.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    elapsed_ms,
    period_index,
    period_start,
    utc_date,
)
from wakeline.functions.geo import MAX_KMH, distance_km, implied_kmh, current_fix
from wakeline.functions.quality import SLOW_KNOTS
from wakeline.operators import tracks


def compute_daily_distance(points: DataFrame) -> DataFrame:
    """Compute distance sailed and time tracked per vessel and day, excluding reporting gaps and legs over `MAX_KMH`."""
    previous = col("previous")
    leg_km = col("leg_km")
    leg_ms = col("leg_ms")
    legs = tracks.with_previous(points).withColumns(
        {
            "leg_km": distance_km(previous, current_fix()),
            "leg_ms": col("timestamp") - previous["timestamp"],
        }
    )
    is_valid_leg = leg_km / (leg_ms / HOUR_MS) <= MAX_KMH
    return (
        legs.groupBy(
            "vessel_id", period_index(col("timestamp"), DAY_MS).alias("day_no")
        )
        .agg(
            utc_date(F.min("timestamp")).alias("event_date"),
            count("*").alias("fixes"),
            count_if(is_valid_leg).alias("legs"),
            total(leg_km, is_valid_leg).alias("distance_km"),
            total(leg_ms, is_valid_leg).alias("tracked_ms"),
        )
        .drop("day_no")
    )


def position_spikes(points: DataFrame) -> DataFrame:
    """Return fixes whose implied speeds from the previous fix and to the next fix both exceed `MAX_KMH`."""
    speeds = {
        "kmh_in": implied_kmh(col("previous"), current_fix()),
        "kmh_out": implied_kmh(current_fix(), col("next")),
    }
    is_spike = (speeds["kmh_in"] > MAX_KMH) & (speeds["kmh_out"] > MAX_KMH)
    candidates = tracks.with_slice_neighbours(
        tracks.partition_into_slices(points)
    ).filter(tracks.is_slice_boundary() | is_spike)
    return (
        tracks.fill_cross_slice_neighbours(candidates)
        .filter(is_spike)
        .withColumns(speeds)
        .select("vessel_id", "timestamp", "lon", "lat", *speeds)
    )


def trips(points: DataFrame) -> DataFrame:
    """Sessionize each track into trips at long reporting gaps and summarize each trip.

    The gap between trips limits a vessel to 48 trips a day, so numbering them in one window per vessel is safe.
    """
    trip_no = (
        row_number()
        .over(Window.partitionBy("vessel_id").orderBy("start_ts"))
        .cast("bigint")
    )
    summary_cols = (
        "start_ts",
        "end_ts",
        "fixes",
        "start_lon",
        "start_lat",
        "end_lon",
        "end_lat",
    )
    fixes = tracks.with_slice_neighbours(tracks.partition_into_slices(points))
    return tracks.runs(fixes).select(
        "vessel_id", trip_no.alias("trip_no"), *summary_cols
    )


def detect_stops(points: DataFrame, min_duration_ms: int = 20 * MINUTE_MS) -> DataFrame:
    """Return the time range and location of each stop. Fixes with a null speed are ignored and do not end a stop."""
    is_slow = col("speed") <= SLOW_KNOTS
    fixes = tracks.with_slice_neighbours(
        tracks.partition_into_slices(points).filter(isnotnull("speed"))
    )
    slow_fixes = fixes.withColumn(
        "was_slow", lag(is_slow).over(tracks.slice_window())
    ).filter(is_slow)
    return (
        tracks.runs(slow_fixes, follows_member=col("was_slow"))
        .filter(elapsed_ms(col("start_ts"), col("end_ts")) >= min_duration_ms)
        .select("vessel_id", "start_ts", "end_ts", "fixes", "lon", "lat")
    )


def resample(points: DataFrame, interval_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Resample each track at a fixed interval using linear interpolation. Long reporting gaps are not filled."""
    ts = col("timestamp")
    previous = col("previous")
    tick_ts = col("tick_ts")
    # Each fix generates the ticks in (previous timestamp, timestamp]. After a gap, only its own timestamp is eligible.
    range_start_ts = coalesce(previous["timestamp"] + 1, ts)
    last_tick = period_start(ts, interval_ms)
    ticks = when(
        last_tick >= range_start_ts,
        sequence(last_tick, range_start_ts, lit(-interval_ms)),
    )
    fraction = (tick_ts - previous["timestamp"]) / (ts - previous["timestamp"])
    coordinates = [
        when(tick_ts == ts, col(axis))
        .otherwise(previous[axis] + (col(axis) - previous[axis]) * fraction)
        .alias(axis)
        for axis in ("lon", "lat")
    ]
    return (
        tracks.with_previous(points)
        .withColumn("tick_ts", explode(ticks))
        .select(
            "vessel_id", tick_ts, *coordinates, (tick_ts != ts).alias("interpolated")
        )
    )
