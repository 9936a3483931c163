"""Predict the minutes until a vessel at sea arrives in port.

The model stores the median time to port for each feature bucket (the `situation` column): a grid cell, a heading bin
and a speed bin. Buckets are defined at several granularities, and each fix uses the finest one with enough training
examples. Training is a grouped aggregation, and the median is used because it minimizes absolute error.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    degrees,
    desc,
    explode,
    floor,
    isnotnull,
    lead,
    lit,
    log2,
    percentile,
    rint,
    when,
    xxhash64,
)

from wakeline.functions.clock import HOUR_MS, MINUTE_MS, elapsed_ms
from wakeline.functions.geo import KMH_PER_KNOT, cell_index, current_fix
from wakeline.functions.quality import SLOW_KNOTS
from wakeline.learning.motion import (
    coalesce_velocity,
    velocity_magnitude_kmh,
    reported_velocity,
    tracked_velocity,
)
from wakeline.operators import tracks
from wakeline.operators.joins import materialize_lookup_table
from wakeline.operators.zones import ZoneIndex, filter_zones_by_kind

HORIZON_MS = 3 * HOUR_MS
_MIN_EXAMPLES = 8


class _Granularity(NamedTuple):
    """Bin resolution for position, heading and speed at one level. Zero disables that feature."""

    cells_per_degree: float
    directions: int
    paces_per_doubling: float


_LEVELS = (
    _Granularity(40, 16, 2),
    _Granularity(20, 8, 1),
    _Granularity(8, 8, 0.5),
    _Granularity(0, 0, 2),
    _Granularity(0, 0, 0),
)


def with_arrivals(points: DataFrame, ports: ZoneIndex) -> DataFrame:
    """Return fixes at sea whose vessel reaches a port within three hours, with `arrival_ts` and `velocity` added."""
    flagged_points = ports.join(points, "left").select(
        *points.columns, isnotnull("zone_id").alias("in_port")
    )
    desc_window = Window.partitionBy(*tracks.SLICE_KEYS).orderBy(desc("timestamp"))
    next_arrival_ts = F.min(when(col("in_port"), col("timestamp"))).over(
        tracks.cumulative_window(desc_window)
    )
    return (
        tracks.partition_into_slices(flagged_points, tracks.MAX_SILENCE_MS, HORIZON_MS)
        .withColumns(
            {
                "arrival_ts": next_arrival_ts,
                "previous": lead(current_fix()).over(desc_window),
            }
        )
        .filter(
            tracks.in_own_slice() & ~col("in_port") & (_remaining_ms() <= HORIZON_MS)
        )
        .withColumn(
            "velocity", coalesce_velocity(reported_velocity(), tracked_velocity())
        )
        .withColumns(
            {
                "knots": velocity_magnitude_kmh(col("velocity")) / KMH_PER_KNOT,
                "turns": _heading_in_turns(col("velocity")),
            }
        )
    )


def _remaining_ms() -> Column:
    return elapsed_ms(col("timestamp"), col("arrival_ts"))


def _heading_in_turns(velocity: Column) -> Column:
    return degrees(atan2(velocity["east"], velocity["north"])) / 360


def _feature_bucket_key(level: int) -> Column:
    granularity = _LEVELS[level]
    knots = col("knots")
    return xxhash64(
        lit(level),
        cell_index(col("lon"), granularity.cells_per_degree),
        cell_index(col("lat"), granularity.cells_per_degree),
        when(
            knots > SLOW_KNOTS, floor(col("turns") * granularity.directions)
        ).otherwise(0),
        floor(log2(knots + 1) * granularity.paces_per_doubling),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Compute the median `minutes` to port per feature bucket from `with_arrivals` rows, dropping sparse buckets."""
    bucket_keys = explode(array(*map(_feature_bucket_key, range(len(_LEVELS))))).alias(
        "situation"
    )
    return (
        examples.select(bucket_keys, (_remaining_ms() / MINUTE_MS).alias("minutes"))
        .groupBy("situation", rint("minutes").alias("minutes"))
        .count()
        .groupBy("situation")
        .agg(
            percentile("minutes", 0.5, col("count")).alias("minutes"),
            F.sum("count").alias("examples"),
        )
        .filter(col("examples") >= _MIN_EXAMPLES)
        .drop("examples")
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `predicted_minutes`, falling back to half the horizon when no bucket matches."""
    medians = materialize_lookup_table(model, "arrival-model")
    prediction_columns = [f"minutes_{level}" for level in range(len(_LEVELS))]
    joined = examples
    for level, prediction_column in enumerate(prediction_columns):
        lookup = medians.toDF(f"situation_{level}", prediction_column)
        joined = joined.join(
            lookup, _feature_bucket_key(level) == col(f"situation_{level}"), "left"
        )
    prediction = coalesce(*prediction_columns, lit(HORIZON_MS / MINUTE_MS / 2))
    return joined.select(*examples.columns, prediction.alias("predicted_minutes"))


def backtest(points: DataFrame, zones: DataFrame, cutoff_ts: int) -> DataFrame:
    """Train on arrivals before the cutoff and predict for fixes at or after it."""
    ports = ZoneIndex(filter_zones_by_kind(zones, "port"))
    ts = col("timestamp")
    model = fit(with_arrivals(points.filter(ts < cutoff_ts), ports))
    holdout = with_arrivals(
        points.filter(ts >= cutoff_ts - tracks.MAX_SILENCE_MS), ports
    ).filter(ts >= cutoff_ts)
    return predict(model, holdout).select(
        "vessel_id", "timestamp", "arrival_ts", "predicted_minutes"
    )
