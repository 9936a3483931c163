"""Vessel velocity estimates at each fix, using only data reported up to that time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.functions.clock import HOUR_MS
from wakeline.functions.geo import KMH_PER_KNOT, MAX_KMH, offset_km, current_fix
from wakeline.operators.tracks import MAX_SILENCE_MS, since_previous_ms


def velocity(east_kmh: Column, north_kmh: Column) -> Column:
    """Build a velocity struct from its east and north components."""
    return struct(east_kmh.alias("east"), north_kmh.alias("north"))


def velocity_magnitude_kmh(vector: Column) -> Column:
    """Return the magnitude of a velocity vector in km/h."""
    return sqrt(vector["east"] * vector["east"] + vector["north"] * vector["north"])


def reported_velocity() -> Column:
    """Return the velocity from `speed` and `course`, or null if either is missing or the speed exceeds `MAX_KMH`."""
    speed_kmh = col("speed") * KMH_PER_KNOT
    course = radians("course")
    reported = velocity(speed_kmh * sin(course), speed_kmh * cos(course))
    return when((speed_kmh <= MAX_KMH) & course.isNotNull(), reported)


def tracked_velocity() -> Column:
    """Return the velocity since the `previous` fix, or null after a reporting gap or if it exceeds `MAX_KMH`."""
    hours = since_previous_ms() / HOUR_MS
    observed = velocity(
        *[try_divide(km, hours) for km in offset_km(col("previous"), current_fix())]
    )
    return when(
        (since_previous_ms() <= MAX_SILENCE_MS)
        & (velocity_magnitude_kmh(observed) <= MAX_KMH),
        observed,
    )


def coalesce_velocity(*velocities: Column) -> Column:
    """Return the first non-null velocity, or zero velocity if all are null."""
    return coalesce(*velocities, velocity(lit(0.0), lit(0.0)))
