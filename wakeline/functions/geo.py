"""Distances, speeds and grid cells. A point is a struct with `lon` and `lat`; a position fix also has a `timestamp`."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
)

from wakeline.functions.clock import HOUR_MS, elapsed_ms

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KMH_PER_KNOT = 1.852
# Maximum plausible vessel speed. A higher implied speed between fixes indicates a bad position.
MAX_KMH = 110.0
COMPASS_SECTORS = 8


def place(lon: Column, lat: Column) -> Column:
    """Build a point struct from longitude and latitude."""
    return struct(lon.alias("lon"), lat.alias("lat"))


def current_fix() -> Column:
    """Build a position fix struct from the current row's timestamp and coordinates."""
    return struct("timestamp", "lon", "lat")


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = sin(radians(b["lat"] - a["lat"]) / 2)
    lon_term = sin(radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term * lon_term
    )
    # For antipodal points, rounding error can push the sum slightly above 1, making the arcsine NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def implied_kmh(start: Column, end: Column) -> Column:
    """Compute the implied speed in km/h from one position fix to a later one."""
    return try_divide(
        distance_km(start, end),
        elapsed_ms(start["timestamp"], end["timestamp"]) / HOUR_MS,
    )


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range -180..180."""
    return pmod(degrees + 180.0, lit(360.0)) - 180.0


def offset_km(origin: Column, target: Column) -> tuple[Column, Column]:
    """Return the east and north offsets in km from `origin` to a nearby point."""
    east_km = (
        wrap_longitude(target["lon"] - origin["lon"])
        * KM_PER_DEGREE
        * cos(radians(origin["lat"]))
    )
    return east_km, (target["lat"] - origin["lat"]) * KM_PER_DEGREE


def moved(origin: Column, east_km: Column, north_km: Column) -> Column:
    """Translate `origin` by small east and north offsets, wrapping longitude and clamping latitude."""
    km_per_degree_lon = KM_PER_DEGREE * greatest(cos(radians(origin["lat"])), lit(1e-6))
    lon = wrap_longitude(origin["lon"] + east_km / km_per_degree_lon)
    return place(lon, clamp(origin["lat"] + north_km / KM_PER_DEGREE, -90.0, 90.0))


def bearing(origin: Column, target: Column) -> Column:
    """Return the bearing from `origin` to a nearby point, in degrees clockwise from north."""
    return pmod(F.degrees(atan2(*offset_km(origin, target))), lit(360.0))


def compass_sector(degrees: Column) -> Column:
    """Map a bearing of 0 to 360 degrees to one of eight compass sectors, numbered 0 to 7."""
    return (floor(degrees / (360 / COMPASS_SECTORS)) % COMPASS_SECTORS).cast("int")


def cell_index(degrees: Column, cells_per_degree: float) -> Column:
    """Return the grid column or row index of a coordinate."""
    return floor(degrees * float(cells_per_degree)).cast("int")


def cell_columns(cells_per_degree: float) -> dict[str, Column]:
    """Derive the `cell_x` and `cell_y` grid indices from `lon` and `lat`."""
    return {
        "cell_x": cell_index(col("lon"), cells_per_degree),
        "cell_y": cell_index(col("lat"), cells_per_degree),
    }


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the given bounds. Null maps to `low` and NaN maps to `high`."""
    return least(greatest(value, lit(low)), lit(high))
