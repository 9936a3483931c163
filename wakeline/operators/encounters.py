"""Detect close encounters between vessels and group vessels with repeated encounters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    radians,
    sequence,
    shiftleft,
    signum,
    sin,
)

from wakeline.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    period_index,
    period_start,
    utc_date,
)
from wakeline.functions.geo import EARTH_RADIUS_KM, distance_km, place
from wakeline.functions.quality import SLOW_KNOTS
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import materialize_lookup_table
from wakeline.operators.tracks import SLICE_KEYS, partition_into_slices

_AXES = ("x", "y", "z")
_CUBE_MINUTE = ["minute_ts", *_AXES]
# Grid cube edge, as a multiple of the encounter distance. Larger cubes mean less replication but more candidate pairs.
_CUBE_EDGE = 4

# Dense cubes are detected from a sample of the points, and split into blocks of roughly a thousand vessels.
CROWD_SAMPLE_SHARE = 0.01
SAMPLED_VESSELS_PER_BLOCK = 10


def _first_moving_fix_per_minute(points: DataFrame) -> DataFrame:
    """Return the position of each vessel's earliest moving fix in each minute."""
    return (
        partition_into_slices(points)
        .filter(col("speed") > SLOW_KNOTS)
        .groupBy(
            *SLICE_KEYS, period_start(col("timestamp"), MINUTE_MS).alias("minute_ts")
        )
        .agg(
            min_by("lon", "timestamp").alias("lon"),
            min_by("lat", "timestamp").alias("lat"),
        )
        .drop("slice_no")
    )


def _cartesian_coordinates_m() -> list[Column]:
    lon = radians("lon")
    lat = radians("lat")
    radius = EARTH_RADIUS_KM * 1000
    return [
        radius * cos(lat) * cos(lon),
        radius * cos(lat) * sin(lon),
        radius * sin(lat),
    ]


def _assign_grid_cubes(positions: DataFrame, distance_m: float) -> DataFrame:
    """Assign each position to a 3D grid cube, replicating it to the next on each axis where it is near the upper face.

    Two positions within `distance_m` then both appear in the cube that has the greater of their indexes on each axis.
    `lent` is a bitmask of the axes along which a row was replicated; only in that cube do the two masks share no bit.
    Unlike a lat/lon grid, cubes need no special handling at the poles or the antimeridian.
    """
    buffer_m = distance_m + 1.0
    edge_m = _CUBE_EDGE * buffer_m
    gridded = positions.withColumns(
        dict(zip(_AXES, _cartesian_coordinates_m()))
    ).withColumn("lent", lit(0))
    for bit, axis in enumerate(_AXES):
        first_cube, last_cube = (
            floor((col(axis) + offset_m) / edge_m).cast("int")
            for offset_m in (0.0, buffer_m)
        )
        gridded = (
            gridded.select(
                "*", posexplode(sequence(first_cube, last_cube)).alias("step", "cube")
            )
            .withColumns(
                {axis: col("cube"), "lent": col("lent") + shiftleft("step", bit)}
            )
            .drop("step", "cube")
        )
    return gridded


def _crowds(points: DataFrame, distance_m: float) -> DataFrame:
    """Find (cube, minute) keys with too many vessels for one task, and the number of `blocks` to split each into."""
    moving_sample = points.filter(col("speed") > SLOW_KNOTS).sample(
        CROWD_SAMPLE_SHARE, seed=0
    )
    return (
        _assign_grid_cubes(
            moving_sample.withColumn(
                "minute_ts", period_start(col("timestamp"), MINUTE_MS)
            ),
            distance_m,
        )
        .groupBy(*_CUBE_MINUTE)
        .agg(
            ceil(count_distinct("vessel_id") / SAMPLED_VESSELS_PER_BLOCK)
            .cast("int")
            .alias("blocks")
        )
        .filter(col("blocks") > 1)
    )


def _with_block_pairs(gridded: DataFrame, dense_cubes: DataFrame) -> DataFrame:
    """Salt the self-join by replicating each position once per `pairing` of its block with a block of its cube.

    Cubes that are not dense have a single block. `side` is 0 when a block is paired with itself, and otherwise 1 for
    one of the two blocks and -1 for the other.
    """
    num_blocks = coalesce("blocks", lit(1))
    partner_block = col("partner")
    block = pmod(F.hash("vessel_id"), num_blocks)
    return (
        gridded.join(
            materialize_lookup_table(dense_cubes, "crowds"), _CUBE_MINUTE, "left"
        )
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *gridded.columns,
            (
                least(block, partner_block).cast("bigint") * num_blocks
                + greatest(block, partner_block)
            ).alias("pairing"),
            signum(block - partner_block).cast("int").alias("side"),
        )
    )


def find_encounters(points: DataFrame, distance_m: float) -> DataFrame:
    """Return exactly one row per minute for each pair of vessels within `distance_m`, with their distance in `metres`.

    Only positions that share a cube are compared, so the work stays within a constant factor of the encounters found.
    """
    salted = _with_block_pairs(
        _assign_grid_cubes(_first_moving_fix_per_minute(points), distance_m),
        _crowds(points, distance_m),
    )
    a, b = (place(col(f"{alias}.lon"), col(f"{alias}.lat")) for alias in "ab")
    is_canonical_pair = (col("a.lent").bitwiseAND(col("b.lent")) == 0) & (
        col("a.side") + col("b.side") == 0
    )
    return (
        salted.alias("a")
        .join(salted.alias("b").hint("merge"), [*_CUBE_MINUTE, "pairing"])
        .filter(is_canonical_pair & (col("a.vessel_id") < col("b.vessel_id")))
        .select(
            col("a.vessel_id").alias("vessel_a"),
            col("b.vessel_id").alias("vessel_b"),
            "minute_ts",
            (distance_km(a, b) * 1000).alias("metres"),
        )
        .filter(col("metres") <= distance_m)
    )


def close_encounters(points: DataFrame, distance_m: float = 300.0) -> DataFrame:
    """Summarize encounters per pair of moving vessels and day: minutes in range, first minute and minimum distance."""
    return (
        find_encounters(points, distance_m)
        .groupBy(
            "vessel_a",
            "vessel_b",
            period_index(col("minute_ts"), DAY_MS).alias("day_no"),
        )
        .agg(
            utc_date(F.min("minute_ts")).alias("event_date"),
            count("*").alias("close_minutes"),
            F.min("minute_ts").alias("first_minute_ts"),
            F.min("metres").alias("closest_m"),
        )
        .drop("day_no")
    )


def find_companion_groups(encounters: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Group vessels linked, directly or transitively, by at least `min_minutes` of encounters in one day."""
    pairs = encounters.filter(col("close_minutes") >= min_minutes).select(
        "vessel_a", "vessel_b"
    )
    return connected_components(pairs).toDF(
        "vessel_id", "companions", "group_id", "group_size"
    )
