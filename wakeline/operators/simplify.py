"""Douglas-Peucker simplification of daily tracks.

Spark partitions and sorts fixes by vessel and day, and tasks simplify each vessel-day as one *section*. If a day has
too many fixes for one task, the top levels of the recursion first run as Spark aggregations to split it into smaller
sections. Both code paths compare distances exactly, so they produce the same result.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from wakeline.functions.clock import DAY_MS, period_index
from wakeline.functions.ordering import newest_first
from wakeline.operators.joins import broadcast_if_small, materialize_lookup_table
from wakeline.operators.simplify_task import STEPS_PER_DEGREE, simplify_partition
from wakeline.operators.tracks import (
    is_slice_boundary,
    partition_into_slices,
    with_slice_neighbours,
)
from wakeline.sources.scratch import materialize, materialize_and_measure

# Maximum number of fixes from one track that a task holds in memory.
MAX_SECTION_FIXES = 1_000_000
_DAY = ["vessel_id", "day_no"]


def _simplify_sections(sections: DataFrame, tolerance: int) -> DataFrame:
    """Simplify each `section` of each vessel independently. A section must not span multiple partitions."""
    sorted_sections = sections.sortWithinPartitions("vessel_id", "section", "timestamp")
    return sorted_sections.mapInArrow(
        partial(simplify_partition, tolerance), sections.schema
    ).drop("section")


def _partition_by_vessel_day(points: DataFrame) -> DataFrame:
    return partition_into_slices(
        points.select("vessel_id", "timestamp", "lon", "lat")
    ).withColumnRenamed("slice_no", "section")


def _select_candidate_fixes(points: DataFrame) -> DataFrame:
    """Drop fixes that repeat the previous position, except track endpoints, since ties go to the earlier fix."""
    has_moved = (col("lon") != col("previous.lon")) | (
        col("lat") != col("previous.lat")
    )
    return (
        with_slice_neighbours(partition_into_slices(points))
        .filter(is_slice_boundary() | has_moved)
        .drop("previous", "next")
    )


def _within_segment() -> Column:
    return col("timestamp").between(col("start.timestamp"), col("end.timestamp"))


def _with_farthest_fix(
    fixes: DataFrame, segments: DataFrame, tolerance: int
) -> DataFrame:
    """Return each segment's number of `fixes`, its `farthest` fix and whether that exceeds `tolerance` (`bends`)."""
    decimal_type = "decimal(16, 0)"
    px, py, dx, dy = (
        col(other)[axis] - col("start")[axis]
        for other in ("point", "end")
        for axis in "xy"
    )
    length_sq = dx * dx + dy * dy
    dot = px * dx + py * dy
    cross = (px * dy - py * dx).cast(decimal_type)
    scale = greatest(length_sq, lit(1)).cast(decimal_type)
    endpoint_sq = when(dot <= 0, px * px + py * py).otherwise(
        (px - dx) * (px - dx) + (py - dy) * (py - dy)
    )
    distance = when((dot > 0) & (dot < length_sq), cross * cross).otherwise(
        endpoint_sq.cast(decimal_type) * scale
    )
    return (
        fixes.join(broadcast_if_small(segments), _DAY)
        .filter(_within_segment())
        .withColumn("distance", distance)
        .groupBy(*_DAY, "start", "end")
        .agg(
            count("*").alias("fixes"),
            max_by("point", struct("distance", newest_first("timestamp"))).alias(
                "farthest"
            ),
            bool_or(col("distance") > scale * tolerance**2).alias("bends"),
        )
    )


def _split_into_sections(daily_tracks: DataFrame, tolerance: int) -> DataFrame:
    """Split long tracks at their farthest fixes until every `section` fits in a task or reduces to its endpoints."""
    grid_coords = [
        F.round(col(name) * STEPS_PER_DEGREE).cast("bigint") for name in ("lon", "lat")
    ]
    point = struct("timestamp", grid_coords[0].alias("x"), grid_coords[1].alias("y"))
    fixes = materialize(daily_tracks.withColumn("point", point), "long-tracks")
    farthest = col("farthest")
    subsegments = [
        struct("start", farthest.alias("end")),
        struct(farthest.alias("start"), "end"),
    ]
    needs_split = col("bends") & (col("fixes") > MAX_SECTION_FIXES)

    segments = fixes.groupBy(*_DAY).agg(
        F.min("point").alias("start"), F.max("point").alias("end")
    )
    completed = []
    while True:
        segment_stats = _with_farthest_fix(fixes, segments, tolerance)
        segment_stats, metrics = materialize_and_measure(
            segment_stats, "segments", to_split=count_if(needs_split)
        )
        completed.append(segment_stats.filter(~needs_split))
        if not metrics["to_split"]:
            break
        segments = segment_stats.filter(needs_split).select(
            *_DAY, inline(array(*subsegments))
        )

    is_endpoint = col("timestamp").isin(col("start.timestamp"), col("end.timestamp"))
    return (
        fixes.join(
            materialize_lookup_table(reduce(DataFrame.union, completed), "sections"),
            _DAY,
        )
        .filter(is_endpoint | (col("bends") & _within_segment()))
        .select(
            "vessel_id",
            "timestamp",
            "lon",
            "lat",
            col("start.timestamp").alias("section"),
        )
        .repartition("vessel_id", "section")
    )


def simplify(points: DataFrame, tolerance: int = 50) -> DataFrame:
    """Simplify each vessel's daily track to within `tolerance` grid steps (about one metre each)."""
    daily_points = points.withColumn("day_no", period_index(col("timestamp"), DAY_MS))
    oversized_days = (
        daily_points.groupBy(*_DAY).count().filter(col("count") > MAX_SECTION_FIXES)
    )
    if oversized_days.isEmpty():
        return _simplify_sections(_partition_by_vessel_day(points), tolerance)

    oversized_days = materialize_lookup_table(oversized_days, "long-days")
    unsplit_tracks = _partition_by_vessel_day(
        daily_points.join(oversized_days, _DAY, "left_anti")
    )
    split_tracks = _split_into_sections(
        _select_candidate_fixes(daily_points.join(oversized_days, _DAY, "left_semi")),
        tolerance,
    )
    # Deduplicate because adjacent sections both retain their shared endpoint.
    return _simplify_sections(unsplit_tracks, tolerance).unionByName(
        _simplify_sections(split_tracks, tolerance).distinct()
    )
