"""Skew-resistant window operations over vessel tracks that never process a whole track in one task.

A *point* is the timestamp, position and selected movement columns of a usable report. A *fix* is a point deduplicated
by vessel and timestamp, keeping the smallest row. A single ferry can send a large share of all reports, so windows are
partitioned by track *slice*: one UTC day, or one hour (at most 3.6 million fixes) for a hot-key vessel.
Slice boundaries are handled in one of two ways: nearby fixes are replicated into adjacent slices as overlap rows
(`partition_into_slices`), or the few boundary rows of all slices are processed in a second, small window
(`fill_cross_slice_neighbours`, `runs`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    median,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from wakeline.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    elapsed_ms,
    period_index,
    period_start,
)
from wakeline.functions.ordering import nulls_last
from wakeline.functions.quality import finite_speed, sanitized_movement_columns
from wakeline.operators.classify import filter_usable_reports
from wakeline.operators.floods import is_hot_key
from wakeline.operators.partitioning import repartition_by_row_count
from wakeline.schema import VESSEL_TIME_KEYS

# A vessel is no longer considered tracked when a reporting gap exceeds this duration.
MAX_SILENCE_MS = 30 * MINUTE_MS
# A vessel is a hot key if it has about this many reports on any day (more than one every two seconds).
BUSY_DAY_REPORTS = 50_000
SLICE_KEYS = ("vessel_id", "slice_no")
TIME_AND_PLACE = ("timestamp", "lon", "lat")


def _select_points(reports: DataFrame, movement_cols: Sequence[str]) -> DataFrame:
    sanitized = {**sanitized_movement_columns(), "speed": finite_speed()}
    movement_exprs = [sanitized[name].alias(name) for name in movement_cols]
    return filter_usable_reports(reports).select(
        "vessel_id", *TIME_AND_PLACE, *movement_exprs
    )


def _min_row_per_key(points: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the smallest row ordered by the remaining columns with nulls last."""
    min_row = F.min(
        struct(*nulls_last(*[name for name in points.columns if name not in keys]))
    )
    columns = [name if name in keys else f"smallest.{name}" for name in points.columns]
    return points.groupBy(*keys).agg(min_row.alias("smallest")).select(*columns)


def to_fixes(reports: DataFrame, *movement_cols: str) -> DataFrame:
    """Deduplicate usable reports into unordered fixes with the given `movement_cols`. Invalid values become null."""
    return _min_row_per_key(_select_points(reports, movement_cols), *VESSEL_TIME_KEYS)


def track_points(reports: DataFrame, *movement_cols: str) -> DataFrame:
    """Build the input for track operators: the `to_fixes` columns plus `slice_ms`, the vessel's slice duration.

    Only hot-key vessels are deduplicated here. `partition_into_slices` deduplicates the rest during the sort it
    already requires, which saves a shuffle.
    """
    points = _select_points(reports, movement_cols)
    is_hot = is_hot_key(
        points,
        ["vessel_id"],
        BUSY_DAY_REPORTS,
        within=period_index(col("timestamp"), DAY_MS),
    )
    hot_fixes = _min_row_per_key(points.filter(is_hot), *VESSEL_TIME_KEYS).withColumn(
        "slice_ms", lit(HOUR_MS)
    )
    return (
        points.filter(~is_hot)
        .withColumn("slice_ms", lit(DAY_MS))
        .unionByName(hot_fixes)
    )


def _median_per_period(fixes: DataFrame, period_ms: int) -> DataFrame:
    ts = col("timestamp")
    keys = [name for name in (*SLICE_KEYS, "is_lent") if name in fixes.columns]
    median_ts = F.min(period_start(ts, period_ms)) + floor(
        median(pmod(ts, lit(period_ms)))
    )
    medians = [
        median_ts.alias("timestamp"),
        median("lon").alias("lon"),
        median("lat").alias("lat"),
    ]
    return (
        fixes.groupBy(*keys, period_start(ts, period_ms).alias("period"))
        .agg(*medians)
        .drop("period")
    )


def partition_into_slices(
    points: DataFrame, back_ms: int = 0, ahead_ms: int = 0, every_ms: int = 0
) -> DataFrame:
    """Return fixes partitioned by vessel and `slice_no` and sorted by time, so slice windows need no further shuffle.

    Slices default to one day if `slice_ms` is absent. Each fix is replicated, flagged `is_lent`, into any other slice
    whose lookback (`back_ms`) or lookahead (`ahead_ms`) covers it. If `every_ms` is set, fixes are downsampled to one
    per period, using the median timestamp and position.
    """
    ts = col("timestamp")
    slice_ms = col("slice_ms") if "slice_ms" in points.columns else DAY_MS
    own_slice = period_index(ts, slice_ms)
    if back_ms or ahead_ms:
        slice_range = sequence(
            period_index(ts - float(ahead_ms), slice_ms),
            period_index(ts + float(back_ms), slice_ms),
        )
        sliced = points.withColumn("slice_no", explode(slice_range)).withColumn(
            "is_lent", col("slice_no") != own_slice
        )
    else:
        sliced = points.withColumn("slice_no", own_slice)
    fixes = _min_row_per_key(
        repartition_by_row_count(sliced.drop("slice_ms"), *SLICE_KEYS),
        *SLICE_KEYS,
        "timestamp",
    )
    return _median_per_period(fixes, every_ms) if every_ms else fixes


def slice_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by vessel, slice and `keys`, ordered by timestamp."""
    return Window.partitionBy(*SLICE_KEYS, *keys).orderBy("timestamp")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Restrict an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def in_own_slice() -> Column:
    """Return a predicate that excludes overlap rows. Apply it after the window functions."""
    return ~col("is_lent")


def since_previous_ms() -> Column:
    """Return the milliseconds elapsed since the `previous` fix."""
    return elapsed_ms(col("previous.timestamp"), col("timestamp"))


def with_slice_neighbours(
    sliced: DataFrame, fields: Sequence[str] = TIME_AND_PLACE
) -> DataFrame:
    """Add `previous` and `next` structs with the `fields` of the adjacent fixes; null at slice boundaries."""
    fix, window = struct(*fields), slice_window()
    return sliced.withColumns(
        {"previous": lag(fix).over(window), "next": lead(fix).over(window)}
    )


def _neighbour_if_within(neighbour_col: str, max_gap_ms: int) -> Column:
    gap_ms = F.abs(elapsed_ms(col(neighbour_col)["timestamp"], col("timestamp")))
    return when(gap_ms <= max_gap_ms, col(neighbour_col))


def with_neighbours(points: DataFrame, max_gap_ms: int = MAX_SILENCE_MS) -> DataFrame:
    """Return each fix with its vessel's `previous` and `next` fix, or null if there is none within `max_gap_ms`."""
    fixes = with_slice_neighbours(
        partition_into_slices(points, max_gap_ms, max_gap_ms)
    ).filter(in_own_slice())
    return fixes.withColumns(
        {name: _neighbour_if_within(name, max_gap_ms) for name in ("previous", "next")}
    )


def with_previous(
    points: DataFrame, max_gap_ms: int = MAX_SILENCE_MS, every_ms: int = 0
) -> DataFrame:
    """Return each fix with its vessel's `previous` fix, or null if there is none within `max_gap_ms`."""
    fixes = with_slice_neighbours(
        partition_into_slices(points, back_ms=max_gap_ms, every_ms=every_ms)
    ).filter(in_own_slice())
    return fixes.withColumn(
        "previous", _neighbour_if_within("previous", max_gap_ms)
    ).drop("next")


def is_slice_boundary() -> Column:
    """Return whether a fix is the first or last in its slice. Requires the `with_slice_neighbours` columns."""
    return isnull("previous") | isnull("next")


def fill_cross_slice_neighbours(fixes: DataFrame) -> DataFrame:
    """Fill in `previous` and `next` across slice boundaries, regardless of the time gap.

    The input may be pre-filtered as long as all `is_slice_boundary` rows are retained. Only a vessel's boundary rows
    share a window partition; each interior row gets its own.
    """
    boundary_window = Window.partitionBy(
        "vessel_id", when(~is_slice_boundary(), col("timestamp"))
    ).orderBy("timestamp")
    fix = struct(*fixes.schema["previous"].dataType.names)
    return fixes.withColumns(
        {
            "previous": coalesce("previous", lag(fix).over(boundary_window)),
            "next": coalesce("next", lead(fix).over(boundary_window)),
        }
    )


def with_partial_run_start(
    member_fixes: DataFrame,
    max_gap_ms: int,
    keys: Sequence[str] = (),
    follows_member: Column | None = None,
) -> DataFrame:
    """Add `piece_ts`, the start of the fix's partial run (the part within its slice). See `runs` for the arguments."""
    continues_run = since_previous_ms() <= max_gap_ms
    if follows_member is not None:
        continues_run &= follows_member
    start_ts = when(~continues_run.eqNullSafe(True), col("timestamp"))
    return member_fixes.withColumn(
        "piece_ts", F.max(start_ts).over(cumulative_window(slice_window(*keys)))
    )


def aggregate_partial_runs(
    fixes: DataFrame,
    max_gap_ms: int,
    keys: Sequence[str],
    *aggregates: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate rows by `piece_ts` into one row per partial run, with its `end_ts` and the full run's `start_ts`.

    Only partial runs at a slice boundary can continue in another slice, so only those share a vessel's window
    partition. Aggregates that collect rows produce few but large results; in that case, pass the source points as
    `sized_by` to size the partitions.
    """
    partial_runs = fixes.groupBy(*SLICE_KEYS, *keys, "piece_ts").agg(
        F.max("timestamp").alias("end_ts"),
        bool_or(isnull("previous")).alias("opens_slice"),
        bool_or(isnull("next")).alias("closes_slice"),
        *aggregates,
    )
    opens_slice = col("opens_slice")
    closes_slice = col("closes_slice")
    partial_start_ts = col("piece_ts")
    partial_runs = partial_runs.withColumn(
        "lane", when(~opens_slice & ~closes_slice, partial_start_ts)
    )
    if sized_by is not None:
        partial_runs = repartition_by_row_count(
            partial_runs, "vessel_id", *keys, "lane", sized_by=sized_by
        )
    window = Window.partitionBy("vessel_id", *keys, "lane").orderBy(partial_start_ts)
    gap_ms = elapsed_ms(
        lag(when(closes_slice, col("end_ts"))).over(window), partial_start_ts
    )
    return (
        partial_runs.withColumn(
            "continues", (opens_slice & (gap_ms <= max_gap_ms)).eqNullSafe(True)
        )
        .withColumn(
            "start_ts",
            F.max(when(~col("continues"), partial_start_ts)).over(
                cumulative_window(window)
            ),
        )
        .drop("opens_slice", "closes_slice", "continues")
    )


def runs(
    member_fixes: DataFrame,
    keys: Sequence[str] = (),
    follows_member: Column | None = None,
) -> DataFrame:
    """Sessionize each vessel's consecutive member fixes into maximal runs, splitting at gaps over `MAX_SILENCE_MS`.

    Args:
        member_fixes: the fixes that belong to a run, filtered after applying `with_slice_neighbours` to all fixes.
        keys: additional grouping columns, such as the zone.
        follows_member: whether the previous fix is also a member. Not needed when all fixes are members.

    Returns `start_ts`, `end_ts`, `fixes`, the start and end positions and the mean `lon` and `lat`. The optimizer
    prunes any of these aggregates that the caller does not select.
    """
    axes = ("lon", "lat")
    partial_runs = aggregate_partial_runs(
        with_partial_run_start(member_fixes, MAX_SILENCE_MS, keys, follows_member),
        MAX_SILENCE_MS,
        keys,
        count("*").alias("fixes"),
        *[min_by(axis, "timestamp").alias(f"start_{axis}") for axis in axes],
        *[max_by(axis, "timestamp").alias(f"end_{axis}") for axis in axes],
        *[F.sum(axis).alias(f"sum_{axis}") for axis in axes],
    )
    return (
        partial_runs.groupBy("vessel_id", *keys, "lane", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("fixes").alias("fixes"),
            *[
                min_by(f"start_{axis}", "piece_ts").alias(f"start_{axis}")
                for axis in axes
            ],
            *[max_by(f"end_{axis}", "piece_ts").alias(f"end_{axis}") for axis in axes],
            *[(F.sum(f"sum_{axis}") / F.sum("fixes")).alias(axis) for axis in axes],
        )
        .drop("lane")
    )
