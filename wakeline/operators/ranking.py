"""Exact ranks and percentiles that never sort a whole group in one task.

Values are first assigned to narrow log-scale buckets (the `band` column). The number of buckets per group is bounded
regardless of row count, so each bucket's row offset is cheap to compute and sorting is only needed within a bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    floor,
    isnotnull,
    log1p,
    row_number,
    signum,
    when,
)

from wakeline.operators.filters import any_of
from wakeline.sources.scratch import materialize

# Buckets are 0.4% wide. Fewer than 364,000 of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 256


def _log_bucket(value_col: str) -> Column:
    return floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)


def with_rank(df: DataFrame, value_col: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Prepend a `rank` column, starting at 1 for the largest finite `value_col`. The input is scanned twice."""
    bucketed = df.withColumn("band", _log_bucket(value_col))
    offset = F.sum("count").over(Window.orderBy(desc("band"))) - col("count")
    offsets = bucketed.groupBy("band").count().select("band", offset.alias("ahead"))
    local_rank = row_number().over(
        Window.partitionBy("band").orderBy(desc(value_col), *tiebreakers)
    )
    return bucketed.join(broadcast(offsets), "band").select(
        (col("ahead") + local_rank).alias("rank"), *df.columns
    )


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named percentiles per group by linear interpolation at position p*(n-1).

    `histogram` must have one row per non-null key and finite `value_col`, with its `count`. It is scanned twice.
    """
    bucketed = histogram.withColumn("band", _log_bucket(value_col))
    offset, count = col("ahead"), col("count")
    positions = {
        name: (col("group_size") - 1) * float(quantile)
        for name, quantile in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    contains_position = [
        (ceil(p) >= offset) & (floor(p) < offset + count) for p in positions.values()
    ]
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumn("ahead", F.sum(count).over(group_window.orderBy("band")) - count)
        .withColumn("group_size", F.sum(count).over(group_window))
        .filter(any_of(contains_position))
        .drop("count")
    )
    offset_in_bucket = (
        F.sum(count).over(Window.partitionBy(*keys, "band").orderBy(value_col)) - count
    )
    ranked = bucketed.join(target_buckets, [*keys, "band"]).withColumn(
        "ahead", offset + offset_in_bucket
    )

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(when(offset <= rank, col(value_col)))
            for rank in (floor(pos), ceil(pos))
        )
        return lower + (upper - lower) * F.max(pos - floor(pos))

    return ranked.groupBy(*keys).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )


def compute_volume_and_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `records`, exact distinct `vessels` and exact percentiles of `value_col` in one scan."""
    grouped = df.groupingSets(
        [[*keys, "vessel_id"], [*keys, value_col]], *keys, "vessel_id", value_col
    )
    counts = materialize(grouped.count(), "tallies")
    volume = (
        counts.filter(isnotnull("vessel_id"))
        .groupBy(*keys)
        .agg(F.sum("count").alias("records"), F.count("*").alias("vessels"))
    )
    histogram = counts.filter(isnotnull(value_col)).drop("vessel_id")
    return volume.join(
        compute_exact_percentiles(histogram, keys, value_col, percentiles),
        list(keys),
        "left",
    )
