"""Detect hot keys, so that only skewed data pays the cost of pre-aggregation before a shuffle.

A *hot key* is typically a (vessel, timestamp) with very many rows: a stuck receiver repeating one record, a stuck
clock, or the all-null rows of malformed lines. Hot keys must be aggregated map-side. For all other rows that step
removes almost nothing and costs a second shuffle. Hot keys are detected from a small sample. Sampling only determines
which code path a row takes, and both paths give the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, sequence, xxhash64

from wakeline.operators.partitioning import repartition_by_row_count
from wakeline.schema import VESSEL_TIME_KEYS

# At this sampling fraction, a key with four times the minimum row count is missed less than once in a hundred million.
SAMPLE_SHARE = 0.001
MIN_FLOOD_ROWS = 10_000
# Any key outside this many most frequent keys holds less than a ten-thousandth of the rows.
MAX_HEAVY_KEYS = 10_000
COPIES_PER_LOT = 10_000


def is_hot_key(
    rows: DataFrame, keys: Sequence[str], min_rows: int, within: Column | None = None
) -> Column:
    """Build a predicate for keys with roughly `min_rows` rows or more, overall or for any one value of `within`.

    Sampling scans the key columns eagerly, so cache input that is expensive to compute. With no hot keys the predicate
    is a constant, and the optimizer prunes any branch of the plan that filters on it.
    """
    key_hash = xxhash64(*keys)
    meets_threshold = col("count") >= min_rows * SAMPLE_SHARE
    sample = rows.sample(SAMPLE_SHARE, seed=0).withColumn("key", key_hash)
    if within is None:
        hot_keys = sample.groupBy("key").count().filter(meets_threshold)
    else:
        hot_keys = (
            sample.groupBy("key", within)
            .count()
            .filter(meets_threshold)
            .groupBy("key")
            .agg(F.max("count").alias("count"))
        )
    return key_hash.isin(
        [row.key for row in hot_keys.orderBy(desc("count")).take(MAX_HEAVY_KEYS)]
    )


def split_hot_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into (regular rows, hot-key rows). Rows with the same vessel and timestamp stay together."""
    is_hot = is_hot_key(rows, VESSEL_TIME_KEYS, MIN_FLOOD_ROWS)
    return rows.filter(~is_hot), rows.filter(is_hot)


def aggregate_by_vessel_timestamp(
    rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations, each keyed by at least vessel and timestamp, shuffling regular rows only once."""
    regular_rows, hot_rows = split_hot_keys(rows)
    return aggregate(
        repartition_by_row_count(regular_rows, *VESSEL_TIME_KEYS)
    ).unionByName(aggregate(hot_rows))


def distribute_copy_ranges(counts: DataFrame, first: Column, last: Column) -> DataFrame:
    """Split each row's range of copy numbers into chunks, `first_copy` to `last_copy`, spread across all cores."""
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    return (
        counts.filter(first <= last)
        .withColumn("first_copy", explode(sequence(first, last, lit(COPIES_PER_LOT))))
        .withColumn("last_copy", least(last, col("first_copy") + COPIES_PER_LOT - 1))
        .repartition(parallelism, *counts.columns, "first_copy")
    )
