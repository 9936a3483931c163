"""Deduplication window, optionally range-partitioned by time so output can be written by month without a reshuffle."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.partitioning import repartition_by_row_count
from wakeline.schema import MEASURES, REPORT_FIELDS


def build_dedup_window(
    df: DataFrame, in_time_order: bool
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with a `record_hash`, and a window over each record's duplicates. Hot keys must be pre-aggregated.

    With `in_time_order`, the window's only shuffle range-partitions by time. The hash lets a partition boundary fall
    within a skewed timestamp while keeping duplicates in the same partition.
    """
    hashed = df.withColumn("record_hash", F.hash(*REPORT_FIELDS))
    if in_time_order:
        hashed = repartition_by_row_count(
            hashed, "timestamp", "record_hash", by_range=True
        )
    return hashed, Window.partitionBy(
        "timestamp", "record_hash", "vessel_id", *MEASURES
    )
