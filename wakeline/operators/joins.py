"""Join a large set of reports to a lookup table whose size is not known in advance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    last,
    lead,
    lit,
    max_by,
    octet_length,
    to_json,
)
from pyspark.sql.types import AtomicType, StringType

from wakeline.functions.aggregates import total
from wakeline.functions.clock import HOUR_MS, period_index
from wakeline.sources.scratch import materialize_and_measure

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# A range join compares each report with all of its vessel's changes, so it is only efficient up to this many.
MAX_CHANGES_PER_VESSEL = 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row, in bytes."""
    size = lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += coalesce(2 * octet_length(to_json(field.name)), lit(0))
    return size


def broadcast_within_limit(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the broadcast limit.

    Larger tables fall back to a shuffle join, in which adaptive query execution splits skewed partitions.
    """
    return broadcast(table) if size_bytes <= BROADCAST_LIMIT_BYTES else table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Estimate the size of a table that is cheap to compute, and add a broadcast hint if it is within the limit."""
    return broadcast_within_limit(
        table, table.agg(total(estimate_row_bytes(table))).first()[0]
    )


def materialize_lookup_table(table: DataFrame, purpose: str) -> DataFrame:
    """Like `broadcast_if_small` for an expensive table: materialize it to scratch storage while measuring its size."""
    materialized, metrics = materialize_and_measure(
        table, purpose, size_bytes=total(estimate_row_bytes(table))
    )
    return broadcast_within_limit(materialized, metrics["size_bytes"])


def join_as_of(reports: DataFrame, changes: DataFrame, value_col: str) -> DataFrame:
    """Add `value_col` to each report from its vessel's latest change at or before the report's timestamp, or null.

    `changes` has `vessel_id`, `since_ts` and a non-null `value_col`, with one row per vessel and timestamp.
    """
    vessel_stats = changes.groupBy("vessel_id").agg(
        count("*").alias("rows"), F.sum(estimate_row_bytes(changes)).alias("size")
    )
    max_changes, size_bytes = vessel_stats.agg(F.max("rows"), total("size")).first()
    if (
        size_bytes <= BROADCAST_LIMIT_BYTES
        and (max_changes or 0) <= MAX_CHANGES_PER_VESSEL
    ):
        return _join_as_of_broadcast(reports, changes, value_col)
    return _join_as_of_windowed(reports, changes, value_col)


def _join_as_of_broadcast(
    reports: DataFrame, changes: DataFrame, value_col: str
) -> DataFrame:
    until_ts = lead("since_ts").over(
        Window.partitionBy("vessel_id").orderBy("since_ts")
    )
    intervals = changes.select(
        col("vessel_id").alias("span_vessel"),
        "since_ts",
        until_ts.alias("until_ts"),
        value_col,
    )
    in_interval = (
        (col("vessel_id") == col("span_vessel"))
        & (col("timestamp") >= col("since_ts"))
        & (isnull("until_ts") | (col("timestamp") < col("until_ts")))
    )
    return reports.join(broadcast(intervals), in_interval, "left").select(
        *reports.columns, value_col
    )


def _join_as_of_windowed(
    reports: DataFrame, changes: DataFrame, value_col: str
) -> DataFrame:
    """Union reports with changes and forward-fill per vessel and hour, seeding each hour with the last prior value."""
    reports_with_hour = reports.withColumn(
        "hour_no", period_index(col("timestamp"), HOUR_MS)
    )
    changes_with_hour = changes.withColumn(
        "hour_no", period_index(col("since_ts"), HOUR_MS)
    )

    prior_hours_window = (
        Window.partitionBy("vessel_id")
        .orderBy("hour_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        changes_with_hour.unionByName(
            reports_with_hour.select("vessel_id", "hour_no"), allowMissingColumns=True
        )
        .groupBy("vessel_id", "hour_no")
        .agg(max_by(value_col, "since_ts").alias("closing"))
        .select(
            "vessel_id",
            "hour_no",
            last("closing", ignorenulls=True).over(prior_hours_window).alias(value_col),
        )
    )
    # Seed rows have a null timestamp and changes a null `is_report`; nulls sort first, so both precede a report.
    fill_window = (
        Window.partitionBy("vessel_id", "hour_no")
        .orderBy("timestamp", "is_report")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        reports_with_hour.withColumn("is_report", lit(True))
        .unionByName(
            changes_with_hour.withColumnRenamed("since_ts", "timestamp"),
            allowMissingColumns=True,
        )
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, last(value_col, ignorenulls=True).over(fill_window))
        .filter("is_report")
        .select(*reports.columns, value_col)
    )
