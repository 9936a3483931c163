"""Reconcile and merge an incoming batch with stored positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from wakeline.functions.clock import month_partition_columns
from wakeline.functions.quality import sanitized_movement_columns
from wakeline.operators.classify import repair_reports, filter_usable_reports
from wakeline.operators.filters import all_of
from wakeline.operators.floods import split_hot_keys, aggregate_by_vessel_timestamp
from wakeline.operators.partitioning import repartition_by_row_count
from wakeline.operators.records import build_dedup_window
from wakeline.schema import (
    INGESTED_FIELDS,
    VESSEL_TIME_KEYS,
    MEASURES,
    MONTH_KEYS,
    MOVEMENT_FIELDS,
    REPORT_FIELDS,
)


def find_new_records(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch's clean rows that match no stored row on all seven report fields, in time order.

    One window handles both deduplication and the anti-join. It partitions rows by their repaired values, sorting any
    stored row first and keeping rows with the same raw values (`as_delivered`) adjacent.
    """
    raw_values = col("as_delivered")
    incoming = filter_usable_reports(reports).select(
        *INGESTED_FIELDS, struct(*MOVEMENT_FIELDS).alias("as_delivered")
    )
    regular_rows, hot_rows = split_hot_keys(
        incoming.withColumns(sanitized_movement_columns()).unionByName(
            stored.select(*REPORT_FIELDS), allowMissingColumns=True
        )
    )
    deduped_hot_rows = hot_rows.groupBy(*REPORT_FIELDS, raw_values).agg(
        F.min("source_file").alias("source_file")
    )

    combined, dedup_window = build_dedup_window(
        regular_rows.unionByName(deduped_hot_rows), in_time_order=True
    )
    ordered_window = dedup_window.orderBy(raw_values.asc_nulls_first(), "source_file")
    is_stored = (
        first(raw_values)
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .isNull()
    )
    is_duplicate = lag(raw_values).over(ordered_window).eqNullSafe(raw_values)
    new_rows = combined.withColumn("is_new", ~is_stored & ~is_duplicate).filter(
        "is_new"
    )
    restored = new_rows.withColumns(
        {name: raw_values[name] for name in MOVEMENT_FIELDS}
    )
    return repair_reports(restored.select(*INGESTED_FIELDS))


def _union_incoming_and_stored(
    incoming: DataFrame, stored: DataFrame, *columns: str
) -> DataFrame:
    tagged_incoming = incoming.select(*columns, lit(True).alias("is_incoming"))
    return tagged_incoming.unionByName(
        stored.select(*columns, lit(False).alias("is_incoming"))
    )


def reconcile(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the distinct records per month that are in both inputs, only in `incoming` or only in `stored`.

    A single shuffle of the union replaces deduplicating each input and joining them.
    """
    in_incoming = col("delivered")
    in_stored = col("kept")
    presence_flags = [
        bool_or("is_incoming").alias("delivered"),
        bool_or(~col("is_incoming")).alias("kept"),
    ]
    combined = _union_incoming_and_stored(incoming, stored, *REPORT_FIELDS)
    return (
        aggregate_by_vessel_timestamp(
            combined, lambda df: df.groupBy(*REPORT_FIELDS).agg(*presence_flags)
        )
        .withColumns(month_partition_columns())
        .groupBy(*MONTH_KEYS)
        .agg(
            count_if(in_incoming & in_stored).alias("in_both"),
            count_if(~in_stored).alias("only_delivered"),
            count_if(~in_incoming).alias("only_stored"),
        )
    )


def _precedence_order() -> list[Column]:
    return [desc("source_file"), *map(asc_nulls_last, MEASURES)]


def _latest_per_side(df: DataFrame) -> DataFrame:
    """Keep the top-ranked incoming and stored row per key. Spark drops the rest both before and after the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*VESSEL_TIME_KEYS, "is_incoming").orderBy(
            *_precedence_order()
        )
    )
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def upsert_positions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert `incoming` into `stored`, returning one row per vessel and timestamp and preferring incoming rows.

    Within each input the latest file takes precedence, then the smallest values. `outcome` is `inserted`, `updated`,
    `unchanged` or `kept`. `is_new` is true unless an identical row, including `source_file`, is already stored.

    Both inputs share one shuffle, range-partitioned by time, so the result can be written by month without another.
    Within a partition each vessel's rows are contiguous, so they compress well regardless of the number of vessels.
    """
    value_cols = [
        name for name in stored.columns if name not in (*VESSEL_TIME_KEYS, *MONTH_KEYS)
    ]
    regular_rows, hot_rows = split_hot_keys(
        _union_incoming_and_stored(incoming, stored, *VESSEL_TIME_KEYS, *value_cols)
    )
    candidates = regular_rows.unionByName(_latest_per_side(hot_rows)).withColumn(
        "vessel_hash", F.hash("vessel_id")
    )

    key_window = Window.partitionBy("vessel_hash", *VESSEL_TIME_KEYS).orderBy(
        desc("is_incoming"), *_precedence_order()
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_values = struct(*value_cols)
    stored_values = col("old")
    is_stored = ~col("is_incoming")
    latest_stored = first(when(is_stored, row_values), ignorenulls=True).over(
        unbounded_window
    )
    outcome = (
        when(stored_values.isNull(), "inserted")
        .when(is_stored, "kept")
        .when(
            all_of(col(name).eqNullSafe(stored_values[name]) for name in MEASURES),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        repartition_by_row_count(candidates, "timestamp", "vessel_hash", by_range=True)
        .withColumns({"place": F.row_number().over(key_window), "old": latest_stored})
        .filter(col("place") == 1)
        .select(
            *VESSEL_TIME_KEYS,
            *value_cols,
            outcome.alias("outcome"),
            (~row_values.eqNullSafe(stored_values)).alias("is_new")
        )
        .withColumns(month_partition_columns())
    )


def find_changed_months(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the months in which `upsert_positions` produced a new row or dropped a stored one."""
    after = merged.select(*MONTH_KEYS, "is_new", lit(1).alias("rows"))
    before = stored.select(
        *MONTH_KEYS, lit(False).alias("is_new"), lit(-1).alias("rows")
    )
    is_altered = bool_or("is_new") | (F.sum("rows") != 0)
    return (
        after.unionByName(before)
        .groupBy(*MONTH_KEYS)
        .agg(is_altered.alias("is_altered"))
        .filter("is_altered")
    )


def deduplicate_stored(stored: DataFrame) -> DataFrame:
    """Deduplicate a stored table on the report fields, keeping all columns of the row with the first `source_file`."""
    other_cols = [
        name for name in stored.columns if name not in (*REPORT_FIELDS, "source_file")
    ]
    first_row = min_by(struct("source_file", *other_cols), "source_file").alias("first")
    return (
        stored.groupBy(*REPORT_FIELDS).agg(first_row).select(*REPORT_FIELDS, "first.*")
    )


def build_compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report monthly row counts before and after compaction, and the resulting vessel count, time range and file count.

    Both inputs are tables read directly from storage.
    """
    rows_before = before.groupBy(*MONTH_KEYS).agg(count("*").alias("rows_before"))
    file_counts = after.groupBy(*MONTH_KEYS).agg(
        count_distinct("_metadata.file_path").alias("files_after")
    )
    stats_after = after.groupBy(*MONTH_KEYS).agg(
        count("*").alias("rows_after"),
        count_distinct("vessel_id").alias("vessels"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    metrics = rows_before.unionByName(
        stats_after, allowMissingColumns=True
    ).unionByName(file_counts, allowMissingColumns=True)
    return metrics.groupBy(*MONTH_KEYS).agg(
        *[F.max(c).alias(c) for c in metrics.columns if c not in MONTH_KEYS]
    )
