"""Classify ingested reports and split them into clean and quarantined rows.

Among identical records, the first by `source_file` is the original and all others are duplicates. A stuck receiver
can repeat one record billions of times, so such duplicates are counted rather than shuffled: a *flagged* row
represents `copies` identical input rows, and is only exploded where the individual rows are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, desc, explode, get, lit, row_number

from wakeline.functions import quality
from wakeline.functions.clock import event_time_columns, month_partition_columns
from wakeline.operators.floods import (
    distribute_copy_ranges,
    split_hot_keys,
    aggregate_by_vessel_timestamp,
)
from wakeline.operators.records import build_dedup_window
from wakeline.schema import INGESTED_FIELDS, REPORT_FIELDS


def _flag_duplicates(candidates: DataFrame, in_time_order: bool) -> DataFrame:
    keyed, dedup_window = build_dedup_window(candidates, in_time_order)
    is_duplicate = (
        row_number().over(dedup_window.orderBy(desc("is_marker"), "source_file")) > 1
    )
    return keyed.withColumn("duplicate_row", is_duplicate)


def judge(
    reports: DataFrame, loaded_before: Column | None = None, in_time_order: bool = False
) -> DataFrame:
    """Flag duplicates in a batch, returning the ingested columns, the number of `copies` and `duplicate_row`.

    Regular rows are shuffled once. For hot keys, each file contributes one candidate original per record; its other
    copies are always duplicates. The input is sampled first, so cache it if it is expensive to compute.

    Args:
        loaded_before: identifies marker rows for records stored by an earlier load. A marker row is treated as the
            original and is not returned.
        in_time_order: range-partition by time, so that clean rows can be written by month without another shuffle.
    """
    is_marker = lit(False) if loaded_before is None else loaded_before
    regular_rows, hot_rows = split_hot_keys(
        reports.select(*INGESTED_FIELDS, is_marker.alias("is_marker"))
    )
    hot_counts = hot_rows.groupBy(*hot_rows.columns).count()

    ranked = _flag_duplicates(
        regular_rows.unionByName(hot_counts.drop("count")), in_time_order
    ).withColumn("copies", lit(1))
    extra_copies = distribute_copy_ranges(hot_counts, lit(2), col("count")).withColumns(
        {
            "copies": (col("last_copy") - col("first_copy") + 1).cast("int"),
            "duplicate_row": lit(True),
        }
    )
    flagged = ranked.unionByName(extra_copies, allowMissingColumns=True)
    return flagged.filter(~col("is_marker")).select(
        "copies", *INGESTED_FIELDS, "duplicate_row"
    )


def explode_copies(flagged: DataFrame) -> DataFrame:
    """Expand each flagged row into `copies` identical rows."""
    return flagged.withColumn(
        "copies", explode(array_repeat(lit(1), col("copies")))
    ).drop("copies")


def with_fault_flags(reports: DataFrame) -> DataFrame:
    """Add the fault flags, reason codes and soft-issue flag to reports that already have `duplicate_row`."""
    return reports.withColumns(quality.fault_flags()).withColumns(
        {
            "quarantine_reason_codes": quality.reason_codes(),
            "quality_has_soft_issues": quality.has_soft_issues(),
        }
    )


def classify(reports: DataFrame) -> DataFrame:
    """Return every input row with its original values and its fault flags."""
    return with_fault_flags(explode_copies(judge(reports)))


def _is_clean() -> Column:
    return quality.is_usable() & ~col("duplicate_row")


def select_clean_rows(flagged: DataFrame) -> DataFrame:
    """Return rows without hard faults, with invalid movement values nulled and event time added."""
    clean = with_fault_flags(flagged.filter(_is_clean()).drop("copies"))
    return clean.withColumns(
        {**quality.sanitized_movement_columns(), **event_time_columns()}
    )


def select_quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values, event time and primary quarantine reason."""
    rejected = with_fault_flags(flagged.filter(~_is_clean().eqNullSafe(True)))
    primary_reason = get("quarantine_reason_codes", 0)
    return explode_copies(
        rejected.withColumns(
            {**event_time_columns(), "quarantine_reason_primary": primary_reason}
        )
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the first `source_file` of each. Eagerly samples and counts the input."""
    first_file = F.min("source_file").alias("source_file")
    return aggregate_by_vessel_timestamp(
        reports, lambda df: df.groupBy(*REPORT_FIELDS).agg(first_file)
    )


def filter_usable_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a timestamp, a vessel ID and valid coordinates, including duplicates."""
    return reports.filter(quality.is_usable())


def to_positions(reports: DataFrame) -> DataFrame:
    """Return usable reports with invalid movement values nulled and `year` and `month` added, including duplicates."""
    return filter_usable_reports(reports).withColumns(
        {**quality.sanitized_movement_columns(), **month_partition_columns()}
    )


def clean_reports(reports: DataFrame) -> DataFrame:
    """Return the clean rows' report fields, `source_file`, `year` and `month`, in one scan and one shuffle."""
    return to_positions(deduplicate_reports(reports))


def repair_reports(reports: DataFrame) -> DataFrame:
    """Convert every usable report to the clean table's schema, including duplicates."""
    return select_clean_rows(reports.withColumn("duplicate_row", lit(False)))


def build_clean_table(reports: DataFrame) -> DataFrame:
    """Build the clean table in time order, for when no quarantine output is needed."""
    return select_clean_rows(judge(filter_usable_reports(reports), in_time_order=True))
