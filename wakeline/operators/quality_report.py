"""Data quality metrics: overall, by quarantine reason, by file and by vessel."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from wakeline.functions import quality
from wakeline.functions.aggregates import record_count, total
from wakeline.operators.classify import deduplicate_reports
from wakeline.operators.floods import aggregate_by_vessel_timestamp
from wakeline.schema import INGESTED_FIELDS, REPORT_FIELDS

_COUNTED_FAULTS = (*quality.SOFT_FAULTS, "missing_required", "invalid_geo")
# Maps each quarantine reason to its counter column in the summary.
_REASON_COUNTERS = {
    "missing_required": "missing_required_records",
    "invalid_geo": "invalid_geo_records",
    "duplicate_row": "duplicate_records",
}


def _counters(
    row_count: Column, unique_count: Column, flags: Mapping[str, Column] | None = None
) -> list[Column]:
    """Build the nine counters. Each report represents `row_count` input rows and `unique_count` deduplicated rows."""
    flags = flags or quality.fault_flags()
    clean_count = total(unique_count, quality.is_usable())
    return [
        total(row_count).alias("total_records"),
        clean_count.alias("clean_records"),
        (total(row_count) - clean_count).alias("quarantine_records"),
        *[
            total(row_count, flags[fault]).alias(f"{fault}_records")
            for fault in _COUNTED_FAULTS
        ],
        (total(row_count) - total(unique_count)).alias("duplicate_records"),
    ]


def summarize_stored(df: DataFrame) -> DataFrame:
    """Summarize clean and quarantined rows in one row, using stored flags because invalid values are already nulled."""
    flags = {fault: col(fault) for fault in _COUNTED_FAULTS}
    return df.agg(*_counters(lit(1), (~col("duplicate_row")).cast("int"), flags))


def summarize_classified(classified: DataFrame) -> DataFrame:
    """Return a one-row summary of reports already classified by the `classify` module."""
    return classified.agg(
        *_counters(col("copies"), (~col("duplicate_row")).cast("int"))
    )


def summarize(reports: DataFrame) -> DataFrame:
    """Return a one-row summary of the input. Identifying each record's first copy is unnecessary, saving a shuffle."""
    record_counts = aggregate_by_vessel_timestamp(
        reports, lambda df: df.groupBy(*REPORT_FIELDS).count()
    )
    return record_counts.agg(*_counters(col("count"), lit(1)))


def summarize_by_file(reports: DataFrame) -> DataFrame:
    """Return a summary per source file, detecting duplicates across files.

    Rows are counted map-side; only finding each record's first file requires a shuffle.
    """
    all_rows = reports.select(
        *INGESTED_FIELDS, lit(1).alias("rows"), lit(0).alias("original_rows")
    )
    deduplicated = deduplicate_reports(reports).withColumns(
        {"rows": lit(0), "original_rows": lit(1)}
    )
    counters = _counters(col("rows"), col("original_rows"))
    return all_rows.unionByName(deduplicated).groupBy("source_file").agg(*counters)


def reason_counts(summary: DataFrame) -> DataFrame:
    """Return non-zero quarantine counts by reason, in descending order. A row counts under each of its reasons."""
    reasons = [
        struct(lit(r).alias("reason"), col(c).alias("records"))
        for r, c in _REASON_COUNTERS.items()
    ]
    return (
        summary.select(inline(array(*reasons)))
        .filter(col("records") > 0)
        .orderBy(desc("records"), "reason")
    )


def count_faults_by_vessel(reports: DataFrame) -> DataFrame:
    """Count faulty records per vessel. Duplicates count once, since redelivery is not caused by the vessel."""
    flags = quality.fault_flags()
    missing = flags["missing_required"]
    invalid_geo = flags["invalid_geo"]
    soft_issue = quality.has_soft_issues()
    reports_with_id = reports.filter(quality.has_vessel_id()).select(*REPORT_FIELDS)
    deduplicated = aggregate_by_vessel_timestamp(
        reports_with_id, lambda df: df.distinct()
    )
    return deduplicated.groupBy("vessel_id").agg(
        record_count(),
        count_if(missing).alias("missing_records"),
        count_if(invalid_geo).alias("invalid_geo_records"),
        count_if(soft_issue).alias("soft_issue_records"),
        (count_if(missing | invalid_geo | soft_issue) / count("*")).alias(
            "fault_share"
        ),
    )
