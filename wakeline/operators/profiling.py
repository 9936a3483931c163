"""Data profiling checks for raw input."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    desc,
    explode,
    first,
    isnan,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from wakeline.functions import raw_layout
from wakeline.functions.aggregates import record_count, total
from wakeline.functions.clock import utc_date
from wakeline.operators.classify import filter_usable_reports
from wakeline.operators.floods import (
    distribute_copy_ranges,
    split_hot_keys,
    aggregate_by_vessel_timestamp,
)
from wakeline.schema import INGESTED_FIELDS, REPORT_FIELDS

_FILE_MONTH_PATTERN = r"(\d{4})-(0[1-9]|1[0-2])"


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that permissive parsing would truncate, pad or partly null, with diagnostics for each."""
    line = col("line")
    data_lines = lines.filter(
        raw_layout.is_data_file(col("source_file")) & ~raw_layout.is_blank(line)
    )
    headers = data_lines.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    # Splitting inside a generator stops the optimizer from inlining the split into every downstream predicate.
    candidates = data_lines.filter(~raw_layout.passes_fast_validation(line)).withColumn(
        "fields", explode(array(raw_layout.split_fields(line)))
    )
    diagnostics = candidates.select(
        "source_file",
        "line_no",
        size("fields").alias("field_count"),
        raw_layout.unparsable_fields(col("fields")).alias("bad_fields"),
        "line",
    )
    malformed = diagnostics.filter(
        (col("field_count") != len(REPORT_FIELDS)) | (size("bad_fields") > 0)
    )
    return malformed.join(headers, ["source_file", "line_no"], "left_anti")


def _repeated_records(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy(*INGESTED_FIELDS)
        .count()
        .groupBy(*REPORT_FIELDS)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(col("copies") > 1)
    )


def duplicate_groups(reports: DataFrame) -> DataFrame:
    """Return each duplicated record with its copy count, file count and first and last source file."""
    return aggregate_by_vessel_timestamp(reports, _repeated_records)


def _with_first_file(reports: DataFrame) -> DataFrame:
    return reports.distinct().withColumn(
        "first_file", F.min("source_file").over(Window.partitionBy(*REPORT_FIELDS))
    )


def file_overlaps(reports: DataFrame) -> DataFrame:
    """Return the count and fraction of each file's usable records that first appeared in each other file.

    A record is matched only to its first file, so one repeated in many files yields a row per file, not per file pair.
    """
    occurrences = aggregate_by_vessel_timestamp(
        filter_usable_reports(reports), _with_first_file
    )
    shared = col("shared_records")
    return (
        occurrences.groupBy("source_file", "first_file")
        .agg(count("*").alias("shared_records"))
        .withColumn(
            "share_of_file",
            shared / F.sum(shared).over(Window.partitionBy("source_file")),
        )
        .filter(col("source_file") != col("first_file"))
    )


def find_vessel_id_variants(reports: DataFrame) -> DataFrame:
    """Find IDs that differ from a more frequent `usual_id` only by case or padding, with usable report counts."""
    normalized_id = lower(btrim("vessel_id", lit(" \t")))
    window = Window.partitionBy(normalized_id).orderBy(desc("records"), "vessel_id")
    canonical_cols = {
        "usual_id": first("vessel_id").over(window),
        "usual_records": first("records").over(window),
    }
    id_counts = filter_usable_reports(reports).groupBy("vessel_id").agg(record_count())
    return id_counts.withColumns(canonical_cols).filter(
        col("vessel_id") != col("usual_id")
    )


def numbered_copies(reports: DataFrame) -> DataFrame:
    """Add each record's total `copies` and a 1-based `copy_no`, ordered by source file.

    Hot keys are pre-aggregated to one count per record and file before the window. Their copy numbers are then
    distributed in ranges, so no single task has to sort or explode a record with billions of copies.
    """
    window = Window.partitionBy(*REPORT_FIELDS).orderBy("source_file")
    copy_cols = {
        "copies": F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "copy_no": F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    }
    regular_reports, hot_reports = split_hot_keys(reports)
    numbered_regular = regular_reports.withColumn("count", lit(1)).withColumns(
        copy_cols
    )
    hot_counts = hot_reports.groupBy(*INGESTED_FIELDS).count().withColumns(copy_cols)
    last_copy = col("copy_no")
    copy_ranges = distribute_copy_ranges(
        hot_counts, last_copy - col("count") + 1, last_copy
    )
    numbered_hot = copy_ranges.withColumn(
        "copy_no", explode(sequence("first_copy", "last_copy"))
    )
    return numbered_regular.unionByName(numbered_hot, allowMissingColumns=True).select(
        *INGESTED_FIELDS, *copy_cols
    )


def _profile_column(df: DataFrame, col_name: str) -> DataFrame:
    value = col(col_name)
    data_type = df.schema[col_name].dataType
    is_nan = isnan(value) if isinstance(data_type, DoubleType) else lit(False)
    value_or_length = when(
        ~is_nan, length(value) if isinstance(data_type, StringType) else value
    ).cast("double")
    return (
        df.groupBy(value)
        .count()
        .agg(
            lit(col_name).alias("field_name"),
            total("count", value.isNull()).alias("null_records"),
            total("count", is_nan).alias("nan_records"),
            count(value_or_length).alias("distinct_values"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def column_profile(reports: DataFrame) -> DataFrame:
    """Return each report field's null, NaN and exact distinct counts and its min and max (length, for strings).

    Each field has its own branch of the query plan, which reads only that column and shuffles only distinct values.
    """
    return reduce(
        DataFrame.union, [_profile_column(reports, name) for name in REPORT_FIELDS]
    )


def _disputed_instants(places: DataFrame) -> DataFrame:
    bbox_aggs = [
        agg(axis).alias(f"{agg.__name__}_{axis}")
        for axis in ("lon", "lat")
        for agg in (F.min, F.max)
    ]
    position_stats = (
        places.distinct()
        .groupBy("vessel_id", "timestamp")
        .agg(count("*").alias("places"), *bbox_aggs)
    )
    return position_stats.filter(col("places") > 1)


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Return the timestamps at which a vessel has multiple distinct positions, with their bounding box."""
    return aggregate_by_vessel_timestamp(
        filter_usable_reports(reports).select("timestamp", "vessel_id", "lon", "lat"),
        _disputed_instants,
    )


def count_late_reports(reports: DataFrame) -> DataFrame:
    """Count each file's rows by how many calendar months their event time precedes the month in the file name."""
    event_date = utc_date(col("timestamp"))
    monthly = reports.groupBy(
        "source_file",
        (F.year(event_date) * 12 + F.month(event_date)).alias("event_month"),
    ).agg(
        record_count(),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    year, month = (
        regexp_extract("source_file", _FILE_MONTH_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return monthly.groupBy(
        "source_file", (year * 12 + month - col("event_month")).alias("months_late")
    ).agg(
        F.sum("records").alias("records"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
