"""Common count, show and stats queries on clean positions."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.analytics import (
    count_by_filter,
    compute_grouped_statistics,
    list_raw_positions,
    list_positions,
    preview_raw_positions,
)
from wakeline.operators.classify import clean_reports
from wakeline.operators.filters import NO_FILTERS, Filters
from wakeline.operators.requests import count_request_matches
from wakeline.plans.preprocessing import clean_table
from wakeline.sources.raw_csv import read_export, write_export
from wakeline.sources.scratch import scratch_folder
from wakeline.sources.tables import load_reports, load_table

# The ferry that sends more reports than any other vessel in the gulf.
BUSIEST_FERRY = "5bae2023ce50e6e7832c6a3cb43e204f00bad7e8927a62d4512d873cf903f10b"
AREA_OF_INTEREST = Filters(
    where=("lon BETWEEN 23.6 AND 23.9", "lat BETWEEN 37.7 AND 37.95")
)
STANDARD_COUNTS = {
    "all": NO_FILTERS,
    "july": Filters(year=2018, month=7),
    "december": Filters(year=2018, month=12),
    "july_fast": Filters(year=2018, month=7, min_speed=20.0),
    "july_medium": Filters(year=2018, month=7, min_speed=5.0, max_speed=15.0),
    "december_slow": Filters(year=2018, month=12, max_speed=1.0),
    "geo_window": AREA_OF_INTEREST,
}


def _load_clean_positions(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Load and clean the raw reports. Time filters run before deduplication, so only matching rows are shuffled."""
    return clean_reports(load_reports(spark, data_dir).filter(filters.implied_times()))


def _run_show_query(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS, **options
) -> DataFrame:
    return list_raw_positions(load_reports(spark, data_dir), filters, **options)


def _run_stats_query(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS, **options
) -> DataFrame:
    return compute_grouped_statistics(
        _load_clean_positions(spark, data_dir, filters), filters, **options
    )


def analytics_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard period, speed and area counts in one scan of the stored clean table."""
    return count_by_filter(clean_table(spark, data_dir), STANDARD_COUNTS)


def analytics_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest July 2018 positions at 15 knots or more from the stored clean table."""
    filters = Filters(year=2018, month=7, min_speed=15.0)
    return list_positions(
        clean_table(spark, data_dir), filters, sort_by="timestamp", descending=True
    )


def analytics_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly speed statistics for 2018 from the stored clean table."""
    return compute_grouped_statistics(
        clean_table(spark, data_dir), Filters(year=2018), ["month"], order_by="month"
    )


def show_vessel_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest ferry's earliest positions in December 2018."""
    return _run_show_query(
        spark, data_dir, Filters(vessel_id=BUSIEST_FERRY, year=2018, month=12), limit=30
    )


def show_time_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest positions on 1 July 2018 across all vessels."""
    return _run_show_query(
        spark, data_dir, Filters(from_ts=1530403200000, to_ts=1530489599000), limit=25
    )


def show_newest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, vessel and speed of the latest positions."""
    columns = ("timestamp", "vessel_id", "speed")
    return _run_show_query(
        spark, data_dir, columns=columns, newest_first=True, limit=25
    )


def show_hidden_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest positions north-east of a point, sorted by timestamp without selecting that column."""
    filters = Filters(where=("lon > 23.6", "lat > 37.7"))
    columns = ("vessel_id", "speed", "lon", "lat")
    return _run_show_query(
        spark, data_dir, filters, columns=columns, newest_first=True, limit=10
    )


def show_course_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview fast eastbound traffic."""
    filters = Filters(where=("speed >= 12", "course >= 45 AND course <= 135"))
    return preview_raw_positions(
        load_reports(spark, data_dir),
        filters,
        "timestamp,vessel_id,speed,course,lon,lat",
    )


def show_speed_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview July 2018 positions at 15 knots or more."""
    return preview_raw_positions(
        load_reports(spark, data_dir),
        Filters(year=2018, month=7, min_speed=15.0),
        limit=10,
    )


def show_selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview July 2018 positions, selecting only the columns needed for a map."""
    reports = load_reports(spark, data_dir)
    return preview_raw_positions(
        reports,
        Filters(year=2018, month=7),
        "timestamp,vessel_id,lon,lat,speed",
        limit=15,
    )


def show_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, deterministic extract of the latest July 2018 positions for reporting."""
    filters = Filters(year=2018, month=7)
    columns = ("timestamp", "vessel_id", "speed", "lon", "lat")
    return _run_show_query(spark, data_dir, filters, columns=columns, newest_first=True)


def stats_busiest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of 2018 by record count, with speed statistics."""
    return _run_stats_query(
        spark,
        data_dir,
        Filters(year=2018),
        group_by=["month"],
        order_by="records",
        descending=True,
    )


def stats_heading_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear (non-circular) heading and course statistics for each month of 2018."""
    metrics = ("heading", "course")
    return _run_stats_query(
        spark,
        data_dir,
        Filters(year=2018),
        group_by=["month"],
        metrics=metrics,
        order_by="month",
    )


def stats_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed and course statistics for the first 24 months with data."""
    return _run_stats_query(
        spark,
        data_dir,
        group_by=("year", "month"),
        metrics=("speed", "course"),
        order_by="year",
        limit=24,
    )


def stats_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed and coordinate statistics for the busiest ferry cruising in the central gulf in early July 2018."""
    filters = Filters(
        vessel_id=BUSIEST_FERRY,
        from_ts=1530403200000,
        to_ts=1531699199000,
        year=2018,
        month=7,
        min_speed=5.0,
        max_speed=20.0,
        where=("lat BETWEEN 37.7 AND 37.95",),
    )
    return _run_stats_query(spark, data_dir, filters, metrics=("speed", "lon", "lat"))


def stats_busiest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 vessels by clean report count."""
    return _run_stats_query(
        spark,
        data_dir,
        group_by=["vessel_id"],
        metrics=(),
        order_by="records",
        descending=True,
    )


def answer_saved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positions matching each saved request's filters in a single job."""
    return count_request_matches(
        _load_clean_positions(spark, data_dir),
        load_table(spark, data_dir, "saved_requests"),
    )


def export_area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all clean positions in the area of interest as CSV, and read the export back."""
    export_dir = f"{scratch_folder(spark, 'export')}/watched_window"
    write_export(
        AREA_OF_INTEREST.apply(_load_clean_positions(spark, data_dir)), export_dir
    )
    return read_export(spark, export_dir)
