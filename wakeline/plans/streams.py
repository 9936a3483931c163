"""Plans that run streaming jobs over a full table. Replays use out-of-order batches with a restart between them."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import REPORT_FIELDS
from wakeline.sources.landing import land_files
from wakeline.sources.scratch import scratch_folder, work_folder
from wakeline.sources.tables import load_reports, load_table
from wakeline.streaming.alerts import ReportingGaps, SpeedingEpisodes
from wakeline.streaming.inbox import read_raw_inbox, replay, estimate_state_partitions
from wakeline.streaming.traffic import HourlyStats, LatestPositions, ZoneOccupancy
from wakeline.streaming.validation import FileQuality, Preprocess


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reports as a stream and return each one with its destination table."""
    output_rows = replay(
        Preprocess(spark, scratch_folder(spark, "stream")),
        load_reports(spark, data_dir),
    )
    return output_rows.select("destination", *REPORT_FIELDS, "quarantine_reason_codes")


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a watched directory and return each record with its destination table."""
    job = Preprocess(spark, scratch_folder(spark, "stream"))
    with work_folder(spark, "raw") as raw_dir:
        land_files(load_table(spark, data_dir, "raw_lines"), raw_dir)
        job.catch_up(
            read_raw_inbox(spark, raw_dir), estimate_state_partitions(spark, raw_dir)
        )
    return job.result().select("destination", *REPORT_FIELDS, "quarantine_reason_codes")


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per source file from a stream of raw lines."""
    raw_lines = load_table(spark, data_dir, "raw_lines")
    return replay(
        FileQuality(spark, scratch_folder(spark, "stream")),
        raw_lines,
        split_by=("source_file", "line_no"),
    )


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly counts and speed statistics as reports arrive."""
    return replay(
        HourlyStats(spark, scratch_folder(spark, "stream")),
        load_reports(spark, data_dir),
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest position of each vessel as reports arrive."""
    return replay(
        LatestPositions(spark, scratch_folder(spark, "stream")),
        load_reports(spark, data_dir),
    )


def stream_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting gaps that began while a vessel was moving and were not filled by late-arriving reports."""
    return replay(
        ReportingGaps(spark, scratch_folder(spark, "stream")),
        load_reports(spark, data_dir),
    )


def stream_zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vessels in each port and anchorage over a one-hour window that slides every 15 minutes."""
    job = ZoneOccupancy(
        spark, scratch_folder(spark, "stream"), load_table(spark, data_dir, "sea_zones")
    )
    return replay(job, load_reports(spark, data_dir))


def stream_speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize speed limit violations by zone and vessel, and return one alert per episode."""
    job = SpeedingEpisodes(
        spark, scratch_folder(spark, "stream"), load_table(spark, data_dir, "sea_zones")
    )
    return replay(job, load_reports(spark, data_dir))
