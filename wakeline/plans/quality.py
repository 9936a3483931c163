"""Plans that detect data quality issues in incoming reports and trace them to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wakeline.functions.signature import record_signature
from wakeline.jobs.preprocess import OutputPaths
from wakeline.operators import profiling, quality_report
from wakeline.operators.clocks import repair_clocks
from wakeline.operators.sampling import uniform_sample
from wakeline.sources.raw_csv import write_sample_file
from wakeline.sources.scratch import scratch_folder
from wakeline.sources.tables import load_reports, load_table


def _read_stored_report(report: DataFrame, path: str) -> DataFrame:
    report.write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the nine summary counts of the data quality report."""
    summary = quality_report.summarize(load_reports(spark, data_dir))
    return _read_stored_report(
        summary, OutputPaths(scratch_folder(spark, "processed")).summary
    )


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the number of quarantined reports per reason and return the counts in descending order."""
    counts = quality_report.reason_counts(
        quality_report.summarize(load_reports(spark, data_dir))
    )
    stored_counts = _read_stored_report(
        counts, OutputPaths(scratch_folder(spark, "processed")).reason_counts
    )
    return stored_counts.orderBy(desc("records"), "reason")


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality per source file, to identify bad deliveries and faulty receivers."""
    return quality_report.summarize_by_file(load_reports(spark, data_dir))


def quality_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per vessel, to identify faulty transponders."""
    return quality_report.count_faults_by_vessel(load_reports(spark, data_dir))


def record_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a signature for each report that identifies duplicates across files and loads."""
    signature = record_signature().alias("signature")
    return load_reports(spark, data_dir).select(
        "timestamp", "vessel_id", "source_file", signature
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated record with its occurrence count and a summary of its source files."""
    return profiling.duplicate_groups(load_reports(spark, data_dir))


def duplicate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each report's duplicate group size and row number within the group, to debug duplicate flags."""
    return profiling.numbered_copies(load_reports(spark, data_dir))


def file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each file shares with earlier files, to detect redeliveries and overlapping receivers."""
    return profiling.file_overlaps(load_reports(spark, data_dir))


def vessel_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of vessel IDs. IDs are always matched exactly, so variants split tracks."""
    return profiling.find_vessel_id_variants(load_reports(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw lines that permissive parsing would silently alter, so they can be fixed upstream."""
    return profiling.find_malformed_lines(load_table(spark, data_dir, "raw_lines"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, NaN and distinct counts, minimum and maximum."""
    return profiling.column_profile(load_reports(spark, data_dir))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which a vessel has more than one distinct position."""
    return profiling.conflicting_reports(load_reports(spark, data_dir))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's reports by how many months late they are, to show which partitions it affects."""
    return profiling.count_late_reports(load_reports(spark, data_dir))


def repair_report_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports, correcting timestamps sent in seconds or shifted by a GPS week number rollover."""
    return repair_clocks(load_reports(spark, data_dir))


def smoke_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 10,000 reports and write it to a raw file that preprocessing skips."""
    sample = uniform_sample(load_reports(spark, data_dir), size=10_000, seed=42)
    write_sample_file(sample, scratch_folder(spark, "raw"), "smoke_test_sample.csv")
    return sample
