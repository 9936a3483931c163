"""Plans that ingest raw CSV files into the clean and quarantine tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substr

from wakeline.functions.raw_layout import SAMPLE_FILE_PATTERN
from wakeline.jobs.preprocess import (
    OutputPaths,
    preprocess_files,
    write_clean_table,
    write_outputs,
    write_quarantine_table,
)
from wakeline.jobs.resumable import ResumableLoad
from wakeline.operators import classify
from wakeline.operators.analytics import compute_grouped_statistics
from wakeline.operators.filters import Filters
from wakeline.operators.storage import compute_folder_sizes
from wakeline.schema import CLEAN_SCHEMA, INGESTED_FIELDS, MONTH_KEYS, QUARANTINE_SCHEMA
from wakeline.session import run_concurrently
from wakeline.sources.landing import land_files, verify_landing
from wakeline.sources.listing import list_tree
from wakeline.sources.partitioned import SAVE_MODES, read_positions, read_table
from wakeline.sources.raw_csv import read_raw_files
from wakeline.sources.scratch import computed_once, scratch_folder, work_folder
from wakeline.sources.tables import load_reports, load_table

# Load only CSV files from the raw directory, excluding sample files.
_DATA_FILE_OPTIONS = {"name_glob": "*.csv", "exclude": SAMPLE_FILE_PATTERN}


def _run_preprocessing(spark: SparkSession, data_dir: str) -> OutputPaths:
    output_paths = OutputPaths(scratch_folder(spark, "processed"))
    with work_folder(spark, "raw") as raw_dir:
        land_files(load_table(spark, data_dir, "raw_lines"), raw_dir)
        preprocess_files(spark, raw_dir, output_paths.root, **_DATA_FILE_OPTIONS)
    return output_paths


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to files in a landing directory, verify them and return the manifest."""
    raw_dir = scratch_folder(spark, "raw")
    manifest = land_files(load_table(spark, data_dir, "raw_lines"), raw_dir)
    verify_landing(manifest, raw_dir)
    return manifest


def parse_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV files with the fixed schema, keeping malformed lines and skipping sample files."""
    raw_dir = scratch_folder(spark, "raw")
    land_files(load_table(spark, data_dir, "raw_lines"), raw_dir)
    return read_raw_files(spark, raw_dir, **_DATA_FILE_OPTIONS)


def preprocess_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the landed files and return each record with its destination table."""
    output_rows = _run_preprocessing(spark, data_dir).read_rows(spark)
    return output_rows.select(
        "destination", *INGESTED_FIELDS, "quarantine_reason_codes", *MONTH_KEYS
    )


def raw_files_to_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return monthly speed statistics for 2018, by descending record count."""
    clean_reports = read_table(
        spark, _run_preprocessing(spark, data_dir).clean, CLEAN_SCHEMA
    )
    return compute_grouped_statistics(
        clean_reports,
        Filters(year=2018),
        ["month"],
        order_by="records",
        descending=True,
    )


def preprocess_output_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and preprocess the files, then return the storage size of each raw and processed directory."""
    root = scratch_folder(spark, "dataset")
    land_files(load_table(spark, data_dir, "raw_lines"), f"{root}/raw")
    preprocess_files(spark, f"{root}/raw", f"{root}/processed", **_DATA_FILE_OPTIONS)
    relative_path = substr("path", lit(len(root) + 2))
    return (
        compute_folder_sizes(list_tree(spark, root))
        .withColumn("path", relative_path)
        .filter(col("path") != "")
    )


def classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hard and soft validation failures on each report without dropping rows or changing values."""
    return classify.classify(load_reports(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table partitioned by year and month, and read it back."""
    path = OutputPaths(scratch_folder(spark, "processed")).clean
    write_clean_table(load_reports(spark, data_dir), path)
    return read_table(spark, path, CLEAN_SCHEMA)


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table partitioned by primary reason, and read it back."""
    path = OutputPaths(scratch_folder(spark, "processed")).quarantine
    write_quarantine_table(load_reports(spark, data_dir), path)
    return read_table(spark, path, QUARANTINE_SCHEMA)


def _run_preprocess_twice(
    first_batch: DataFrame, second_batch: DataFrame, mode: str
) -> DataFrame:
    """Write two classified batches to one new directory with the given save mode, and count each output's rows."""
    spark = first_batch.sparkSession
    output_paths = OutputPaths(scratch_folder(spark, "processed"))
    write_outputs(first_batch, output_paths, mode)
    try:
        write_outputs(second_batch, output_paths, mode)
        second_run_failed = False
    except FileExistsError:
        second_run_failed = True
    counts = [
        read_positions(spark, path).agg(
            lit(mode).alias("save_mode"),
            lit(name).alias("output_name"),
            count("*").alias("stored_rows"),
            lit(second_run_failed).alias("second_run_failed"),
        )
        for name, path in output_paths.paths().items()
    ]
    return reduce(DataFrame.union, counts)


def preprocess_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare save modes by preprocessing the files before July 2018, then the rest, into the same directory."""
    reports = load_reports(spark, data_dir)
    is_before_cutoff = col("source_file") < "raw/2018-07"
    with (
        computed_once(
            classify.judge(reports.filter(is_before_cutoff), in_time_order=True)
        ) as first_batch,
        computed_once(
            classify.judge(reports.filter(~is_before_cutoff), in_time_order=True)
        ) as second_batch,
    ):
        tasks = [
            lambda mode=mode: _run_preprocess_twice(first_batch, second_batch, mode)
            for mode in SAVE_MODES
        ]
        return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def resume_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between writing and committing batch 2 of 3, then resume and count records per file."""
    reports = load_reports(spark, data_dir)
    output_dir = scratch_folder(spark, "processed")
    files_per_batch = reports.select("source_file").distinct().count() // 3 + 1

    interrupted_load = ResumableLoad(reports, output_dir, files_per_batch)
    first_batch = interrupted_load.write_next_batch()
    if first_batch is not None:
        interrupted_load.mark_done(first_batch)
        interrupted_load.write_next_batch()

    resumed_load = ResumableLoad(reports, output_dir, files_per_batch)
    resumed_load.run()
    return resumed_load.records_by_file()
