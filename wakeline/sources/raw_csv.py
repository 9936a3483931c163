"""Read and write CSV files in the raw seven-column layout.

Raw files are split into lines on LF or CRLF, and each line is parsed independently. Every data line produces exactly
one row, so a malformed line cannot corrupt adjacent rows or fail the job.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from wakeline.functions.paths import base_name, unescaped
from wakeline.functions.raw_layout import (
    CSV_DIALECT,
    SAMPLE_MARKER,
    is_blank,
    parse_report,
)
from wakeline.schema import REPORT_FIELDS, REPORT_SCHEMA
from wakeline.sources import filesystem
from wakeline.sources.awkward_names import (
    find_unsupported_files,
    make_readable_copies,
    original_path,
)
from wakeline.sources.scratch import WorkingTable, work_folder

_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable quoting and use Unicode noncharacters as the delimiter so that Spark's CSV reader returns whole lines.
_LINE_READ_OPTIONS = {"sep": "\ufdd0\ufdef\ufdd1\ufdee", "quote": "", "lineSep": "\n"}


def _with_source_path(lines: DataFrame, exclude: str) -> DataFrame:
    """Add `source_path` and filter out excluded files. Files with unsupported names are read only via their copies."""
    path = original_path(unescaped(col("_metadata.file_path")))
    name = col("_metadata.file_name")
    lines = lines.filter(~(name.startswith("_") | name.contains(":")))
    return (lines.filter(~path.rlike(exclude)) if exclude else lines).withColumn(
        "source_path", path
    )


def _readable_paths(
    spark: SparkSession, patterns: Sequence[str], exclude: str, copies_folder: str
) -> list[str]:
    unsupported_files = find_unsupported_files(spark, patterns)
    if not unsupported_files:
        return list(patterns)
    entries = {
        entry
        for pattern in patterns
        for entry in filesystem.list_matching_entries(spark, pattern, "[!_.]*")
    }
    supported_files = [
        entry
        for entry in sorted(entries.difference(unsupported_files))
        if filesystem.is_file(spark, entry)
    ]
    readable_paths = supported_files + make_readable_copies(
        spark, unsupported_files, copies_folder, exclude
    )
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in readable_paths]


def _is_header(lines: DataFrame) -> Column:
    """Build a predicate matching the first `line` of each file. Collects one line ID per file to the driver."""
    block_starts_df = lines.groupBy("source_path", "block").agg(
        F.min("line").alias("line")
    )
    headers = (
        block_starts_df.groupBy("source_path")
        .agg(min_by("line", "block").alias("line"))
        .select("line")
        .collect()
    )
    return (
        expr(f"line IN ({','.join(f'{row.line}L' for row in headers)})")
        if headers
        else lit(False)
    )


def stage_raw_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    exclude: str = SAMPLE_MARKER,
    name_glob: str | None = None,
    full_paths: bool = False,
    into: WorkingTable | None = None,
) -> DataFrame:
    """Parse raw files once into a scratch table with the seven report fields, `source_file` and `source_path`.

    Blank lines and each file's header (its first non-blank line) are skipped. Empty, missing or unparsable fields
    become null and extra fields are dropped, so malformed lines still produce rows.

    Args:
        paths: Files, folders or glob patterns.
        exclude: Regex for files to skip without opening, matched anywhere in the path. Empty to exclude nothing.
        name_glob: File name filter, such as `*.csv`. Unlike a glob in `paths`, it is allowed to match nothing.
        full_paths: Whether to store the full path in `source_file` instead of the base name.
        into: Scratch table to write to, for callers that want to release it before the application exits.
    """
    with work_folder(spark, "raw-copies") as copies_folder:
        readable_paths = _readable_paths(
            spark, [paths] if isinstance(paths, str) else paths, exclude, copies_folder
        )
        lines = _with_source_path(
            spark.read.text(readable_paths, lineSep="\n", pathGlobFilter=name_glob),
            exclude,
        )
        parsed_df = lines.filter(~is_blank(col("value"))).select(
            parse_report(col("value")),
            (col("source_path") if full_paths else base_name(col("source_path"))).alias(
                "source_file"
            ),
            "source_path",
            col("_metadata.file_block_start").alias("block"),
        )
        staged_df, _ = (into or WorkingTable("parsed")).replace(
            parsed_df.withColumn("line", monotonically_increasing_id())
        )
    return staged_df.filter(~_is_header(staged_df)).drop("line", "block")


def read_raw_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    exclude: str = SAMPLE_MARKER,
    **options,
) -> DataFrame:
    """Read the seven report fields and `source_file` from raw files. See `stage_raw_files` for rules and options."""
    return stage_raw_files(spark, paths, exclude, **options).drop("source_path")


def stream_raw_files(
    reader: DataStreamReader,
    folder: str,
    exclude: str = SAMPLE_MARKER,
    keep_control_lines: bool = True,
) -> DataFrame:
    """Stream the `.csv` files that arrive in a folder, using the parsing and exclusion rules of `read_raw_files`.

    In streaming, only Spark's CSV reader can skip headers, but it also drops lines containing only tabs or other
    control characters. If `keep_control_lines` is set, a second scan recovers them as rows with null report fields.
    """
    reader = reader.schema("value string").option("pathGlobFilter", "*.csv")
    line = col("value")
    lines = _with_source_path(
        reader.csv(folder, header=True, **_LINE_READ_OPTIONS), exclude
    )
    if keep_control_lines:
        text_lines = _with_source_path(reader.text(folder, lineSep="\n"), exclude)
        lines = lines.unionByName(
            text_lines.filter(line.rlike(r"\A[\x00-\x20]++\z") & ~is_blank(line))
        )
    return lines.select(
        parse_report(line), base_name(col("source_path")).alias("source_file")
    )


def _raw_writer(reports: DataFrame) -> DataFrameWriter:
    return reports.select(*REPORT_FIELDS).write.options(**_WRITE_OPTIONS)


def write_export(reports: DataFrame, folder: str, mode: str = "error") -> None:
    """Export the report fields losslessly to a folder of CSV part files, each with a header."""
    _raw_writer(reports).csv(folder, mode)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_export`. Its quoting is well-formed, so multiline fields can be parsed safely."""
    reader = spark.read.schema(REPORT_SCHEMA).options(**CSV_DIALECT)
    return reader.csv(folder, header=True, multiLine=True, lineSep="\n")


def write_sample_file(sample: DataFrame, raw_dir: str, name: str) -> str:
    """Write a bounded sample to a single new CSV file that preprocessing will skip, and return its path."""
    if SAMPLE_MARKER not in name:
        raise ValueError(
            f"A sample's file name must contain '{SAMPLE_MARKER}', or it would be loaded as data: {name}"
        )
    spark = sample.sparkSession
    target = f"{raw_dir}/{name}"
    with filesystem.staging_folder(spark, raw_dir) as staging:
        _raw_writer(sample.repartition(1)).option("maxRecordsPerFile", 0).csv(
            f"{staging}/parts"
        )
        (part_file,) = filesystem.glob(spark, f"{staging}/parts/*.csv")
        filesystem.rename(spark, part_file, target)
    return target
