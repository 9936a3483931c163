"""Report folders and CSV, JSON and Markdown writers. Each output is a folder of part files, ordered by file name."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from wakeline.functions.text import markdown_row
from wakeline.sources import filesystem

# Produces folder names such as 20200311T081502.431700Z, which sort chronologically.
TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"


def new_report_folder(spark: SparkSession, output_root: str) -> str:
    """Create a folder named with the current UTC timestamp. Existing reports under the root are never modified."""
    folder = f"{output_root}/{datetime.now(timezone.utc):{TIMESTAMP_FORMAT}}"
    if filesystem.exists(spark, folder):
        return new_report_folder(spark, output_root)
    filesystem.make_folder(spark, folder)
    return folder


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header to a new path, preserving string values exactly, including whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a DataFrame as JSON Lines, including null fields."""
    df.write.json(path, mode=mode, ignoreNullFields=False)


def write_markdown(
    df: DataFrame, path: str, title: str, columns: Mapping[str, Column]
) -> None:
    """Write a Markdown table to a new path. The heading part file sorts first, so `cat part-*` gives the full table."""
    df.select(markdown_row(*columns.values())).write.text(path)
    heading = f"## {title}\n\n| {' | '.join(columns)} |\n|{' --- |' * len(columns)}\n"
    filesystem.write_text(
        df.sparkSession, f"{path}/part-00000-00000000-0000-heading.txt", heading
    )
