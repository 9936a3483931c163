"""Main preprocessing job: raw CSV files to a clean table, a quarantine table and a quality report.

The files are parsed once into shared scratch storage and shuffled once by time range. That shuffle co-locates
duplicates and also clusters the clean table, so each of its files covers a disjoint time range within a month.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.functions.raw_layout import SAMPLE_MARKER
from wakeline.operators import classify, quality_report
from wakeline.schema import CLEAN_SCHEMA, MONTH_KEYS, QUARANTINE_SCHEMA
from wakeline.session import run_concurrently
from wakeline.sources import filesystem
from wakeline.sources.partitioned import (
    REPLACE_PARTITIONS,
    SAVE_MODES,
    read_table,
    write_in_place,
    write_partitioned,
)
from wakeline.sources.raw_csv import read_raw_files
from wakeline.sources.scratch import WorkingTable, cached, computed_once

QUARANTINE_KEYS = ("quarantine_reason_primary",)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputPaths:
    """Paths of the four preprocessing outputs under one root directory."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def summary(self) -> str:
        return f"{self.root}/quality_report/summary"

    @property
    def reason_counts(self) -> str:
        return f"{self.root}/quality_report/reason_counts"

    def paths(self) -> dict[str, str]:
        """Return the output paths, keyed by name."""
        return {
            name: getattr(self, name)
            for name in ("clean", "quarantine", "summary", "reason_counts")
        }

    def check_writable(self, spark: SparkSession, mode: str) -> None:
        """Validate the save mode and paths up front, so `error` mode never leaves a mix of old and new outputs."""
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Save mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        existing_paths = [
            path
            for path in self.paths().values()
            if mode == "error" and filesystem.exists(spark, path)
        ]
        if existing_paths:
            raise FileExistsError(f"Output already exists: {', '.join(existing_paths)}")

    def missing(self, spark: SparkSession) -> list[str]:
        """Return the output paths that do not exist."""
        return [
            path for path in self.paths().values() if not filesystem.exists(spark, path)
        ]

    def read_rows(self, spark: SparkSession) -> DataFrame:
        """Return the union of both tables, with `destination` set to `clean` or `quarantine`."""
        clean = read_table(spark, self.clean, CLEAN_SCHEMA).withColumn(
            "destination", lit("clean")
        )
        quarantine = read_table(spark, self.quarantine, QUARANTINE_SCHEMA)
        return clean.unionByName(
            quarantine.withColumn("destination", lit("quarantine")),
            allowMissingColumns=True,
        )


def write_report(
    spark: SparkSession, counters: dict[str, int], outputs: OutputPaths, mode: str
) -> None:
    """Write the quality report's two tables from its nine counters."""
    summary = spark.range(1, numPartitions=1).select(
        *[lit(n).cast("bigint").alias(c) for c, n in counters.items()]
    )
    summary.write.parquet(outputs.summary, mode)
    quality_report.reason_counts(summary).write.parquet(outputs.reason_counts, mode)


def write_outputs(judged: DataFrame, outputs: OutputPaths, mode: str) -> dict[str, int]:
    """Write the four outputs and return the nine quality counters.

    `judged` must be classified, time-ordered and cached. The counters are computed in the pass that fills the cache.
    """
    spark = judged.sparkSession
    outputs.check_writable(spark, mode)
    counters = quality_report.summarize_classified(judged).first().asDict()
    run_concurrently(
        spark,
        lambda: write_report(spark, counters, outputs, mode),
        lambda: write_in_place(classify.select_clean_rows(judged), outputs.clean, mode),
        lambda: write_partitioned(
            classify.select_quarantine_rows(judged),
            outputs.quarantine,
            mode,
            QUARANTINE_KEYS,
        ),
    )
    missing_paths = outputs.missing(spark)
    if missing_paths:
        raise OSError(
            f"Preprocessing ended without these outputs: {', '.join(missing_paths)}"
        )
    log.info(
        "%(total_records)d records: %(clean_records)d clean, %(quarantine_records)d quarantined",
        counters,
    )
    return counters


def preprocess_reports(
    reports: DataFrame, output_dir: str, mode: str = "overwrite"
) -> dict[str, int]:
    """Classify input reports, write the four outputs with the same save mode and return the summary counters."""
    outputs = OutputPaths(output_dir)
    outputs.check_writable(reports.sparkSession, mode)
    with cached(classify.judge(reports, in_time_order=True)) as classified:
        return write_outputs(classified, outputs, mode)


def preprocess_files(
    spark: SparkSession,
    input_glob: str | Sequence[str],
    output_dir: str,
    mode: str = "overwrite",
    exclude: str = SAMPLE_MARKER,
    **read_options,
) -> dict[str, int]:
    """Preprocess raw CSV files. See `stage_raw_files` for `exclude` and the other read options."""
    OutputPaths(output_dir).check_writable(spark, mode)
    with closing(WorkingTable("parsed")) as staging_table:
        reports = read_raw_files(
            spark, input_glob, exclude, into=staging_table, **read_options
        )
        return preprocess_reports(reports, output_dir, mode)


def write_clean_table(reports: DataFrame, path: str, mode: str = "error") -> None:
    """Write only the clean table for the input reports."""
    write_in_place(classify.build_clean_table(reports), path, mode)


def write_quarantine_table(reports: DataFrame, path: str, mode: str = "error") -> None:
    """Write only the quarantine table for the input reports."""
    write_partitioned(
        classify.select_quarantine_rows(classify.judge(reports)),
        path,
        mode,
        QUARANTINE_KEYS,
    )


def write_batch(
    judged: DataFrame,
    outputs: OutputPaths,
    batch: int,
    *further_writes: Callable[[DataFrame], None],
) -> None:
    """Write one batch of classified, time-ordered rows to the clean and quarantine tables.

    `batch` is the innermost partition column of both. The write is idempotent: retrying an interrupted batch overwrites
    only its own partitions, so no rows are duplicated. Each `further_writes` callback also gets the classified rows.
    """
    with computed_once(judged.withColumn("batch", lit(batch))) as batch_rows:
        clean = classify.select_clean_rows(batch_rows)
        quarantine = classify.select_quarantine_rows(batch_rows)
        run_concurrently(
            judged.sparkSession,
            lambda: write_in_place(
                clean, outputs.clean, REPLACE_PARTITIONS, [*MONTH_KEYS, "batch"]
            ),
            lambda: write_partitioned(
                quarantine,
                outputs.quarantine,
                REPLACE_PARTITIONS,
                [*QUARANTINE_KEYS, "batch"],
            ),
            *[partial(write, batch_rows) for write in further_writes],
        )
