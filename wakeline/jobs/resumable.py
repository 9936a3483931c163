"""Resumable preprocessing in batches of whole files, so an interruption loses at most one batch of work."""

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnull,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.clock import month_partition_columns
from wakeline.functions.quality import has_soft_issues
from wakeline.jobs.preprocess import OutputPaths, write_batch, write_report
from wakeline.operators.classify import judge
from wakeline.operators.joins import broadcast_if_small, materialize_lookup_table
from wakeline.operators.quality_report import summarize_stored
from wakeline.schema import (
    CLEAN_SCHEMA,
    MOVEMENT_FIELDS,
    QUARANTINE_SCHEMA,
    REPORT_FIELDS,
    REPORT_SCHEMA,
)
from wakeline.sources import filesystem
from wakeline.sources.partitioned import (
    month_partition_filter,
    get_distinct_months,
    read_table,
)
from wakeline.sources.scratch import materialize

# Clean rows keep the original values of nulled fields, because later batches must deduplicate on the raw values.
_BATCH_COLUMNS = (
    "as_delivered struct<heading: double, speed: double, course: double>, batch int"
)
_FILE = ("source_file", "source_path")
_FILE_SCHEMA = "source_file string, source_path string"
_REPEATS_SCHEMA = f"{REPORT_SCHEMA}, {_FILE_SCHEMA}, first_path string"

log = logging.getLogger(__name__)


def _source_file_filter(files: list[Row]) -> Column:
    """Build a predicate for rows from the given files. The name range is pushed down so the scan can skip the rest."""
    names, paths = zip(*files)
    return col("source_file").between(min(names), max(names)) & col("source_path").isin(
        *paths
    )


def _find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Return rows with a non-unique record hash: all duplicates, plus any false positives from hash collisions."""
    record_hash = xxhash64(*REPORT_FIELDS)
    duplicate_hashes = (
        rows.groupBy(record_hash.alias("shared"))
        .count()
        .filter(col("count") > 1)
        .select("shared")
    )
    return rows.join(
        materialize_lookup_table(duplicate_hashes, "shared-hashes"),
        record_hash == col("shared"),
        "left_semi",
    )


class ResumableLoad:
    """A resumable batch load. All progress is checkpointed in the output directory rather than in this object.

    The ledger has one directory per batch, listing its files. A batch is marked planned before any row is written
    and done after the last, so a restart finds an unfinished batch and retries it with the same files. Files are
    identified by `source_path` if the reports have that column, and otherwise by `source_file`.

    The ledger also holds a duplicate index (`repeats-*`): each file's records that also appear in an earlier file.
    It is built once for all pending files, so a batch reads only its own rows and index entries, however many batches
    precede it. The reports are scanned several times, so they should be materialized, for example by `stage_raw_files`.
    """

    def __init__(self, reports: DataFrame, output_dir: str, files_per_batch: int):
        if files_per_batch < 1:
            raise ValueError("A batch needs at least one file")
        self._spark = reports.sparkSession
        has_source_path = "source_path" in reports.columns
        self._reports = (
            reports
            if has_source_path
            else reports.withColumn("source_path", col("source_file"))
        )
        self._files_per_batch = files_per_batch
        self._ledger = f"{output_dir}/ledger"
        self._repeats_are_current = False
        self.outputs = OutputPaths(output_dir)

    @cached_property
    def delivered_files(self) -> DataFrame:
        """The distinct input files, computed once rather than per batch."""
        return materialize(self._reports.select(*_FILE).distinct(), "delivered-files")

    def run(self) -> None:
        """Load all pending files."""
        while (batch := self.write_next_batch()) is not None:
            self.mark_done(batch)

    def write_next_batch(self) -> int | None:
        """Write the first incomplete batch and return its number, or None if no files are pending."""
        batch = self._done_batches()
        if not filesystem.exists(
            self._spark, f"{self._entry(batch)}/_PLANNED"
        ) and not self._plan(batch):
            return None
        files = self._files([batch]).collect()
        batch_rows = self._reports.filter(_source_file_filter(files))
        combined = batch_rows.unionByName(
            self.records_loaded_before(files), allowMissingColumns=True
        )
        classified = judge(
            combined, loaded_before=isnull("source_file"), in_time_order=True
        )
        original_values = when(has_soft_issues(), struct(*MOVEMENT_FIELDS))
        write_batch(
            classified.withColumn("as_delivered", original_values), self.outputs, batch
        )
        return batch

    def mark_done(self, batch: int) -> None:
        """Mark a batch as complete in the ledger."""
        filesystem.write_text(self._spark, f"{self._entry(batch)}/_DONE")
        log.info("Batch %d is done", batch)

    def write_report(self) -> dict[str, int]:
        """Rebuild the quality report from all rows loaded so far and return its nine counters."""
        counters = (
            summarize_stored(self.outputs.read_rows(self._spark)).first().asDict()
        )
        write_report(self._spark, counters, self.outputs, "overwrite")
        return counters

    def finished_files(self) -> DataFrame:
        """Return the `source_file` and `source_path` of every file in a completed batch."""
        return self._files(range(self._done_batches()))

    def records_by_file(self) -> DataFrame:
        """Count `clean_records` and `quarantine_records` per source file from the output tables."""
        counts = [
            count_if(col("destination") == name).alias(f"{name}_records")
            for name in ("clean", "quarantine")
        ]
        return self.outputs.read_rows(self._spark).groupBy("source_file").agg(*counts)

    def records_loaded_before(self, files: list[Row]) -> DataFrame:
        """Return the records in the current batch's files that first appeared in an earlier batch."""
        duplicates = self._spark.read.schema(_REPEATS_SCHEMA).parquet(
            f"{self._latest_repeats()}/records"
        )
        first_seen_in_batch = (
            col("first_path")
            .isin([file.source_path for file in files])
            .eqNullSafe(True)
        )
        return duplicates.filter(
            _source_file_filter(files) & ~first_seen_in_batch
        ).select(*REPORT_FIELDS)

    def _entry(self, batch: int | str) -> str:
        return f"{self._ledger}/batch-{batch}"

    def _done_batches(self) -> int:
        return len(filesystem.glob(self._spark, f"{self._entry('*')}/_DONE"))

    def _files(self, batches: Iterable[int]) -> DataFrame:
        return self._spark.read.schema(_FILE_SCHEMA).parquet(*map(self._entry, batches))

    def _plan(self, batch: int) -> bool:
        """Record the next pending files, in name order, in the ledger. Return False if there are none."""
        for table_path in (self.outputs.clean, self.outputs.quarantine):
            filesystem.make_folder(self._spark, table_path)
        pending_files = self.delivered_files.join(
            self.finished_files(), "source_path", "left_anti"
        ).select(*_FILE)
        pending_files.orderBy(*_FILE).limit(self._files_per_batch).write.parquet(
            self._entry(batch), "overwrite"
        )
        if self._files([batch]).isEmpty():
            return False
        if not self._repeats_are_current and not self._repeats_cover(pending_files):
            self._find_repeats(pending_files, batch)
        self._repeats_are_current = True
        filesystem.write_text(self._spark, f"{self._entry(batch)}/_PLANNED")
        return True

    def _repeat_versions(self) -> int:
        return len(filesystem.glob(self._spark, f"{self._ledger}/repeats-*/_DONE"))

    def _latest_repeats(self) -> str:
        return f"{self._ledger}/repeats-{self._repeat_versions()}"

    def _repeats_cover(self, pending_files: DataFrame) -> bool:
        """Check whether the duplicate index covers exactly the pending files, ignoring files completed since."""
        if not self._repeat_versions():
            return False
        indexed_files = self._spark.read.schema(_FILE_SCHEMA).parquet(
            f"{self._latest_repeats()}/files"
        )
        expected_files = indexed_files.join(
            self.finished_files(), "source_path", "left_anti"
        )
        return (
            expected_files.unionByName(pending_files)
            .groupBy(*_FILE)
            .count()
            .filter("count = 1")
            .isEmpty()
        )

    def _find_repeats(self, pending_files: DataFrame, batch: int) -> None:
        rows = self._reports.join(
            broadcast_if_small(pending_files), "source_path", "left_semi"
        )
        combined = (
            rows.unionByName(self._stored_records(rows), allowMissingColumns=True)
            if batch
            else rows
        )
        # Stored records have null file columns, so they sort ahead of their duplicates in pending files.
        first_path = first("source_path").over(
            Window.partitionBy(*REPORT_FIELDS).orderBy(*_FILE)
        )
        candidates = _find_duplicate_candidates(
            combined.select(*REPORT_FIELDS, *_FILE)
        ).distinct()
        is_duplicate = ~col("first_path").eqNullSafe(col("source_path"))
        duplicates = candidates.withColumn("first_path", first_path).filter(
            is_duplicate
        )

        index_dir = f"{self._ledger}/repeats-{self._repeat_versions() + 1}"
        duplicates_by_file = duplicates.hint(
            "rebalance", "source_file"
        ).sortWithinPartitions(*_FILE)
        duplicates_by_file.write.parquet(f"{index_dir}/records", "overwrite")
        pending_files.write.parquet(f"{index_dir}/files", "overwrite")
        filesystem.write_text(self._spark, f"{index_dir}/_DONE")

    def _stored_records(self, rows: DataFrame) -> DataFrame:
        """Read records from completed batches, limited to the months where `rows` could duplicate them."""
        clean = read_table(
            self._spark, self.outputs.clean, f"{CLEAN_SCHEMA}, {_BATCH_COLUMNS}"
        )
        quarantine = read_table(
            self._spark,
            self.outputs.quarantine,
            f"{QUARANTINE_SCHEMA}, {_BATCH_COLUMNS}",
        )
        return (
            clean.unionByName(quarantine, allowMissingColumns=True)
            .filter(
                month_partition_filter(
                    get_distinct_months(rows.withColumns(month_partition_columns()))
                )
                & ~col("duplicate_row")
            )
            .withColumns(
                {
                    name: coalesce(f"as_delivered.{name}", name)
                    for name in MOVEMENT_FIELDS
                }
            )
            .select(*REPORT_FIELDS)
        )
