"""Incremental loads into a positions table partitioned by year and month.

Every load is idempotent: rerunning it with the same input leaves the table's rows unchanged. The jobs support both
a table with only the report fields and a full clean table, and preserve the table's existing columns. They scan
the input more than once, so cache it if it is expensive to read.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import month_partition_columns
from wakeline.operators import classify, merge
from wakeline.operators.filters import Filters, any_of
from wakeline.schema import MONTH_KEYS
from wakeline.session import session_settings
from wakeline.sources import filesystem
from wakeline.sources.partitioned import (
    REPLACE_PARTITIONS,
    month_partition_filter,
    get_distinct_months,
    read_positions,
    write_in_place,
    write_partitioned,
)
from wakeline.sources.reports import TIMESTAMP_FORMAT
from wakeline.sources.scratch import materialize

# Columns present only while a table is being loaded in batches or from a stream.
_LOAD_COLUMNS = ("batch", "as_delivered")
# Spark packs small files into one task unless the file open cost exceeds the maximum partition size.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1t"}


class PositionStore:
    """A Parquet table of positions at a given path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def create(cls, positions: DataFrame, path: str) -> "PositionStore":
        """Create a store from the given rows, without cleaning or deduplicating them."""
        write_partitioned(positions.withColumns(month_partition_columns()), path)
        return cls(positions.sparkSession, path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_positions(self._spark, self.path)

    def append_new(self, reports: DataFrame) -> None:
        """Append clean input rows that are not already in the table. Existing files are read but never rewritten."""
        existing = self._months_touched_by(reports)
        write_in_place(
            merge.find_new_records(reports, existing).select(*existing.columns),
            self.path,
            "append",
        )

    def replace_months(
        self, reports: DataFrame, months: Sequence[tuple[int, int]]
    ) -> None:
        """Overwrite the given (year, month) partitions with the clean input rows for those months."""
        in_period = any_of(
            Filters(year=year, month=month).implied_times() for year, month in months
        )
        usable_reports = classify.filter_usable_reports(
            reports.filter(in_period)
        ).withColumns(month_partition_columns())
        month_reports = usable_reports.filter(month_partition_filter(months))
        incoming = classify.build_clean_table(month_reports).select(
            *self._read_to_change().columns
        )
        write_in_place(incoming, self.path, REPLACE_PARTITIONS)
        # Dynamic overwrite only replaces partitions that receive rows, so empty months must be cleared explicitly.
        for year, month in set(months) - set(get_distinct_months(month_reports)):
            incoming.drop(*MONTH_KEYS).limit(0).write.parquet(
                f"{self.path}/year={year}/month={month}", "overwrite"
            )

    def upsert(self, reports: DataFrame, all_months: bool = False) -> DataFrame:
        """Upsert reports by vessel and timestamp, so corrected values replace earlier ones.

        Only months present in the input are merged, unless `all_months` is set, which also deduplicates the other
        months on the same key. Only changed months are rewritten. Returns the merged rows with an `outcome` column.
        """
        existing = (
            self._read_to_change() if all_months else self._months_touched_by(reports)
        )
        merged = materialize(
            merge.upsert_positions(classify.repair_reports(reports), existing), "merged"
        )
        changed_months = get_distinct_months(
            merge.find_changed_months(merged, existing)
        )
        with session_settings(merged.sparkSession, _ONE_FILE_PER_TASK):
            write_in_place(
                merged.filter(month_partition_filter(changed_months)).select(
                    *existing.columns
                ),
                self.path,
                REPLACE_PARTITIONS,
            )
        return merged.drop("is_new", *MONTH_KEYS)

    def compact(self) -> DataFrame:
        """Deduplicate the table, compact it into full-sized files and return a per-month report.

        The new table is written to a sibling staging path and swapped in only once complete. The old table is kept at
        `<path>.before-<time>` and must be deleted manually. Compaction removes the batch partitions, so any batched
        load must have finished first.
        """
        timestamp = f"{datetime.now(timezone.utc):{TIMESTAMP_FORMAT}}"
        staging_path = f"{self.path}.compacting-{timestamp}"
        backup_path = f"{self.path}.before-{timestamp}"
        write_partitioned(
            merge.deduplicate_stored(self.read().drop(*_LOAD_COLUMNS)), staging_path
        )
        filesystem.rename(self._spark, self.path, backup_path)
        try:
            filesystem.rename(self._spark, staging_path, self.path)
        except Exception:
            filesystem.rename(self._spark, backup_path, self.path)
            raise
        return merge.build_compaction_report(
            read_positions(self._spark, backup_path), self.read()
        )

    def _read_to_change(self) -> DataFrame:
        existing = self.read()
        if set(_LOAD_COLUMNS) & set(existing.columns):
            raise ValueError(
                f"{self.path} is still laid out in batches; compact it before loading more into it"
            )
        return existing

    def _months_touched_by(self, reports: DataFrame) -> DataFrame:
        return self._read_to_change().filter(
            month_partition_filter(
                get_distinct_months(reports.withColumns(month_partition_columns()))
            )
        )
