"""Stream deduplication backed by a table instead of the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from wakeline.functions.clock import DAY_MS, utc_year_month, period_index
from wakeline.operators.filters import all_of
from wakeline.operators.joins import broadcast_within_limit
from wakeline.sources import filesystem
from wakeline.sources.partitioned import (
    REPLACE_PARTITIONS,
    write_in_place,
    write_partitioned,
)
from wakeline.sources.scratch import WorkingTable

# Batches up to this size are looked up by broadcasting all their row hashes.
SMALL_BATCH_ROWS = 250_000
_BYTES_PER_HASH = 16


class DeduplicationStore:
    """An append-only table of distinct rows, partitioned by event month and batch and sorted by `timestamp`.

    Lookups read only the matching month partitions and skip Parquet pages for other days within them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        ts = col("timestamp")
        self._dates = {
            "day_no": zeroifnull(period_index(ts, DAY_MS)),
            "month_no": utc_year_month(ts),
        }
        self._shared_hashes = WorkingTable("shared-hashes")
        self._matches = WorkingTable("seen-matches")

    def add(self, batch_id: int, rows: DataFrame, in_time_order: bool = False) -> None:
        """Store the rows first seen in a batch. Replaying the batch overwrites them.

        Set `in_time_order` to skip the shuffle when the rows are already range-partitioned by time.
        """
        dated_rows = rows.select(*self._columns).withColumns(
            {**self._dates, "batch": lit(batch_id)}
        )
        write = write_in_place if in_time_order else write_partitioned
        write(dated_rows, self._path, REPLACE_PARTITIONS, ["month_no", "batch"])

    def resembling(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Return rows from earlier batches that match `rows` by hash. Hash collisions may cause false positives.

        For a large batch, only the hashes are shuffled and joined, and full rows are then fetched for the matches.
        The result is valid until the next call.
        """
        days = (
            rows.withColumns(self._dates).groupBy(*self._dates).count().collect()
            if batch_id
            else []
        )
        month_dirs = {f"{self._path}/month_no={day.month_no}" for day in days}
        reader = self._spark.read.schema(f"{self._schema}, day_no bigint, batch bigint")
        existing_dirs = [
            month_dir
            for month_dir in month_dirs
            if filesystem.exists(self._spark, month_dir)
        ]
        if not existing_dirs:
            return reader.parquet().select(*self._columns)

        stored = reader.option("basePath", self._path).parquet(*existing_dirs)
        seen = stored.filter(
            (col("batch") < batch_id) & col("day_no").isin([day.day_no for day in days])
        )
        row_hash = xxhash64(*self._columns)

        def lookup_by_hash(hashes: DataFrame, hash_count: int) -> DataFrame:
            lookup_hashes = broadcast_within_limit(hashes, _BYTES_PER_HASH * hash_count)
            return seen.join(
                lookup_hashes, row_hash == col("sought"), "left_semi"
            ).select(*self._columns)

        batch_hashes = rows.select(row_hash.alias("sought")).distinct()
        row_count = sum(day["count"] for day in days)
        if row_count <= SMALL_BATCH_ROWS:
            return lookup_by_hash(batch_hashes, row_count)
        matching_hashes = seen.select(row_hash.alias("sought")).join(
            batch_hashes.hint("merge"), "sought", "left_semi"
        )
        materialized_hashes, metrics = self._shared_hashes.replace(
            matching_hashes, count=count("*")
        )
        return self._matches.replace(
            lookup_by_hash(materialized_hashes, metrics["count"])
        )[0]

    def mark_new(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Add an `is_new` flag for rows not seen in earlier batches. `rows` must be distinct and is read three times."""
        candidates = self.resembling(batch_id, rows).select(
            struct(*self._columns).alias("earlier")
        )
        join_condition = all_of(
            col(name).eqNullSafe(col("earlier")[name]) for name in self._columns
        )
        return rows.join(candidates, join_condition, "left").select(
            *rows.columns, isnull("earlier").alias("is_new")
        )
