"""Read and write partitioned Parquet tables, primarily positions partitioned by year and month."""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wakeline.schema import MONTH_KEYS, STORE_SCHEMA

SAVE_MODES = ("overwrite", "append", "ignore", "error")
# Additional save mode for this module's writers: dynamic overwrite of only the partitions that receive rows.
REPLACE_PARTITIONS = "replace_partitions"
# Parquet's default 1 MB dictionary holds about 15,000 vessel IDs, after which it falls back to plain encoding.
# Timestamps and coordinates have high cardinality, so dictionary encoding them would only add overhead.
_PARQUET_ENCODING_OPTIONS = {
    "parquet.dictionary.page.size": 8 * 1024 * 1024,
    **{
        f"parquet.enable.dictionary#{name}": False
        for name in ("timestamp", "event_ts", "lon", "lat")
    },
}

Month = tuple[int | None, int | None]


def write_in_place(
    rows: DataFrame, path: str, mode: str = "error", keys: Sequence[str] = MONTH_KEYS
) -> None:
    """Write reports as Parquet partitioned by `keys` without a shuffle. Use when each task holds few partition values.

    Each file is sorted by timestamp so that time filters can skip most pages.
    """
    is_dynamic_overwrite = mode == REPLACE_PARTITIONS
    (
        rows.sortWithinPartitions(*keys, "timestamp")
        .write.mode("overwrite" if is_dynamic_overwrite else mode)
        .option(
            "partitionOverwriteMode", "dynamic" if is_dynamic_overwrite else "static"
        )
        .options(**_PARQUET_ENCODING_OPTIONS)
        .partitionBy(*keys)
        .parquet(path)
    )


def write_partitioned(
    rows: DataFrame, path: str, mode: str = "error", keys: Sequence[str] = MONTH_KEYS
) -> None:
    """Rebalance arbitrarily distributed reports and write them as Parquet partitioned by `keys`.

    The rebalance hint lets Spark split skewed partitions and coalesce small ones, so a high-volume month causes
    neither a straggler task nor many small files.
    """
    write_in_place(rows.hint("rebalance", *keys), path, mode, keys)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with an explicit schema, keeping partition columns in schema order. The table may have no files."""
    struct_type = StructType.fromDDL(schema)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def read_positions(
    spark: SparkSession, path: str, schema_if_empty: str = STORE_SCHEMA
) -> DataFrame:
    """Read a positions table with an inferred schema, falling back to `schema_if_empty` if it has no data files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_table(spark, path, schema_if_empty)


def get_distinct_months(rows: DataFrame) -> list[Month]:
    """Return a DataFrame's distinct (year, month) pairs, one for each partition it would be written to."""
    return [tuple(row) for row in rows.select(*MONTH_KEYS).distinct().collect()]


def month_partition_filter(months: Iterable[Month]) -> Column:
    """Build a partition filter for the given months. (None, None) selects the partition of out-of-range timestamps."""
    months = list(months)
    year_month = col("year") * 100 + col("month")
    matches_month = year_month.isin(
        [year * 100 + month for year, month in months if year is not None]
    )
    return (
        matches_month | year_month.isNull() if (None, None) in months else matches_month
    )
