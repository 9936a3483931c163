"""Storage usage metrics for datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    split,
    transform,
    when,
)

from wakeline.functions.aggregates import total
from wakeline.functions.paths import base_name, parent
from wakeline.functions.text import size_text

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compute_folder_sizes(entries: DataFrame) -> DataFrame:
    """Compute the recursive folder count (including itself), file count and size of each folder in a recursive listing.

    Files are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    is_dir, folder = col("is_dir"), col("folder")
    direct_totals = entries.groupBy(
        when(is_dir, col("path")).otherwise(parent(col("path"))).alias("folder")
    ).agg(
        count_if(is_dir).alias("dir_count"),
        count_if(~is_dir).alias("file_count"),
        total("size_bytes", ~is_dir).alias("content_size_bytes"),
    )
    path_parts = split(folder, "/")
    depths = sequence(lit(1), array_size(path_parts))
    path_prefixes = transform(
        depths, lambda depth: array_join(F.slice(path_parts, 1, depth), "/")
    )
    is_listed = bool_or((col("path") == folder) & (col("dir_count") > 0))
    sums = [
        F.sum(name).alias(name)
        for name in ("dir_count", "file_count", "content_size_bytes")
    ]
    return (
        direct_totals.withColumn("path", explode(path_prefixes))
        .groupBy("path")
        .agg(*sums, is_listed.alias("is_listed"))
        .filter("is_listed")
        .drop("is_listed")
        .withColumn("content_size_human", size_text(col("content_size_bytes")))
    )


def find_compaction_candidates(
    entries: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return folders whose Parquet files can be compacted into fewer target-sized files, largest reduction first."""
    path = col("path")
    target_file_count = greatest(ceil(F.sum("size_bytes") / target_file_bytes), lit(1))
    return (
        entries.filter(~col("is_dir") & base_name(path).rlike(r"^[^_.].*\.parquet$"))
        .groupBy(parent(path).alias("path"))
        .agg(
            count("*").alias("data_files"),
            F.sum("size_bytes").alias("size_bytes"),
            (count("*") - target_file_count).alias("surplus_files"),
        )
        .filter(col("surplus_files") > 0)
        .orderBy(desc("surplus_files"), "path")
    )
