"""Row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

_MIN_BUCKETS = 256


def add_group_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a consecutive zero-based row number within each non-null value of `group_col`.

    Each group is bucketed by a hash of `key_cols`, with at least one bucket per shuffle partition. Rows are sorted only
    within a bucket, then offset by the row count of the preceding buckets. The input is scanned twice.
    """
    num_buckets = max(
        _MIN_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = df.withColumn("lot", pmod(xxhash64(*key_cols), lit(num_buckets)))
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("lot")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy(group_col, "lot")
        .count()
        .select(group_col, "lot", offset.alias("lot_start"))
    )
    row_index = (
        row_number().over(Window.partitionBy(group_col, "lot").orderBy(*key_cols)) - 1
    )
    return bucketed.join(bucket_offsets, [group_col, "lot"]).select(
        *df.columns, (col("lot_start") + row_index).alias(output_col)
    )
