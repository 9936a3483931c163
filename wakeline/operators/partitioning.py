"""Size shuffle partitions by row count, so that memory per task does not grow with the table.

Spark sizes partitions by compressed bytes. Reports are highly compressible, and every sort or aggregation in a task
keeps its own copy of them, so a partition of the default size can take gigabytes of memory.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000


def repartition_by_row_count(
    rows: DataFrame,
    *keys: str,
    by_range: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `keys` so that partitions hold at most `ROWS_PER_TASK` rows on average.

    Hot keys must already be aggregated. The input is counted eagerly, so cache it if it is expensive to compute.
    If each row holds an array of other rows, pass those underlying rows as `sized_by` to count them instead.
    """
    repartition = rows.repartitionByRange if by_range else rows.repartition
    rows_to_count = rows if sized_by is None else sized_by
    min_partitions = rows_to_count.count() / ROWS_PER_TASK
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        repartition(math.ceil(min_partitions / parallelism) * parallelism, *keys)
        if min_partitions > 1
        else repartition(*keys)
    )
