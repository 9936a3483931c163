"""Sort keys for use inside `min(struct(...))` and `max(struct(...))`.

Unlike a ranking window, an aggregate can select one row per group alongside other aggregates and in streaming queries.
Structs always compare ascending with nulls first, so other sort orders are encoded as extra keys.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, isnull


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort keys with NaN after numbers and nulls last, preserving the column names."""
    return [
        key
        for name in col_names
        for key in (isnull(name).alias(f"{name}_is_null"), col(name))
    ]


def newest_first(col_name: str) -> Column:
    """Return a descending sort key for a bigint timestamp. Uses bitwise NOT because negation can overflow."""
    return bitwise_not(col_name).alias(f"{col_name}_flipped")
