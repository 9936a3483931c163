"""Aggregate expressions shared by many reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_pop, when

# Maps each output column suffix to its aggregate function. `stddev` is the population standard deviation.
STATISTICS = {"min": F.min, "max": F.max, "avg": avg, "stddev": stddev_pop}


def exact_column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def record_count() -> Column:
    """Count all rows, including those with nulls, as `records`."""
    return count("*").alias("records")


def metric_statistics(*metrics: str) -> list[Column]:
    """Return `<metric>_min`, `_max`, `_avg` and `_stddev` aggregates for each metric, ignoring nulls."""
    return [
        agg_func(exact_column(metric)).alias(f"{metric}_{suffix}")
        for metric in metrics
        for suffix, agg_func in STATISTICS.items()
    ]


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
