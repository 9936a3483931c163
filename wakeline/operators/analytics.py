"""Analytical queries over clean positions: counts, listings and grouped statistics."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType

from wakeline.functions.aggregates import exact_column, metric_statistics, record_count
from wakeline.functions.clock import month_partition_columns
from wakeline.operators.classify import (
    to_positions,
    clean_reports,
    filter_usable_reports,
)
from wakeline.operators.filters import NO_FILTERS, Filters, require_columns
from wakeline.schema import REPORT_FIELDS

# Defaults for listings and grouped statistics.
DEFAULT_COLUMNS = ("timestamp", "vessel_id", "lon", "lat", "speed", "year", "month")
DEFAULT_ROW_LIMIT = 20
DEFAULT_METRICS = ("speed",)
DEFAULT_GROUP_LIMIT = 50

_BUCKETS_PER_ROW = 8
# Rows fetched per requested row on each successive preview attempt.
_PREVIEW_OVERFETCH_FACTORS = (2, 32, 512)


def name_list(text: str) -> list[str]:
    """Parse comma-separated column names, ignoring surrounding whitespace and empty items."""
    return list(filter(None, map(str.strip, text.split(","))))


def count_positions(positions: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return a single row with the count of `records` that match the filters."""
    return filters.apply(positions).agg(record_count())


def count_by_filter(
    positions: DataFrame, named_filters: Mapping[str, Filters]
) -> DataFrame:
    """Count matches for each named filter in a single scan, returning `request` and `records` columns."""
    require_columns(
        positions,
        (name for filters in named_filters.values() for name in filters.columns),
    )
    count_exprs = [
        struct(
            lit(name).alias("request"), count_if(filters.condition()).alias("records")
        )
        for name, filters in named_filters.items()
    ]
    return positions.agg(array(*count_exprs).alias("answers")).select(inline("answers"))


def _get_top_n(
    df: DataFrame,
    sort_by: str | None,
    descending: bool,
    tiebreakers: Sequence[str],
    limit: int | None,
) -> DataFrame:
    """Apply sort and limit together so that Spark runs a per-partition top-N instead of a full sort."""
    if sort_by:
        sort_key = exact_column(sort_by)
        df = df.orderBy(
            sort_key.desc() if descending else sort_key,
            *[exact_column(c) for c in tiebreakers if c != sort_by],
        )
    return df if limit is None else df.limit(max(limit, 0))


def list_positions(
    positions: DataFrame,
    filters: Filters = NO_FILTERS,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    sort_by: str | None = None,
    descending: bool = False,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return the first `limit` positions that match the filters.

    `columns` may be `"*"` or empty to select all columns, and need not include `sort_by`. Ties are broken by the
    selected columns in order, so sorted output is deterministic.
    """
    selected = positions.columns if list(columns) in ([], ["*"]) else list(columns)
    require_columns(positions, [*filters.columns, *selected, *filter(None, [sort_by])])
    return _get_top_n(
        filters.apply(positions), sort_by, descending, selected, limit
    ).select(*map(exact_column, selected))


def build_top_n_time_filter(
    positions: DataFrame, limit: int, newest_first: bool
) -> Column:
    """Build a predicate that keeps at least the first `limit` distinct timestamps, and rarely many more.

    Timestamps are hashed into buckets, each keeping only its first in sort order. These values are distinct, so the
    one at rank `limit` is a safe cutoff, and each task shuffles at most one value per bucket.
    """
    ts, bound = col("timestamp"), col("bound")
    bucket = pmod(F.hash(ts), lit(_BUCKETS_PER_ROW * max(limit, 1)))
    bucket_bounds = positions.groupBy(bucket).agg(
        (F.max(ts) if newest_first else F.min(ts)).alias("bound")
    )
    cutoff = (
        bucket_bounds.orderBy(bound.desc() if newest_first else bound)
        .offset(max(limit - 1, 0))
        .first()
    )
    if cutoff is None:
        return lit(True)
    return ts >= cutoff.bound if newest_first else ts <= cutoff.bound


def list_raw_positions(
    reports: DataFrame,
    filters: Filters = NO_FILTERS,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    newest_first: bool = False,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """List positions in timestamp order directly from raw reports, matching `list_positions` on the clean table.

    Duplicates share a timestamp, so only the few reports within the top-N time cutoff need to be deduplicated.
    """
    in_period = reports.where(filters.implied_times())
    matches = filters.apply(to_positions(in_period.select(*REPORT_FIELDS)))
    candidates = in_period.where(build_top_n_time_filter(matches, limit, newest_first))
    return list_positions(
        clean_reports(candidates), filters, columns, "timestamp", newest_first, limit
    )


def filter_raw_reports(reports: DataFrame, filters: Filters) -> DataFrame:
    """Return the raw fields of reports that match the filters after cleaning. Duplicates are kept."""
    dated = (
        filter_usable_reports(reports)
        .where(filters.implied_times())
        .withColumns(month_partition_columns())
    )
    candidates = dated.where(filters.implied_before_repair()).withColumn(
        "as_delivered", struct(*REPORT_FIELDS)
    )
    return filters.apply(to_positions(candidates)).select("as_delivered.*")


def preview_raw_positions(
    reports: DataFrame,
    filters: Filters = NO_FILTERS,
    columns: str | Sequence[str] = DEFAULT_COLUMNS,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return up to `limit` matching clean rows from raw reports, unsorted. `columns` may be a comma-separated string.

    Fetches a small multiple of `limit` and retries with more only if too few rows remain after deduplication. If the
    last attempt still falls short, all matching reports are deduplicated.
    """
    records = filter_raw_reports(reports, filters)
    limit = max(limit, 0)
    for overfetch_factor in _PREVIEW_OVERFETCH_FACTORS:
        fetched_rows = records.take(overfetch_factor * limit)
        arrow_table = pa.Table.from_pylist(
            [row.asDict() for row in fetched_rows], to_arrow_schema(records.schema)
        )
        preview = reports.sparkSession.createDataFrame(arrow_table)
        if (
            len(fetched_rows) < overfetch_factor * limit
            or preview.distinct().count() >= limit
        ):
            records = preview
            break
    selected = name_list(columns) if isinstance(columns, str) else columns
    return list_positions(
        to_positions(records.distinct()), columns=selected, limit=limit
    )


def compute_grouped_statistics(
    positions: DataFrame,
    filters: Filters = NO_FILTERS,
    group_by: Sequence[str] = (),
    metrics: Sequence[str] = DEFAULT_METRICS,
    order_by: str | None = None,
    descending: bool = False,
    limit: int | None = DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Compute the `records` count and each metric's min, max, mean and standard deviation for the first `limit` groups.

    Empty `group_by` gives one global row, and empty `metrics` gives only the count. `order_by` can be any output
    column; ties are broken by the grouping keys. `limit=None` returns all groups.
    """
    keys, metrics = list(dict.fromkeys(group_by)), list(dict.fromkeys(metrics))
    require_columns(positions, [*filters.columns, *keys, *metrics])
    non_numeric = [
        name
        for name in metrics
        if not isinstance(positions.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise ValueError(f"Metrics must be numeric columns: {', '.join(non_numeric)}")

    statistics = [record_count(), *metric_statistics(*metrics)]
    groups = filters.apply(positions).groupBy(*map(exact_column, keys)).agg(*statistics)
    require_columns(groups, filter(None, [order_by]))
    return _get_top_n(groups, order_by, descending, keys, limit)
