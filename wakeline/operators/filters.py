"""Filter options shared by the count, show, stats and export commands."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_add

from wakeline.functions.clock import DAY_MS, epoch_ms, utc_date
from wakeline.functions.quality import needs_repair
from wakeline.schema import MONTH_KEYS


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError if any column is missing. Unlike in Spark, names are case-sensitive."""
    missing = {name for name in names if name not in df.columns}
    if missing:
        raise ValueError(
            "Missing columns in input dataset: " + ", ".join(sorted(missing))
        )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


@dataclass(frozen=True)
class Filters:
    """Conditions on positions, all of which must hold. `None` and an empty `vessel_id` mean no condition.

    Bounds are inclusive and times are epoch milliseconds. A null speed fails any speed bound, while NaN exceeds every
    number. `where` holds one or more custom Spark SQL predicates.
    """

    vessel_id: str | None = None
    from_ts: int | None = None
    to_ts: int | None = None
    year: int | None = None
    month: int | None = None
    min_speed: float | None = None
    max_speed: float | None = None
    where: str | Sequence[str] = ()

    def _comparisons(self) -> list[tuple]:
        options = [
            ("vessel_id", operator.eq, self.vessel_id or None),
            ("timestamp", operator.ge, self.from_ts),
            ("timestamp", operator.le, self.to_ts),
            ("year", operator.eq, self.year),
            ("month", operator.eq, self.month),
            ("speed", operator.ge, self.min_speed),
            ("speed", operator.le, self.max_speed),
        ]
        return [
            (name, compare, value)
            for name, compare, value in options
            if value is not None
        ]

    @property
    def columns(self) -> set[str]:
        """The columns required by the options. Columns in `where` predicates are left for Spark to resolve."""
        return {name for name, _, _ in self._comparisons()}

    def condition(self) -> Column:
        """Build the combined predicate. Columns are compared directly to allow Parquet predicate pushdown."""
        comparisons = [
            compare(col(name), value) for name, compare, value in self._comparisons()
        ]
        return all_of([*comparisons, *self._free_conditions()])

    def _free_conditions(self) -> list[Column]:
        return [
            expr(sql)
            for sql in ([self.where] if isinstance(self.where, str) else self.where)
        ]

    def implied_before_repair(self) -> Column:
        """Build a pre-filter for raw reports that could match once their invalid movement values are nulled.

        A bound can only match a value left intact, while a `where` predicate may also match because one is nulled.
        """
        comparisons = [
            compare(col(name), value) for name, compare, value in self._comparisons()
        ]
        return all_of(
            [
                *comparisons,
                *[needs_repair() | condition for condition in self._free_conditions()],
            ]
        )

    def implied_partitions(self) -> Column:
        """Derive a predicate on `year` and `month` from the time bounds, for partition pruning.

        A one-day margin keeps this correct for a table that another tool partitioned in local time.
        """
        bounds = [
            (self.from_ts, operator.ge, -DAY_MS),
            (self.to_ts, operator.le, DAY_MS),
        ]
        conditions = []
        for ts, compare, margin in bounds:
            if ts is not None:
                date = utc_date(try_add(lit(ts).cast("bigint"), lit(margin)))
                in_range = compare(
                    col("year") * 12 + col("month"), F.year(date) * 12 + F.month(date)
                )
                conditions.append(coalesce(in_range, lit(True)))
        return all_of(conditions)

    def implied_times(self) -> Column:
        """Derive a timestamp predicate from `year` and `month`, to skip row groups in unpartitioned input."""
        if self.year is None or not 1 <= self.year < 9999:
            return lit(True)
        first_month, last_month = (
            (self.month, self.month) if self.month in range(1, 13) else (1, 12)
        )
        end_ts = epoch_ms(self.year + last_month // 12, last_month % 12 + 1)
        return col("timestamp").between(epoch_ms(self.year, first_month), end_ts - 1)

    def apply(self, positions: DataFrame) -> DataFrame:
        """Return the positions that match all filters."""
        require_columns(positions, self.columns)
        filtered = positions.filter(self.condition())
        return (
            filtered.filter(self.implied_partitions())
            if set(MONTH_KEYS) <= set(positions.columns)
            else filtered
        )


NO_FILTERS = Filters()
