"""Streaming alerts that late reports can extend, merge, split or retract.

Both jobs group reports into *sessions*: intervals with no long inactivity gap. Merging two sets of sessions is
equivalent to sessionizing all their reports, so each micro-batch is sessionized and merged with the stored sessions it
can affect. Stored sessions are split at month boundaries, so a batch reads only the partitions for its own months.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, lit, struct, when

from wakeline.functions.clock import MINUTE_MS, elapsed_ms, utc_year_month, period_start
from wakeline.functions.ordering import newest_first, nulls_last
from wakeline.functions.quality import SLOW_KNOTS, finite_speed
from wakeline.operators.classify import filter_usable_reports
from wakeline.operators.tracks import MAX_SILENCE_MS, cumulative_window
from wakeline.operators.zones import ZoneIndex
from wakeline.session import run_concurrently
from wakeline.sources.scratch import cached, computed_once
from wakeline.streaming.job import StreamJob
from wakeline.streaming.keyed_table import KeyedTable
from wakeline.streaming.seen_rows import DeduplicationStore


@dataclass(frozen=True)
class _SessionSpec:
    """Grouping keys, maximum inactivity gap and aggregates for sessionization.

    The aggregates must be mergeable, as they are reapplied to their own output.
    """

    keys: Sequence[str]
    max_pause_ms: int
    aggregates: Sequence[Column]

    def by_slot(self, events: DataFrame) -> DataFrame:
        """Aggregate events into one session per key and time bucket.

        A bucket is too short to contain a session-ending gap, so no window function is needed.
        """
        ts = col("timestamp")
        bucket_columns = {
            "start_ts": ts,
            "end_ts": ts,
            "spell": period_start(ts, self.max_pause_ms),
        }
        return self._combine(
            events.withColumns({**bucket_columns, "month_no": utc_year_month(ts)})
        )

    def overall(self, sessions: DataFrame) -> DataFrame:
        """Collapse each key's sessions into one, from the earliest start to the latest end, ignoring gaps."""
        return self._combine(sessions.withColumn("spell", lit(0)))

    def merge(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most `max_pause_ms` apart.

        Even a hot key contributes at most two rows per time bucket.
        """
        window = Window.partitionBy(*self.keys).orderBy("start_ts", "end_ts")
        prev_max_end = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_continuation = (
            elapsed_ms(prev_max_end, col("start_ts")) <= self.max_pause_ms
        ).eqNullSafe(True)
        with_starts = sessions.withColumn(
            "opens", when(~is_continuation, col("start_ts"))
        )
        return self._combine(
            with_starts.withColumn(
                "spell", F.max("opens").over(cumulative_window(window))
            )
        )

    def _combine(self, sessions: DataFrame) -> DataFrame:
        bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
        return (
            sessions.groupBy(*self.keys, "spell")
            .agg(*bounds, *self.aggregates)
            .drop("spell")
        )


def _with_next_start(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sessions.withColumn(
        "next_ts", lead("start_ts").over(Window.partitionBy(*keys).orderBy("start_ts"))
    )


class ReportingGaps(StreamJob):
    """Track closed reporting gaps longer than 30 minutes that began while a vessel was under way."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "vessel_id string, month_no int, start_ts bigint, end_ts bigint, lon double, lat double, speed double, "
            "next_ts bigint"
        )
        keys = ["vessel_id", "month_no"]
        # One row per session, with its last position and the next session's start, to find gaps within a month.
        self._spells = KeyedTable(
            spark, f"{output_dir}/spells", schema, [*keys, "start_ts"], col("month_no")
        )
        # The same columns rolled up per vessel and month, to find gaps between months.
        self._months = KeyedTable(spark, f"{output_dir}/months", schema, keys)
        last_fix = F.min(
            struct(newest_first("end_ts"), "lon", "lat", *nulls_last("speed"))
        )
        self._rule = _SessionSpec(
            keys,
            MAX_SILENCE_MS,
            [last_fix[name].alias(name) for name in ("lon", "lat", "speed")],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_usable_reports(stream).select(
            "vessel_id", "timestamp", "lon", "lat", finite_speed().alias("speed")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        spec = self._rule
        with computed_once(spec.by_slot(batch)) as incoming:
            sessions = self._spells.read_before(
                batch_id, incoming.select(*spec.keys).distinct()
            )
            months = self._months.read_before(
                batch_id, incoming.select("vessel_id").distinct()
            )
            new_sessions = _with_next_start(
                spec.merge(sessions.drop("next_ts").unionByName(incoming)), spec.keys
            )
            new_months = _with_next_start(
                spec.overall(months.drop("next_ts").unionByName(incoming)),
                ["vessel_id"],
            )
            run_concurrently(
                incoming.sparkSession,
                lambda: self._spells.replace(batch_id, sessions, new_sessions),
                lambda: self._months.replace(batch_id, months, new_months),
            )

    def result(self) -> DataFrame:
        is_gap = (elapsed_ms(col("end_ts"), col("next_ts")) > MAX_SILENCE_MS) & (
            col("speed") > SLOW_KNOTS
        )
        before_gaps = (
            self._spells.read().unionByName(self._months.read()).filter(is_gap)
        )
        return before_gaps.selectExpr(
            "vessel_id",
            "end_ts AS start_ts",
            "next_ts AS end_ts",
            "lon",
            "lat",
            "speed",
        )


class SpeedingEpisodes(StreamJob):
    """Maintain one alert per session in which a vessel exceeds a zone's speed limit."""

    MAX_PAUSE_MS = 10 * MINUTE_MS
    _KEYS = ["zone_id", "vessel_id"]

    def __init__(self, spark: SparkSession, output_dir: str, zones: DataFrame):
        super().__init__(spark, output_dir)
        self._zones = ZoneIndex(zones.filter(isnotnull("speed_limit")), "speed_limit")
        key_ddl = "zone_id bigint, vessel_id string"
        keys = [*self._KEYS, "month_no"]
        schema = f"{key_ddl}, month_no int, start_ts bigint, end_ts bigint, instants bigint, speed_max double"
        self._episodes = KeyedTable(
            spark,
            f"{output_dir}/episodes",
            schema,
            [*keys, "start_ts"],
            col("month_no"),
        )
        self._seen = DeduplicationStore(
            spark, f"{output_dir}/seen", f"{key_ddl}, timestamp bigint"
        )
        aggregates = [
            F.sum("instants").alias("instants"),
            F.max("speed_max").alias("speed_max"),
        ]
        self._rule = _SessionSpec(keys, self.MAX_PAUSE_MS, aggregates)

    def changes(self, stream: DataFrame) -> DataFrame:
        speeding = (col("speed") > col("speed_limit")) & (col("speed") < float("inf"))
        return (
            self._zones.join(filter_usable_reports(stream))
            .filter(speeding)
            .select(*self._KEYS, "timestamp", "speed")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(
                batch.groupBy(*self._KEYS, "timestamp").agg(
                    F.max("speed").alias("speed_max")
                )
            ) as violations,
            cached(self._seen.mark_new(batch_id, violations)) as marked,
            computed_once(
                self._rule.by_slot(
                    marked.withColumn("instants", col("is_new").cast("bigint"))
                )
            ) as incoming,
        ):
            affected = self._episodes.read_before(
                batch_id, incoming.select(*self._rule.keys).distinct()
            )
            run_concurrently(
                incoming.sparkSession,
                lambda: self._episodes.replace(
                    batch_id, affected, self._rule.merge(affected.unionByName(incoming))
                ),
                lambda: self._seen.add(batch_id, marked.filter("is_new")),
            )

    def result(self) -> DataFrame:
        return replace(self._rule, keys=self._KEYS).merge(self._episodes.read())
