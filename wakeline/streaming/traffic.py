"""Streaming traffic views: hourly statistics, last known positions and port occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    try_subtract,
)

from wakeline.functions.aggregates import metric_statistics, record_count
from wakeline.functions.clock import HOUR_MS, MINUTE_MS, utc_year_month, period_start
from wakeline.functions.ordering import newest_first, nulls_last
from wakeline.functions.quality import finite_speed, sanitized_movement_columns
from wakeline.operators.classify import filter_usable_reports
from wakeline.operators.zones import ZoneIndex, filter_zones_by_kind
from wakeline.schema import MEASURES, REPORT_FIELDS, REPORT_SCHEMA
from wakeline.sources.scratch import cached
from wakeline.streaming.job import DeduplicatingJob, StreamJob
from wakeline.streaming.keyed_table import KeyedTable


def _merge_hourly_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge stored and incoming hourly statistics. Expects at most two rows per hour."""
    count = col("speed_count")
    mean = col("speed_avg")
    pooled_count = F.sum(count)
    sum_sq_within = F.sum(count * col("speed_stddev") ** 2)
    sum_sq_between = try_divide(
        (F.max(mean) - F.min(mean)) ** 2 * F.min(count) * F.max(count), pooled_count
    )
    return partial_stats.groupBy("hour_ts").agg(
        F.sum("records").alias("records"),
        F.min("speed_min").alias("speed_min"),
        F.max("speed_max").alias("speed_max"),
        try_divide(F.sum(count * mean), pooled_count).alias("speed_avg"),
        sqrt(try_divide(sum_sq_within + sum_sq_between, pooled_count)).alias(
            "speed_stddev"
        ),
        pooled_count.alias("speed_count"),
    )


class HourlyStats(DeduplicatingJob):
    """Maintain record counts and speed statistics per UTC hour, ignoring duplicate records."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, REPORT_SCHEMA)
        schema = (
            "hour_ts bigint, records bigint, speed_min double, speed_max double, speed_avg double, "
            "speed_stddev double, speed_count bigint"
        )
        self._hours = KeyedTable(
            spark,
            f"{output_dir}/hours",
            schema,
            ["hour_ts"],
            utc_year_month(col("hour_ts")),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_usable_reports(stream).select(*REPORT_FIELDS)

    def count(self, new_rows: DataFrame, batch_id: int) -> None:
        aggregates = [
            record_count(),
            *metric_statistics("speed"),
            F.count("speed").alias("speed_count"),
        ]
        hour_ts = period_start(col("timestamp"), HOUR_MS).alias("hour_ts")
        with cached(
            new_rows.withColumn("speed", finite_speed())
            .groupBy(hour_ts)
            .agg(*aggregates)
        ) as batch_stats:
            stored_stats = self._hours.read_before(
                batch_id, batch_stats.select("hour_ts")
            )
            self._hours.upsert(
                batch_id, _merge_hourly_stats(stored_stats.unionByName(batch_stats))
            )

    def result(self) -> DataFrame:
        return self._hours.read().drop("speed_count")


class LatestPositions(StreamJob):
    """Maintain the latest clean report per vessel by event time, regardless of arrival order."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._vessels = KeyedTable(
            spark, f"{output_dir}/vessels", REPORT_SCHEMA, ["vessel_id"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        latest = F.min(
            struct(newest_first("timestamp"), *nulls_last(*MEASURES), "timestamp")
        ).alias("newest")
        sanitized = filter_usable_reports(stream).withColumns(
            sanitized_movement_columns()
        )
        return (
            sanitized.groupBy("vessel_id").agg(latest).select("vessel_id", "newest.*")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._vessels.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self._vessels.read()


class ZoneOccupancy(DeduplicatingJob):
    """Maintain exact distinct vessel counts per port and anchorage over one-hour windows sliding every 15 minutes.

    Presence is stored as one row per vessel, zone and window, timestamped with the window start, so a batch looks up
    only the days it affects.
    """

    PERIOD_MS = HOUR_MS
    SLIDE_MS = 15 * MINUTE_MS

    def __init__(self, spark: SparkSession, output_dir: str, zones: DataFrame):
        super().__init__(
            spark, output_dir, "timestamp bigint, zone_id bigint, vessel_id string"
        )
        self._zones = ZoneIndex(filter_zones_by_kind(zones, "port", "anchorage"))
        schema = "zone_id bigint, start_ts bigint, vessels bigint"
        month = utc_year_month(col("start_ts"))
        self._periods = KeyedTable(
            spark, f"{output_dir}/periods", schema, ["zone_id", "start_ts"], month
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        latest_start = period_start(col("timestamp"), self.SLIDE_MS)
        starts = [
            try_subtract(latest_start, lit(offset))
            for offset in range(0, self.PERIOD_MS, self.SLIDE_MS)
        ]
        zone_reports = self._zones.join(filter_usable_reports(stream))
        return zone_reports.select(
            explode(array(*starts)).alias("timestamp"), "zone_id", "vessel_id"
        )

    def count(self, new_rows: DataFrame, batch_id: int) -> None:
        keys = ["zone_id", "start_ts"]
        presence = new_rows.withColumnRenamed("timestamp", "start_ts")
        with cached(
            presence.groupBy(*keys).agg(F.count("*").alias("vessels"))
        ) as batch_counts:
            combined_counts = self._periods.read_before(
                batch_id, batch_counts.select(*keys)
            ).unionByName(batch_counts)
            self._periods.upsert(
                batch_id,
                combined_counts.groupBy(*keys).agg(F.sum("vessels").alias("vessels")),
            )

    def result(self) -> DataFrame:
        return self._periods.read()
