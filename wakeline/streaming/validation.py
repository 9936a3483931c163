"""Streaming validation of reports and raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from wakeline.functions import quality, raw_layout
from wakeline.jobs.preprocess import OutputPaths, write_batch
from wakeline.operators.classify import judge
from wakeline.schema import REPORT_SCHEMA
from wakeline.sources import filesystem
from wakeline.sources.scratch import cached
from wakeline.streaming.job import StreamJob
from wakeline.streaming.keyed_table import KeyedTable
from wakeline.streaming.seen_rows import DeduplicationStore


class Preprocess(StreamJob):
    """Route each incoming report to the clean or quarantine table using the batch job's rules.

    To detect duplicates across batches, each micro-batch is validated together with marker rows for any of its records
    seen in earlier batches.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._outputs = OutputPaths(output_dir)
        self._seen = DeduplicationStore(spark, f"{output_dir}/seen", REPORT_SCHEMA)
        for table_dir in (self._outputs.clean, self._outputs.quarantine):
            filesystem.make_folder(spark, table_dir)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("has_arrived", lit(True))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def record_seen_rows(classified: DataFrame) -> None:
            self._seen.add(
                batch_id, classified.filter(~col("duplicate_row")), in_time_order=True
            )

        with cached(batch):
            with_markers = batch.unionByName(
                self._seen.resembling(batch_id, batch), allowMissingColumns=True
            )
            classified = judge(
                with_markers, loaded_before=isnull("has_arrived"), in_time_order=True
            )
            write_batch(classified, self._outputs, batch_id, record_seen_rows)

    def result(self) -> DataFrame:
        return self._outputs.read_rows(self.spark)


class FileQuality(StreamJob):
    """Parse incoming CSV lines and maintain running data quality counts per source file."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "source_file string, total_records bigint, missing_required_records bigint, "
            "invalid_geo_records bigint, soft_issue_records bigint"
        )
        self._counters = KeyedTable(
            spark, f"{output_dir}/counters", schema, ["source_file"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        line, flags = col("line"), quality.fault_flags()
        return (
            stream.filter(raw_layout.is_data_file(col("source_file")))
            .filter((col("line_no") != 1) & ~raw_layout.is_blank(line))
            .select("source_file", raw_layout.parse_report(line))
            .groupBy("source_file")
            .agg(
                count("*").alias("total_records"),
                count_if(flags["missing_required"]).alias("missing_required_records"),
                count_if(flags["invalid_geo"]).alias("invalid_geo_records"),
                count_if(quality.has_soft_issues()).alias("soft_issue_records"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._counters.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self._counters.read()
