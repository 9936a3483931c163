"""Streaming file sources that read from an inbox (landing) directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, substr, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.functions.raw_layout import SAMPLE_FILE_PATTERN
from wakeline.sources import filesystem
from wakeline.sources.awkward_names import make_readable_copies
from wakeline.sources.listing import list_tree
from wakeline.sources.raw_csv import stream_raw_files
from wakeline.sources.scratch import work_folder
from wakeline.streaming.job import StreamJob

# Target on-disk input size per task.
_BYTES_PER_TASK = 64 * 1024 * 1024
# By default Spark ignores files a week older than the newest, but late files may keep their old modification time.
_MAX_FILE_AGE = "365000d"


def _bounded_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader whose micro-batch size limit scales with cluster parallelism."""
    batch_bytes = _BYTES_PER_TASK * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
    )


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive under `inbox_dir`."""
    return _bounded_reader(spark).schema(schema).parquet(inbox_dir)


def copy_unsupported_files(spark: SparkSession, inbox_dir: str) -> None:
    """Copy CSV files whose names Spark does not support to readable paths within the inbox."""
    root = filesystem.qualify_path(spark, inbox_dir)
    relative_path = substr("path", lit(len(root) + 1))
    needs_copy = (
        ~col("is_dir")
        & relative_path.rlike(r"(/[_.]|:)[^/]*\z")
        & relative_path.endswith(".csv")
    )
    files_df = list_tree(spark, root).filter(
        needs_copy & ~relative_path.rlike("/[_.][^/]*/")
    )
    if paths := [row.path for row in files_df.collect()]:
        make_readable_copies(spark, paths, inbox_dir, SAMPLE_FILE_PATTERN)


def read_raw_inbox(
    spark: SparkSession, inbox_dir: str, every_line: bool = True
) -> DataFrame:
    """Stream reports from raw CSV files as they arrive under `inbox_dir`, excluding sample files.

    Existing files with unsupported names are copied up front. Call `copy_unsupported_files` for any that arrive while
    the stream is running. Jobs that ignore unusable reports can disable `every_line` to save a scan.
    """
    copy_unsupported_files(spark, inbox_dir)
    return stream_raw_files(
        _bounded_reader(spark), inbox_dir, SAMPLE_FILE_PATTERN, every_line
    )


def estimate_state_partitions(spark: SparkSession, input_dir: str) -> int:
    """Estimate a job's state partition count from its total input size, capped at the session's shuffle partitions."""
    estimate = max(
        spark.sparkContext.defaultParallelism,
        filesystem.size_bytes(spark, input_dir) // _BYTES_PER_TASK,
    )
    return min(estimate, int(spark.conf.get("spark.sql.shuffle.partitions")))


def replay(
    job: StreamJob,
    df: DataFrame,
    split_by: Sequence[str] = ("source_file",),
    deliveries: int = 2,
) -> DataFrame:
    """Replay a static DataFrame through a streaming job and return the job's result.

    Rows are hash-partitioned on `split_by` into deliveries, so they arrive out of event-time order. The job stops
    after each delivery and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    bucketed_df = df.withColumn("delivery", pmod(xxhash64(*split_by), lit(deliveries)))
    with work_folder(spark, "waiting") as staging_dir, work_folder(
        spark, "inbox"
    ) as inbox_dir:
        bucketed_df.write.partitionBy("delivery").parquet(staging_dir, "append")
        state_partitions = estimate_state_partitions(spark, staging_dir)
        for index, delivery_dir in enumerate(
            filesystem.glob(spark, f"{staging_dir}/delivery=*")
        ):
            filesystem.rename(spark, delivery_dir, f"{inbox_dir}/{index}")
            job.catch_up(read_inbox(spark, inbox_dir, df.schema), state_partitions)
    return job.result()
