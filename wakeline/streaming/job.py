"""Base classes for streaming jobs.

Reports can arrive months late and duplicates at any time, so no job sets a watermark. State that grows with the record
count is stored in tables partitioned by event month, and a micro-batch reads only the partitions it affects. Only
aggregates are kept in RocksDB, and they are recovered from the checkpoint after executor loss. Every sink is keyed by
batch ID, which makes batch replays idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.session import run_concurrently, session_settings
from wakeline.sources.scratch import cached, computed_once
from wakeline.streaming.seen_rows import DeduplicationStore

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that maintains a persisted result. Its checkpoint and output are stored in `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan, which runs in update output mode."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `changes` to the persisted result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current persisted result."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        `state_partitions` only applies on the first start and defaults to the session's shuffle partitions.
        """
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with session_settings(self.spark, {**_STATE_SETTINGS, **partition_conf}):
            return (writer.trigger(**trigger) if trigger else writer).start(
                checkpointLocation=f"{self.output_dir}/checkpoint"
            )

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, state_partitions, availableNow=True).awaitTermination()


class DeduplicatingJob(StreamJob):
    """A job that deduplicates `changes` across batches, counting each row in the first batch that contains it.

    Rows follow `row_schema`, which must include `timestamp`. Seen rows are stored in a table, so the streaming query
    is stateless.
    """

    def __init__(self, spark: SparkSession, output_dir: str, row_schema: str):
        super().__init__(spark, output_dir)
        self._seen = DeduplicationStore(spark, f"{output_dir}/seen", row_schema)

    @abstractmethod
    def count(self, new_rows: DataFrame, batch_id: int) -> None:
        """Aggregate previously unseen rows into the persisted result. Must be idempotent."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(batch.distinct()) as distinct_rows,
            computed_once(
                self._seen.mark_new(batch_id, distinct_rows).filter("is_new")
            ) as new,
        ):
            run_concurrently(
                new.sparkSession,
                lambda: self._seen.add(batch_id, new),
                lambda: self.count(new, batch_id),
            )
