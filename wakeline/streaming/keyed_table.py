"""Upsert micro-batches into plain Parquet using merge-on-read.

A table is partitioned by a value derived from its key, such as the event month. Each batch writes only changed rows to
its own directory within each partition, and readers select the latest version of each key. A batch therefore reads only
the affected partitions, and retries are idempotent because they overwrite the same directories. Once a partition has
accumulated enough directories, the next batch to modify it compacts it into a snapshot, from which readers start.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from wakeline.sources import filesystem

BATCHES_PER_SNAPSHOT = 16


class KeyedTable:
    """A Parquet-backed table with one row per key, updated by batches in increasing batch ID order.

    `part` is an integer partition expression over the key columns. If omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._values = [name for name in self._columns if name not in keys]
        self._part = lit(0) if part is None else part

    def read(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        committed_ids = [
            int(marker.rpartition("/")[2])
            for marker in filesystem.glob(self._spark, f"{self._path}/_done/*")
        ]
        return self._current(
            self._versions(self._folders(max(committed_ids, default=-1) + 1).values())
        )

    def read_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df` as they were before `batch_id`, even if that batch has already run.

        `keys_df` holds some or all of the key columns and must include those used for partitioning. It is read twice.
        """
        folders = self._folders(batch_id)
        versions_df = self._versions(
            folders[part] for part in self._touched(keys_df, folders)
        )
        return self._current(versions_df.join(keys_df, keys_df.columns, "left_semi"))

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert `rows`, replacing any existing rows with the same key."""
        self._apply(batch_id, rows.withColumn("withdrawn", lit(False)))

    def replace(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace `old_rows` with `new_rows`, writing only new or changed rows and tombstones for deleted keys."""
        old_df = old_rows.select(*self._keys, struct(*self._values).alias("old"))
        new_df = new_rows.select(*self._keys, struct(*self._values).alias("new"))
        changes_df = old_df.join(new_df, self._keys, "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        self._apply(
            batch_id,
            changes_df.select(*self._keys, "new.*", isnull("new").alias("withdrawn")),
        )

    def _apply(self, batch_id: int, changes_df: DataFrame) -> None:
        rows = changes_df.select(
            *self._columns, "withdrawn", lit(batch_id).cast("bigint").alias("version")
        )
        history = self._folders(batch_id)
        to_compact = self._touched(
            rows,
            [
                part
                for part, folders in history.items()
                if len(folders) >= BATCHES_PER_SNAPSHOT
            ],
        )
        if to_compact:
            # Keep this batch's tombstones so that a snapshot is written even if it deletes every row in a partition.
            latest_df = self._newest(
                self._versions(history[part] for part in to_compact).unionByName(rows)
            )
            rows = latest_df.filter(~col("withdrawn") | (col("version") == batch_id))
        batch_name = when(
            self._part.isin(to_compact), f"{batch_id:012d}-snapshot"
        ).otherwise(f"{batch_id:012d}-changes")
        writer = (
            rows.withColumns({"part": self._part, "batch": batch_name})
            .hint("rebalance", "part")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "part", "batch"
        ).parquet(self._path, "overwrite")
        filesystem.write_text(self._spark, f"{self._path}/_done/{batch_id}")

    def _touched(self, rows: DataFrame, parts: Collection[int]) -> list[int]:
        return (
            [
                part
                for (part,) in rows.select(self._part).distinct().collect()
                if part in parts
            ]
            if parts
            else []
        )

    def _folders(self, before_batch_id: int) -> dict[int, list[str]]:
        """Return each partition's batch directories before `before_batch_id`, starting from its latest snapshot."""
        folders = defaultdict(list)
        for folder in sorted(
            filesystem.glob(self._spark, f"{self._path}/part=*/batch=*")
        ):
            part, batch_name = (
                segment.partition("=")[2] for segment in folder.split("/")[-2:]
            )
            batch_id, batch_type = batch_name.split("-")
            if int(batch_id) < before_batch_id:
                folders[int(part)] = (
                    [folder]
                    if batch_type == "snapshot"
                    else [*folders[int(part)], folder]
                )
        return folders

    def _versions(self, folders: Iterable[list[str]]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, withdrawn boolean, version bigint"
        )
        return reader.parquet(*chain.from_iterable(folders))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct("withdrawn", "version", *self._values), "version"
        ).alias("newest")
        return (
            versions_df.groupBy(*self._keys)
            .agg(latest_record)
            .select(*self._keys, "newest.*")
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._newest(versions_df).filter(~col("withdrawn")).select(*self._columns)
        )
