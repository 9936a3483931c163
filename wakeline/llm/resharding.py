"""Store a corpus in shards, and change their number or sizes with minimal data movement.

A *layout* is a folder whose `manifest` lists the Parquet folders of each shard. Rows hold `shard`, `block`, `size` and
the full `document`. A block is a text-hash bucket within a shard, so identical texts are moved together and transfers
can be planned without reading any text. Resharding writes a new layout that references the unaffected folders of the
old one. It never modifies or deletes existing data, so a failed run leaves the old layout intact.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wakeline.llm.flow import min_cost_flow
from wakeline.llm.numbering import add_group_row_number
from wakeline.llm.sampling import ticket
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources import filesystem
from wakeline.sources.scratch import materialize

NUM_BLOCKS = 4096
# A block larger than this fraction of the smallest new shard is split by id if it spans a transfer boundary.
# Other blocks are never split.
_OVERSIZED_SHARE = 0.125


class Transfer(NamedTuple):
    """An assignment of `size` bytes from old shard `source` to new shard `target`. Nothing moves if they are equal."""

    source: int
    target: int
    size: int


def _write_layout(
    df: DataFrame, path: str, reused_folders: Sequence[tuple[int, str]] = ()
) -> None:
    spark = df.sparkSession
    df.withColumn("part", col("shard")).write.partitionBy("part").parquet(
        f"{path}/shards"
    )
    df.limit(0).write.parquet(f"{path}/schema")
    written = [
        (int(folder.rpartition("=")[2]), folder)
        for folder in filesystem.glob(spark, f"{path}/shards/part=*")
    ]
    manifest = pa.Table.from_pylist(
        [
            {"shard": shard, "folder": folder}
            for shard, folder in sorted([*reused_folders, *written])
        ],
        pa.schema({"shard": pa.int32(), "folder": pa.string()}),
    )
    spark.createDataFrame(manifest).coalesce(1).write.json(f"{path}/manifest")


def list_folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Return the `(shard, folder)` pairs in a layout's manifest."""
    return [
        tuple(row)
        for row in spark.read.schema("shard int, folder string")
        .json(f"{path}/manifest")
        .collect()
    ]


def read_shards(
    spark: SparkSession, path: str, shards: Sequence[int] | None = None
) -> DataFrame:
    """Read the given shards of a layout, or all shards by default."""
    folders = [
        folder
        for shard, folder in list_folders(spark, path)
        if shards is None or shard in shards
    ]
    return spark.read.option("recursiveFileLookup", True).parquet(
        f"{path}/schema", *folders
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write a table with `doc_id` and `text` as a new layout, partitioned by text hash without a shuffle.

    A document's size is the UTF-8 byte length of its text (zero if null) plus one.
    """
    text = coalesce("text", lit(""))
    sharded = documents.select(
        pmod(xxhash64(text), lit(num_shards)).cast("int").alias("shard"),
        pmod(shiftright(xxhash64(text), 32), lit(NUM_BLOCKS))
        .cast("int")
        .alias("block"),
        (octet_length(text).cast("long") + 1).alias("size"),
        struct("*").alias("document"),
    )
    _write_layout(sharded, path)


def plan_transfers(
    old_sizes: dict[int, int],
    capacities: Sequence[float],
    cost_fn: Callable[[int, int], float] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fill the new shards in proportion to their `capacities`.

    `cost_fn` gives the per-byte cost from an old shard to a new one. By default, data left in place costs nothing and
    all moves cost the same.
    """
    if not capacities or min(capacities) < 0 or not sum(capacities):
        raise ValueError(
            "Capacities must not be negative, and at least one must be positive"
        )
    sources = sorted(old_sizes)
    scale = sum(old_sizes.values()) / sum(capacities)
    costs = np.vectorize(cost_fn or np.not_equal, otypes=[float])(
        np.c_[sources], np.arange(len(capacities))
    )
    max_sizes = np.array(
        [math.floor(capacity * scale) + 1 if capacity else 0 for capacity in capacities]
    )
    flow = min_cost_flow(
        np.array([old_sizes[source] for source in sources], np.int64), max_sizes, costs
    )
    return [
        Transfer(sources[row], target, int(flow[row, target]))
        for row, target in np.argwhere(flow).tolist()
    ]


def _route_blocks(blocks: DataFrame, transfers: Sequence[Transfer]) -> DataFrame:
    """Add each block's byte offset in its old shard and the transfer boundaries (`cuts`) after that offset.

    Data left in place is allocated first and blocks are ordered largest first, so boundaries fall among small blocks.
    """
    plan = blocks.sparkSession.createDataFrame(
        pa.Table.from_pylist([transfer._asdict() for transfer in transfers])
    )
    transfer_window = Window.partitionBy("source").orderBy(
        col("source") != col("target"), "target"
    )
    boundaries = (
        plan.withColumn("upto", F.sum("size").over(transfer_window))
        .groupBy(col("source").cast("int").alias("shard"))
        .agg(array_sort(collect_list(struct("upto", "target"))).alias("cuts"))
    )
    block_end = F.sum("block_size").over(
        Window.partitionBy("shard").orderBy(desc("block_size"), "block")
    )
    return (
        blocks.join(broadcast(boundaries), "shard")
        .withColumn("block_start", block_end - col("block_size"))
        .withColumn(
            "cuts",
            F.filter("cuts", lambda boundary: boundary["upto"] > col("block_start")),
        )
    )


def reshard(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    capacities: Sequence[float],
    cost_fn: Callable[[int, int], float] | None = None,
) -> list[Transfer]:
    """Write a layout with one shard per entry in `capacities`, and return the transfer plan.

    Only shards with outgoing transfers are read and rewritten. All rows are preserved, including duplicates and nulls.
    A shard deviates from its target size by at most half a block per transfer boundary. The new layout still depends
    on the old layout's folders.
    """
    sizes = (
        read_shards(spark, old_path)
        .groupBy("shard", "block")
        .agg(F.sum("size").alias("block_size"))
    )
    blocks = materialize(sizes, "blocks")
    old_sizes = dict(blocks.groupBy("shard").agg(F.sum("block_size")).collect())
    transfers = plan_transfers(old_sizes, capacities, cost_fn)
    shards_to_rewrite = {
        transfer.source for transfer in transfers if transfer.source != transfer.target
    }

    df = read_shards(spark, old_path, sorted(shards_to_rewrite))
    if shards_to_rewrite:
        routes = _route_blocks(
            blocks,
            [
                transfer
                for transfer in transfers
                if transfer.source in shards_to_rewrite
            ],
        )
        min_shard_size = (
            sum(old_sizes.values()) * min(filter(None, capacities)) / sum(capacities)
        )
        is_oversized = col("block_size") > _OVERSIZED_SHARE * min_shard_size
        block_fraction = when(is_oversized, ticket("document.doc_id")).otherwise(0.5)
        position = col("block_start") + floor(block_fraction * col("block_size"))
        target = F.filter("cuts", lambda boundary: boundary["upto"] > position)[0][
            "target"
        ].cast("int")
        routed = df.join(materialize_lookup_table(routes, "routes"), ["shard", "block"])
        df = routed.withColumn("shard", target).select(*df.columns)
    _write_layout(
        df,
        new_path,
        [
            entry
            for entry in list_folders(spark, old_path)
            if entry[0] not in shards_to_rewrite
        ],
    )
    return transfers


def with_slots(df: DataFrame) -> DataFrame:
    """Add `slot`, a consecutive zero-based position within each `shard`, in a read order shuffled by `doc_id` hash."""
    return add_group_row_number(df, "shard", ["doc_id"], "slot")
