"""Shared helpers for the near-duplicate operators: pairwise comparison in bounded tiles, and connected components."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wakeline.operators.graph import label_components
from wakeline.operators.joins import materialize_lookup_table


def compare_in_tiles(
    members: DataFrame,
    probes: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Compare all member-probe pairs within each `cell`, each pair in exactly one `compare(members, probes)` call.

    To handle skew, both sides of a large cell are hashed by `node` into blocks of about `block_rows` rows. Each pair of
    blocks is a separate group, so the memory and run time of a call do not depend on the size of the cell.
    """
    sides = {"member": members, "visitor": probes}
    combined = members.withColumn("is_member", lit(True)).unionByName(
        probes.withColumn("is_member", lit(False)), allowMissingColumns=True
    )
    is_side = {side: col("is_member") == (side == "member") for side in sides}
    block_counts = [
        ceil(count_if(is_side[side]) / block_rows).alias(f"{side}_blocks")
        for side in sides
    ]
    grid = (
        combined.groupBy("cell")
        .agg(*block_counts)
        .filter("member_blocks > 0 AND visitor_blocks > 0")
    )

    tiled = combined.join(materialize_lookup_table(grid, "tile-grid"), "cell")
    for side in sides:
        hash_block = array(pmod(xxhash64("node"), f"{side}_blocks"))
        all_blocks = sequence(lit(0), col(f"{side}_blocks") - 1)
        tiled = tiled.withColumn(
            f"{side}_block",
            explode(when(is_side[side], hash_block).otherwise(all_blocks)),
        )
    tile = col("member_block") * col("visitor_blocks") + col("visitor_block")

    def compare_tile(table: pa.Table) -> pa.Table:
        return compare(
            table.filter(table["is_member"]),
            table.filter(pc.invert(table["is_member"])),
        )

    return (
        tiled.select(*combined.columns, tile.alias("tile"))
        .groupBy("cell", "tile")
        .applyInArrow(compare_tile, schema)
    )


class UnionFind:
    """Union-find over the nodes of a tile. Reduces any number of input edges to fewer edges than there are nodes."""

    def __init__(self, member_nodes: np.ndarray, probe_nodes: np.ndarray):
        self.nodes, node_indices = np.unique(
            np.concatenate([member_nodes, probe_nodes]), return_inverse=True
        )
        self.member_places, self.visitor_places = np.split(
            node_indices, [len(member_nodes)]
        )
        self._roots = np.arange(len(self.nodes))

    def link(self, member_indices: np.ndarray, probe_indices: np.ndarray) -> None:
        """Union the sets of each member-probe pair, given as parallel arrays of row indices."""
        left = self.member_places[member_indices]
        right = self.visitor_places[probe_indices]
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        self._roots = roots

    def roots(self) -> np.ndarray:
        """Return the root of each entry in `nodes`, which is the smallest node in its set."""
        return self.nodes[self._roots]


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `node` in each node's connected component.

    `edges` holds the (`node`, `root`) edges from all tiles. An isolated node is its own component.
    """
    components = label_components(
        edges.filter(col("node") != col("root")).select("node", "root")
    )
    return nodes.join(components, "node", "left").select(
        *nodes.columns, coalesce("component", "node").alias("component_id")
    )
