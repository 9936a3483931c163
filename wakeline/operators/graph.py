"""Connected components by repeated contraction.

In each pass every node hooks onto its smallest neighbour, the resulting trees are flattened by pointer jumping, and
each tree becomes one node of a smaller graph. The number of passes grows with the logarithm of a component's size,
not with its diameter. Every step is a pre-aggregated grouping or a join of two materialized tables, so adaptive query
execution can split partitions skewed by high-degree nodes, and a lost executor costs only the current step.
"""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    struct,
)

from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import WorkingTable


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it points to, leaving nodes without a pointer unchanged."""
    lookup = pointers.select(
        col("node").alias("step_from"), col("root").alias("step_to")
    )
    return (
        df.join(lookup, col(column) == col("step_from"), "left")
        .withColumn(column, coalesce("step_to", column))
        .drop("step_from", "step_to")
    )


def _hook_and_compress(adjacency: DataFrame) -> DataFrame:
    """Hook every node onto its smallest neighbour and point it at its root, quartering the depth in each step."""
    parents = adjacency.groupBy("node").agg(
        least(col("node"), F.min("neighbour")).alias("root"),
        count_if(col("neighbour") != col("node")).alias("degree"),
    )
    pointer_table = WorkingTable("roots")
    pointers, _ = pointer_table.replace(parents)
    while True:
        jumped = _follow_pointers(
            _follow_pointers(pointers, "root", pointers), "root", pointers
        ).withColumn("before", col("root"))
        changed_count = count_if(col("root") != col("before"))
        pointers, metrics = pointer_table.replace(
            _follow_pointers(jumped, "root", pointers), moved=changed_count
        )
        if not metrics["moved"]:
            return pointers.drop("before")


def label_components(edges: DataFrame) -> DataFrame:
    """Return every `node` in `edges` with its `degree` and its `component`, identified by the smallest member.

    `edges` has two columns of the same sortable type. Direction and duplicates are ignored, and a self-loop only
    adds its node to the result.
    """
    src, dst = (col(name) for name in edges.columns)
    both_directions = array(
        *[
            struct(x.alias("node"), y.alias("neighbour"))
            for x, y in ((src, dst), (dst, src))
        ]
    )
    with closing(WorkingTable("links")) as adjacency_table:
        adjacency, _ = adjacency_table.replace(
            edges.select(inline(both_directions)).distinct()
        )
        nodes = roots = _hook_and_compress(adjacency)
        while True:
            contracted = _follow_pointers(
                _follow_pointers(adjacency, "node", roots), "neighbour", roots
            )
            cross_tree_edges = contracted.filter(
                col("node") != col("neighbour")
            ).distinct()
            adjacency, metrics = adjacency_table.replace(
                cross_tree_edges, links=count("*")
            )
            if not metrics["links"]:
                return nodes.select("node", "degree", col("root").alias("component"))
            roots = _hook_and_compress(adjacency)
            nodes = _follow_pointers(nodes, "root", roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of `label_components` with each node's `component_size` added."""
    nodes = label_components(edges)
    sizes = materialize_lookup_table(
        nodes.groupBy("component").agg(count("*").alias("component_size")),
        "component-sizes",
    )
    return nodes.join(sizes, "component").select(*nodes.columns, "component_size")
