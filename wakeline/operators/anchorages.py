"""Detect berths and anchorages from position data, including uncharted ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, struct

from wakeline.functions.geo import cell_columns
from wakeline.functions.quality import SLOW_KNOTS
from wakeline.operators.graph import connected_components
from wakeline.sources.scratch import materialize

# The cell itself and four of its eight neighbours. Adjacency is symmetric, so the other four are redundant.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def find_anchorage_areas(
    positions: DataFrame, cells_per_degree: int = 500, min_slow_records: int = 10
) -> DataFrame:
    """Find grid cells with many low-speed positions and label each with its connected component of adjacent cells."""
    cell = col("cell")
    slow_positions = positions.filter(col("speed") <= SLOW_KNOTS).withColumns(
        cell_columns(cells_per_degree)
    )
    dense_cells = materialize(
        slow_positions.groupBy("cell_x", "cell_y")
        .agg(count("*").alias("slow_records"))
        .filter(col("slow_records") >= min_slow_records)
        .select(struct("cell_x", "cell_y").alias("cell"), "slow_records"),
        "dense-cells",
    )
    neighbours = [
        struct((cell.cell_x + dx).alias("cell_x"), (cell.cell_y + dy).alias("cell_y"))
        for dx, dy in _NEIGHBOUR_OFFSETS
    ]
    candidates = dense_cells.select(
        cell.alias("origin"), explode(array(*neighbours)).alias("cell")
    )
    edges = candidates.join(dense_cells, "cell", "left_semi")
    return dense_cells.join(connected_components(edges), cell == col("node")).select(
        "cell.*",
        "slow_records",
        col("component.cell_x").alias("area_x"),
        col("component.cell_y").alias("area_y"),
        col("component_size").alias("area_cells"),
    )
