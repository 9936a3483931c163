"""Shortest-path distances over a graph of grid cells built from observed vessel movements.

Relaxing one edge per Spark iteration would take as many iterations as the longest path has cells. Instead, the grid is
partitioned into fixed-size tiles. In each iteration, every tile with updated distances runs Dijkstra's algorithm over
its cells and propagates candidate distances to the cells just across its boundary, so the number of iterations is the
number of tiles a path crosses.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from wakeline.functions.clock import MINUTE_MS
from wakeline.functions.geo import cell_index, distance_km, place, current_fix
from wakeline.operators import tracks
from wakeline.operators.zones import ZoneIndex, filter_zones_by_kind
from wakeline.session import register_pickle_by_value
from wakeline.sources.scratch import WorkingTable, materialize

register_pickle_by_value(__name__)

CELLS_PER_DEGREE = 100
# Tile side length in cells. This limits a task to about half a million edges.
TILE_CELLS = 256
_MAX_STEP_MS = 10 * MINUTE_MS
_CELL = ["cell_x", "cell_y"]


def _cell_indices(fix: Column) -> tuple[Column, Column]:
    return cell_index(fix["lon"], CELLS_PER_DEGREE), cell_index(
        fix["lat"], CELLS_PER_DEGREE
    )


def _cell_centre(x_col: str, y_col: str) -> Column:
    return place(
        (col(x_col) + 0.5) / CELLS_PER_DEGREE, (col(y_col) + 0.5) / CELLS_PER_DEGREE
    )


def _find_cell_transitions(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each cell with every adjacent cell (`to_x`, `to_y`) a vessel arrived from, and an `in_port` flag."""
    (x, y), (from_x, from_y) = _cell_indices(current_fix()), _cell_indices(
        col("previous")
    )
    is_adjacent = greatest(F.abs(x - from_x), F.abs(y - from_y)) == 1
    in_port = isnotnull("zone_id")
    return (
        ZoneIndex(filter_zones_by_kind(zones, "port"))
        .join(tracks.with_previous(points, _MAX_STEP_MS), "left")
        .filter(is_adjacent | in_port)
        .select(x, y, when(is_adjacent, from_x), when(is_adjacent, from_y), in_port)
        .toDF(*_CELL, "to_x", "to_y", "in_port")
        .distinct()
    )


def _relax_tile_edges(links: pa.Table, known: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from a tile's frontier (`fresh`) cells and return the cells whose distance improved."""
    adjacency = defaultdict(list)
    for x, y, to_x, to_y, km in zip(
        *links.select([*_CELL, "to_x", "to_y", "km"]).to_pydict().values()
    ):
        adjacency[x, y].append(((to_x, to_y), km))
    dist, queue, updated = {}, [], set()
    for x, y, km, in_frontier in zip(
        *known.select([*_CELL, "distance_km", "fresh"]).to_pydict().values()
    ):
        dist[x, y] = km
        if in_frontier:
            heapq.heappush(queue, (km, (x, y)))

    while queue:
        km, cell = heapq.heappop(queue)
        if km > dist[cell]:
            continue
        for neighbour, edge_km in adjacency.get(cell, ()):
            if km + edge_km < dist.get(neighbour, math.inf):
                dist[neighbour] = km + edge_km
                updated.add(neighbour)
                heapq.heappush(queue, (km + edge_km, neighbour))

    # Edges are bidirectional, so a cell with no outgoing edges here belongs to another tile, which must still relax it.
    rows = [
        {
            "cell_x": x,
            "cell_y": y,
            "distance_km": dist[x, y],
            "fresh": (x, y) not in adjacency,
        }
        for x, y in updated
    ]
    types = {
        "cell_x": pa.int32(),
        "cell_y": pa.int32(),
        "distance_km": pa.float64(),
        "fresh": pa.bool_(),
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def compute_shortest_distances(
    links: DataFrame, sources: DataFrame, tile_size: int = TILE_CELLS
) -> DataFrame:
    """Compute `distance_km` from every reachable cell to the nearest source cell.

    `links` is an edge list of `cell_x`, `cell_y`, `to_x`, `to_y` and `km`, with one row per direction.
    """
    tile_cols = {
        f"tile_{axis}": floor(col(f"cell_{axis}") / tile_size) for axis in "xy"
    }
    tile_keys = list(tile_cols)
    distances = sources.select(
        *_CELL, lit(0.0).alias("distance_km"), lit(True).alias("fresh")
    )
    working_table = WorkingTable("distances")
    while True:
        active_tiles = (
            distances.filter("fresh")
            .withColumns(tile_cols)
            .select(*tile_keys)
            .distinct()
        )
        tile_edges, tile_distances = (
            df.withColumns(tile_cols)
            .join(active_tiles, tile_keys, "left_semi")
            .groupBy(*tile_keys)
            for df in (links, distances)
        )
        candidates = tile_edges.cogroup(tile_distances).applyInArrow(
            _relax_tile_edges,
            "cell_x int, cell_y int, distance_km double, fresh boolean",
        )
        # On a tie the existing distance sorts first, so only a strict improvement stays in the frontier.
        min_distances = (
            distances.withColumn("fresh", lit(False))
            .union(candidates)
            .groupBy(*_CELL)
            .agg(F.min(struct("distance_km", "fresh")).alias("best"))
            .select(*_CELL, "best.*")
        )
        distances, frontier_metrics = working_table.replace(
            min_distances, cells=count_if("fresh")
        )
        if not frontier_metrics["cells"]:
            return distances.drop("fresh")


def compute_distance_to_port(
    points: DataFrame, zones: DataFrame, tile_size: int = TILE_CELLS
) -> DataFrame:
    """Compute each traversed cell's distance to the nearest port along observed edges, or null if none is reachable."""
    transitions = materialize(_find_cell_transitions(points, zones), "steps")
    directed_edges = transitions.filter(isnotnull("to_x")).drop("in_port")
    edges = materialize(
        directed_edges.union(directed_edges.select("to_x", "to_y", *_CELL))
        .distinct()
        .withColumn(
            "km", distance_km(_cell_centre(*_CELL), _cell_centre("to_x", "to_y"))
        ),
        "links",
    )
    port_cells = transitions.filter("in_port").select(*_CELL).distinct()
    return (
        edges.select(*_CELL)
        .distinct()
        .join(compute_shortest_distances(edges, port_cells, tile_size), _CELL, "left")
    )
