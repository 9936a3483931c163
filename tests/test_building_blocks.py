"""Check graph, ranking and join operators against brute-force references, including code paths for large inputs."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_df, get_physical_plan, run_sql
from wakeline.operators import joins
from wakeline.operators.graph import connected_components
from wakeline.operators.ranking import compute_exact_percentiles, with_rank
from wakeline.plans import (
    analytics,
    analytics_sql,
    learning,
    learning_sql,
    tracks,
    tracks_sql,
    traffic,
    traffic_sql,
)
from wakeline.session import session_settings


def reference_connected_components(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    rows, visited = [], set()
    for start in sorted(adjacency):
        members = [] if start in visited else [start]
        visited.add(start)
        for node in members:
            members += adjacency[node] - visited
            visited |= adjacency[node]
        rows += [
            (node, len(adjacency[node] - {node}), start, len(members))
            for node in members
        ]
    return rows


def test_connected_components_of_chains_stars_loops_and_random_edges(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(301)),
        *pairwise(shuffled),
        *[(2999, n) for n in range(2000, 2100)],
    ]
    edges += [(5000, 5000), (5001, 5002), (5002, 5001)]
    edges += [tuple(rng.choices(range(6000, 6400), k=2)) for _ in range(220)]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a int, b int")),
        reference_connected_components(edges),
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(7)
    groups = {
        "one": [3.0],
        "two": [-1e9, 1e9],
        "ties": [0.0] * 50 + [0.1] * 49 + [7.0],
        "crowded": [10 + rng.random() / 100 for _ in range(500)],
        "wide": [rng.gauss(0, 100) for _ in range(1001)],
    }
    percentiles = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, pairs, "key string, value double")
    expected = [
        (key, *np.quantile(values, list(percentiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(
        compute_exact_percentiles(
            df.groupBy("key", "value").count(), ["key"], "value", percentiles
        ),
        expected,
    )


def test_ranks_are_exact(spark):
    rng = random.Random(8)
    rows = [(n, round(rng.gauss(0, 2), 2)) for n in range(2000)]
    expected = [
        (rank, *row)
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[1], row[0])), start=1
        )
    ]
    assert_rows_equal(
        with_rank(make_df(spark, rows, "id int, score double"), "score", ["id"]),
        expected,
    )


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (analytics.answer_saved_requests, analytics_sql.ANSWER_SAVED_REQUESTS),
        (traffic.ship_type_stats, traffic_sql.SHIP_TYPE_STATS),
        (traffic.zone_traffic, traffic_sql.ZONE_TRAFFIC),
        (tracks.zone_visits, tracks_sql.ZONE_VISITS),
        (learning.speed_anomalies, learning_sql.SPEED_ANOMALIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_lookup_too_large_to_broadcast_gives_same_result(
    spark, gulf_dir, monkeypatch, plan, statement
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(plan(spark, gulf_dir))
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
        result = plan(spark, gulf_dir)
        assert "Broadcast" not in get_physical_plan(result)
        assert_rows_equal(result, run_sql(gulf_dir, statement))
