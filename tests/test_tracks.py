import heapq
import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import (
    DAY,
    FIX_SCHEMA,
    JULY_START_MS,
    MINUTE,
    assert_rows_equal,
    make_df,
    haversine_km,
    report,
    collect_rows,
    run_sql,
)
from wakeline.operators import encounters, seaways, simplify, tracks, voyages
from wakeline.plans.common_sql import FIXES
from wakeline.plans.tracks import simplify_tracks
from wakeline.session import session_settings
from wakeline.sources.tables import load_reports, load_table


def sorted_fixes(data_dir):
    return collect_rows(
        run_sql(
            data_dir,
            f"WITH {FIXES} SELECT vessel_id, timestamp, lon, lat FROM fixes ORDER BY ALL",
        )
    )


def squared_distance(point, start, end):
    (px, py), (dx, dy) = ((p[0] - start[0], p[1] - start[1]) for p in (point, end))
    projection = (
        min(max(Fraction(px * dx + py * dy, dx * dx + dy * dy), 0), 1)
        if dx or dy
        else 0
    )
    return (px - projection * dx) ** 2 + (py - projection * dy) ** 2


def reference_simplify(fixes):
    simplified_fixes = []
    for _, daily_fixes in groupby(fixes, lambda fix: (fix[0], fix[1] // DAY)):
        track = list(daily_fixes)
        points = [
            (round(lon * 100_000), round(lat * 100_000)) for _, _, lon, lat in track
        ]
        retained_indices, segments = {0, len(track) - 1}, [(0, len(track) - 1)]
        for first, last in segments:
            distances = {
                n: squared_distance(points[n], points[first], points[last])
                for n in range(first + 1, last)
            }
            farthest = max(distances, key=distances.get, default=None)
            if farthest and distances[farthest] > 50**2:
                retained_indices.add(farthest)
                segments += [(first, farthest), (farthest, last)]
        simplified_fixes += [track[n] for n in retained_indices]
    return simplified_fixes


@pytest.mark.parametrize(
    ("tables", "batch_rows"),
    [("gulf_dir", 10_000), ("awkward_dir", 7), ("awkward_dir", 1)],
)
def test_simplify_matches_douglas_peucker_for_any_arrow_batch_size(
    spark, request, tables, batch_rows
):
    data_dir = request.getfixturevalue(tables)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_rows_equal(
            simplify_tracks(spark, data_dir), reference_simplify(sorted_fixes(data_dir))
        )


@pytest.mark.parametrize("step", [0.00025, 40.00001])
@pytest.mark.parametrize("section_fixes", [simplify.MAX_SECTION_FIXES, 9])
def test_simplify_handles_ties_and_tolerance_boundary_for_any_section_size(
    spark, monkeypatch, step, section_fixes
):
    monkeypatch.setattr(simplify, "MAX_SECTION_FIXES", section_fixes)
    rng = random.Random(4)
    fix_keys = [
        (f"v{vessel:03}", ts) for vessel in range(300) for ts in range(vessel % 15)
    ]
    fixes = [
        (*key, rng.randint(-2, 2) * step, rng.randint(-2, 2) * step) for key in fix_keys
    ]
    assert_rows_equal(
        simplify.simplify(make_df(spark, fixes, FIX_SCHEMA)), reference_simplify(fixes)
    )


def distances_by_dijkstra(fixes, ports):
    def to_cell(fix):
        return math.floor(fix[2] * 100), math.floor(fix[3] * 100)

    adjacency = defaultdict(set)
    for a, b in pairwise(fixes):
        if (
            a[0] == b[0]
            and b[1] - a[1] <= 10 * MINUTE
            and max(abs(p - q) for p, q in zip(to_cell(a), to_cell(b))) == 1
        ):
            adjacency[to_cell(a)].add(to_cell(b))
            adjacency[to_cell(b)].add(to_cell(a))
    queue = sorted(
        {
            (0.0, to_cell(f))
            for f in fixes
            for w, e, s, n in ports
            if w <= f[2] <= e and s <= f[3] <= n
        }
    )
    distances = {}
    while queue:
        distance_km, current = heapq.heappop(queue)
        if current not in distances:
            distances[current] = distance_km
            for neighbor in adjacency.get(current, ()):
                heapq.heappush(
                    queue,
                    (
                        distance_km
                        + haversine_km(
                            *[(n + 0.5) / 100 for n in (*current, *neighbor)]
                        ),
                        neighbor,
                    ),
                )
    return [(*cell, distances.get(cell)) for cell in adjacency]


@pytest.mark.parametrize(
    ("tables", "tile_cells"), [("gulf_dir", 256), ("gulf_dir", 24), ("awkward_dir", 1)]
)
def test_distance_to_port_matches_dijkstra_for_any_tile_size(
    spark, request, tables, tile_cells
):
    data_dir = request.getfixturevalue(tables)
    ports = collect_rows(
        run_sql(
            data_dir,
            "SELECT min_lon, max_lon, min_lat, max_lat FROM sea_zones WHERE kind = 'port'",
        )
    )
    fixes = tracks.to_fixes(load_reports(spark, data_dir))
    zones = load_table(spark, data_dir, "sea_zones")
    expected = distances_by_dijkstra(sorted_fixes(data_dir), ports)
    assert_rows_equal(
        seaways.compute_distance_to_port(fixes, zones, tile_cells), expected
    )


@pytest.mark.parametrize(
    "crowd_sample_share", [0.0, 1.0], ids=["whole cubes", "cubes in blocks"]
)
def test_encounters_match_brute_force_search_worldwide(
    spark, monkeypatch, crowd_sample_share
):
    monkeypatch.setattr(encounters, "CROWD_SAMPLE_SHARE", crowd_sample_share)
    rng = random.Random(5)
    fixes = []
    for lon, lat in [
        (0, 0),
        (180, 0),
        (90, 0),
        (23.6, 37.9),
        (-135, -70),
        (180, 85),
        (0, 90),
        (0, -90),
    ]:
        lon_spread = min(0.008 / math.cos(math.radians(lat)), 180)
        for _ in range(60):
            x = (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180
            y = lat + rng.uniform(-0.008, 0.008)
            fixes.append((f"v{len(fixes):03}", 0, x, min(max(y, -90.0), 90.0)))
    pairs = [
        (a[0], b[0], 0, 1000 * haversine_km(*a[2:], *b[2:]))
        for a, b in combinations(fixes, 2)
    ]
    result = encounters.find_encounters(
        make_df(spark, fixes, FIX_SCHEMA).withColumn("speed", lit(5.0)), 300.0
    )
    assert_rows_equal(result, [pair for pair in pairs if pair[3] <= 300])


def test_continuous_track_is_one_trip_processed_across_partitions(spark):
    minutes = 60 * 24 * 60
    stationary_columns = [
        lit(23.5).alias("lon"),
        lit(37.5).alias("lat"),
        lit(0.0).alias("speed"),
    ]
    timestamp = (col("id") * MINUTE).alias("timestamp")
    fixes = spark.range(minutes).select(
        lit("ferry").alias("vessel_id"), timestamp, *stationary_columns
    )
    end_ts = (minutes - 1) * MINUTE
    assert_rows_equal(
        voyages.trips(fixes), [("ferry", 1, 0, end_ts, minutes, 23.5, 37.5, 23.5, 37.5)]
    )
    assert_rows_equal(
        voyages.detect_stops(fixes), [("ferry", 0, end_ts, minutes, 23.5, 37.5)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            tracks.with_previous(fixes)
            .groupBy(spark_partition_id())
            .agg(count("previous"))
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == minutes - 1
    assert max(row[1] for row in partition_counts) < minutes / 3


def test_spike_detection_uses_neighbors_across_day_boundaries(spark):
    rows = [
        report(JULY_START_MS - 2 * DAY),
        report(JULY_START_MS - DAY - 1),
        report(JULY_START_MS, lon=-150.0),
        report(JULY_START_MS + 2 * DAY),
    ]
    assert_rows_equal(
        voyages.position_spikes(tracks.to_fixes(make_df(spark, rows))).select(
            "timestamp"
        ),
        [(JULY_START_MS,)],
    )


def test_extreme_timestamps_do_not_overflow(spark):
    timestamps = [-(2**63), JULY_START_MS, 2**63 - 1]
    points = tracks.track_points(make_df(spark, [report(ts) for ts in timestamps]))
    assert_rows_equal(
        voyages.trips(points).select("trip_no", "start_ts"),
        list(enumerate(timestamps, start=1)),
    )
    assert_rows_equal(
        voyages.compute_daily_distance(points).select("fixes", "legs"), [(1, 0)] * 3
    )
    assert_rows_equal(voyages.resample(points).select("tick_ts"), [(JULY_START_MS,)])
