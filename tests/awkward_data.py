"""Small input tables covering the edge cases that could break a query.

All data here, including the malformed CSV lines and JSON files, is synthetic.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from wakeline.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from wakeline.functions.raw_layout import HEADER
from wakeline.plans.analytics import BUSIEST_FERRY

TABLE_NAMES = (
    "position_reports",
    "raw_lines",
    "stored_positions",
    "vessel_registry",
    "sea_zones",
    "saved_requests",
    "run_iterations",
    "run_meta",
    "run_files",
    "storage_entries",
)
NAN, INF = float("nan"), float("inf")
JULY_START_MS = epoch_ms(2018, 7)
FILES = (
    "raw/2018-01_a.csv",
    "raw/2018-06_b.csv",
    "raw/2018-07_a.csv",
    "raw/2018-13_2018-12.csv",
    "raw/undated.csv",
    "é",
)
_NON_ASCII_IDS = ("ünï", "\U0001f6a2", "～")
EDGE_CASE_IDS = (
    "\t",
    " a",
    "a ",
    "A",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    *_NON_ASCII_IDS,
)
# Reporting gaps at, just below and just above every threshold in the track rules.
STEPS_MS = (
    1,
    20_000,
    60_000,
    60_000,
    300_000,
    600_000,
    600_001,
    900_000,
    1_200_000,
    1_800_000,
    1_800_001,
)


def _generate_random_track(rng, vessel_id, start_ts, count):
    """Yield a random walk around two overlapping ports, with reporting gaps, position outliers and speed changes."""
    ts, lon, lat, speed = start_ts, 23.62, 37.8, 0.5
    for _ in range(count):
        ts += (
            rng.choice(STEPS_MS)
            if rng.random() < 0.97
            else rng.choice((12 * HOUR_MS, 12 * HOUR_MS + 1, 3 * DAY_MS))
        )
        speed = (
            speed
            if rng.random() < 0.7
            else rng.choice((0.0, 0.5, 1.0, 1.1, 5.0, 9.0, 15.0, 20.0, 31.5))
        )
        if speed > 1:
            lon = round(
                min(max(lon + rng.choice((-0.01, -0.002, 0.002, 0.01)), 23.59), 23.66),
                3,
            )
            lat = round(
                min(
                    max(lat + rng.choice((-0.01, -0.002, 0.0, 0.002, 0.01)), 37.78),
                    37.83,
                ),
                3,
            )
        position = (
            (lon, lat)
            if rng.random() < 0.95
            else rng.choice(((0.0, 0.0), (lat, lon), (lon - 180, -lat)))
        )
        reported_speed = (
            speed if rng.random() < 0.93 else rng.choice((None, -1.0, 102.3))
        )
        heading = rng.choice((None, 0.0, 360.0, 511.0))
        course = rng.choice((45.0, 90.0, 135.0, 360.0, None))
        yield ts, vessel_id, *position, heading, reported_speed, course


def _generate_convoys():
    """Yield convoy reports spanning midnight: on the antimeridian, at a pole, on the equator and in a long chain."""
    positions = {
        "east": (179.9995, 10.0),
        "west": (-179.9995, 10.0),
        "edge": (180.0, 10.001),
    }
    positions |= {
        "pole-1": (0.0, 89.999),
        "pole-2": (180.0, 89.999),
        "pole-3": (-77.0, 90.0),
    }
    positions |= {"north": (-0.0005, 0.0005), "south": (0.0005, -0.0005)}
    positions |= {
        f"chain-{n * 7 % 19:02}": (-40.0, -50.0 + n * 0.0026) for n in range(19)
    }
    for minute in range(-11, 10):
        for vessel_id, position in positions.items():
            if vessel_id != "north" or -9 <= minute < 9:
                yield JULY_START_MS + minute * MINUTE_MS + len(
                    vessel_id
                ), vessel_id, *position, 10.0, 6.0, 10.0


def _generate_faulty_reports():
    ts = JULY_START_MS + HOUR_MS
    yield from [(None,) * 7] * 4
    yield from [
        (ts, vessel_id, 23.7, 37.8, 1.0, 2.0, 3.0)
        for vessel_id in (None, "", "   ", *EDGE_CASE_IDS)
    ]
    for lon in (None, -180.0, 180.01, NAN):
        yield from [
            (ts, "geo", lon, lat, None, None, None) for lat in (None, 90.0, -INF)
        ]
    yield from [(None, "no-clock", 181.0, 37.0, -1.0, -1.0, 361.0)] * 2
    edge_values = (None, NAN, INF, -INF, -1.0, 0.0, 400.0)
    yield from [
        (epoch_ms(2018, 5), "soft", 23.7, 37.8, a, b, a)
        for a in edge_values
        for b in edge_values
    ]
    yield from [
        (ts + n, "nan-speed", 23.7, 37.8, 1.0, speed, 50.0)
        for n, speed in enumerate((NAN, INF, 16.0))
    ]
    timestamps = (
        epoch_ms(1, 1, 2),
        epoch_ms(1582, 10, 10),
        -1,
        0,
        JULY_START_MS - 1,
        epoch_ms(2019) - 1,
        epoch_ms(9999, 12, 30),
    )
    yield from [
        (timestamp, "clock", 23.7, 37.8, 1.0, 2.0, 3.0) for timestamp in timestamps
    ]
    berths = [
        (0.001 + 0.002 * x, 0.001 + 0.002 * y)
        for x, y in ((-1, -1), (0, 0), (1, -1), (2, -2), (1, -3), (4, 0))
    ]
    for lon, lat in berths:
        yield from [
            (ts + n, f"berth-{lon:.3f}-{lat:.3f}", lon, lat, 0.0, 0.0, 0.0)
            for n in range(10)
        ]


def position_reports():
    rng = random.Random(1)
    track_starts = {
        BUSIEST_FERRY: (JULY_START_MS - DAY_MS, epoch_ms(2018, 12) - HOUR_MS),
        "a": (epoch_ms(2018) - DAY_MS, epoch_ms(2018, 10) - 2 * DAY_MS),
        "b": (-2 * DAY_MS, JULY_START_MS - DAY_MS, epoch_ms(2018, 10) - 2 * DAY_MS),
        "c": (epoch_ms(2018, 1, 31), JULY_START_MS - DAY_MS),
    }
    records = [
        r
        for vessel_id, times in track_starts.items()
        for start in times
        for r in _generate_random_track(rng, vessel_id, start, 300)
    ]
    records += [
        (ts, vessel_id, lon + 0.001, *rest)
        for ts, vessel_id, lon, *rest in rng.sample(records, 100)
    ]
    records += [
        (*prefix, rng.choice((None, 0.2, 25.0)), course)
        for *prefix, _, course in rng.sample(records, 100)
    ]
    records += [*_generate_convoys(), *_generate_faulty_reports()]
    records += rng.choices(records, k=400) + [records[5]] * 1500
    rng.shuffle(records)
    return [(*record, rng.choice(FILES)) for record in records]


def stored_positions(reports):
    rng = random.Random(2)
    rows = [
        (*r[:7], f"old/{rng.randrange(3)}.csv")
        for r in reports
        if None not in r[:4] and rng.random() < 0.3
    ]
    rows += [
        (*row[:5], rng.choice((None, NAN, 7.0)), *row[6:])
        for row in rng.sample(rows, 150)
    ]
    return (
        rows
        + [(epoch_ms(2017, 8), "gone", 23.0, 37.0, None, None, None, "old/0.csv")] * 2
    )


def raw_lines():
    edge_case_lines = [
        f"{JULY_START_MS},v,23.5,37.5,90,5,90",
        f'"{JULY_START_MS}","v","23.5","37.5","90","5","90"',
        f'{JULY_START_MS},"a,b",23.5,37.5,"",1.5e1,',
        f'{JULY_START_MS},"say ""hi""",2.35E+1,-.5,5.,+3,NaN',
        f'{JULY_START_MS},"back\\slash\\",23.5,37.5,511,-1,361',
        f'{JULY_START_MS},"",23.5,37.5,90,5,90',
        f"{JULY_START_MS}, padded ,23.5,37.5,90,5,90,extra,more",
        f"{JULY_START_MS},ünï\U0001f6a2,NaN,91,90,5",
        f"{JULY_START_MS}.5,v,12kn,37.5,n/a,5,3.1.4",
        f'{JULY_START_MS},v,"23,5",37.5,90,5,90',
        "9223372036854775808,v,23.5,37.5,90,5,90",
        "-1,#v,23.5,37.5,90,5,90",
        "#1,v,23.5,37.5,90,5,90",
        ",,,,,,",
        ",",
        "junk " * 3000,
        "junk," * 3000,
        "," * 30_000,
        "",
        "   ",
        HEADER,
    ]
    files = {
        "2018-07.csv": [HEADER, *edge_case_lines],
        "late header.csv": ["", "  ", HEADER, *edge_case_lines[:3]],
        "no+header%41.csv": edge_case_lines[8:] + edge_case_lines[:2],
        "only_header.csv": [HEADER],
        "only_blank.csv": [""],
        "a_sample.csv": [HEADER, *edge_case_lines],
        "a_SAMPLE.csv": [HEADER, *edge_case_lines[:2]],
        "b.csv.tmp": [HEADER, *edge_case_lines],
        "c.CSV": [HEADER, *edge_case_lines],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return random.Random(3).sample(rows, len(rows))


def vessel_registry():
    return [
        ("a", epoch_ms(2016), " Cargo ", "First", 100.0),
        ("a", epoch_ms(2018, 10), "TANKER", None, 90.0),
        ("a", epoch_ms(2018, 10), "tug", "Second", None),
        ("a", epoch_ms(2018, 10), "  ", "Second", NAN),
        ("b", JULY_START_MS, "fishing", "Åse", 0.0),
        ("b", JULY_START_MS, "fishing", "Åse", 0.0),
        ("b", None, "sailing", "Undated", 1.0),
        ("c", epoch_ms(2017), None, None, None),
        ("clock", -1, "tug", "Early", 5.0),
        ("never-heard", epoch_ms(2020), "cargo", "Ghost", 50.0),
        (None, JULY_START_MS, "cargo", "Nobody", 1.0),
        (" ", JULY_START_MS, "cargo", "Blank", 1.0),
        *[
            (
                BUSIEST_FERRY,
                JULY_START_MS - DAY_MS + n * HOUR_MS,
                ("passenger", "high_speed")[n % 2],
                "F",
                9.0,
            )
            for n in range(90)
        ],
    ]


def sea_zones():
    return [
        (1, "West Port", "port", 23.59, 23.612, 37.78, 37.81, 8.0),
        (2, "Middle Port", "port", 23.61, 23.622, 37.79, 37.82, None),
        (3, "East Port", "port", 23.645, 23.66, 37.78, 37.83, 5.0),
        (4, "Roads", "anchorage", 23.62, 23.64, 37.8, 37.83, 0.0),
        (5, "Everywhere", "watch", -INF, 999.0, -90.0, 90.0, 19.0),
        (6, "One Point", "port", 0.0, 0.0, 0.0, 0.0, None),
        (7, "Inside Out", "port", 24.0, 23.0, 38.0, 37.0, 1.0),
        (8, "Deserted", "reserve", 100.0, 101.0, -10.0, -9.0, 1.0),
    ]


def saved_requests():
    requests = [
        {},
        {},
        *[{"vessel_id": vessel_id} for vessel_id in ("", " ", "a", "A", "\t")],
        *[
            {"year": year, "month": month}
            for year in (None, 0, 2018)
            for month in (None, 0, 7, 13)
        ],
        *[
            {
                "from_ts": JULY_START_MS - days * DAY_MS,
                "to_ts": JULY_START_MS + 200 * DAY_MS,
            }
            for days in (-201, -90, 0, 100, 101, 200)
        ],
        {"from_ts": -(2**63), "to_ts": 2**63 - 1},
        {"from_ts": -1, "to_ts": 0},
        {"to_ts": JULY_START_MS - 1},
        {"min_speed": 15.0},
        {"max_speed": 1.0, "vessel_id": "b"},
        {"min_speed": NAN},
        {"min_lon": 23.61, "max_lon": 23.62, "min_lat": 37.8, "max_lat": 37.8},
    ]
    return [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]


def _make_size_snapshots(raw_bytes, human_size):
    return {
        "raw": {
            "path": "/raw",
            "content_size_bytes": raw_bytes,
            "content_size_human": human_size,
        },
        "processed": None,
    }


def run_iterations():
    timings = {
        ("r1", "standalone"): [(0.0625, 0), (0.1875, 0), (9.0, 124)],
        ("r2", "cluster"): [(0.0005, 0), (1234.5675, 0), (1234.5675, 0)],
        ("r3", "standalone"): [(0.0, 0)],
        ("r4", "cluster"): [(2.0, 1), (3.0, 124)],
        ("r5", "Cluster"): [(1.0005, 0), (2.6745, 0)],
        ("r6", "cluster"): [(4.0, 0)],
        ("lost-meta", "cluster"): [(5.0, 0)],
    }
    return [
        {
            "run_dir": run_dir,
            "mode": mode,
            "run_timestamp": "t",
            "iteration": 10 - n,
            "duration_seconds": seconds,
        }
        | {"return_code": return_code, "timed_out": return_code == 124}
        for (run_dir, mode), results in timings.items()
        for n, (seconds, return_code) in enumerate(results)
    ]


def run_meta():
    runs = [
        ("r1", "standalone", "q_1gb", _make_size_snapshots(10, "10 B"), 5),
        ("r2", "cluster", "q_5gb", _make_size_snapshots(55, ""), 3),
        ("r3", "standalone", "dry_1gb", _make_size_snapshots(0, None), None),
        ("r4", "cluster", "", None, 2),
        ("r5", "Cluster", None, None, 2),
        ("r6", "cluster", "dry_1gb", None, 1),
        ("never-ran", "cluster", "dry_5gb", _make_size_snapshots(7, "7 B"), 1),
        ("bare-ending", "cluster", "_5gb", None, 0),
        ("other-size", "cluster", "q_15gb", None, 0),
    ]
    columns = ("run_dir", "mode", "benchmark_name", "data_sizes", "repeats")
    return [dict(zip(columns, run), run_timestamp="t") for run in runs]


def run_files():
    def make_summary(*durations):
        fields = {
            "iterations_total": 3,
            "iterations_ok": len(durations),
            "run_dir": "stale",
            "mode": "stale",
        }
        return json.dumps(
            {**fields, "durations_seconds_ok": durations, "duration_avg_seconds_ok": 2},
            indent=2,
        )

    def make_meta(name, human_size):
        settings = {
            "benchmark_name": name,
            "master": "",
            "data_sizes": _make_size_snapshots(5, human_size),
            "repeats": 3,
        }
        return json.dumps(settings, indent=2)

    folders = {
        "one/runs/cluster/t1": (make_summary(1.0, 2), make_meta('a|"b"', "9 B")),
        "one/runs/cluster/t2": (make_summary(6.5), make_meta('a|"b"', "10 B")),
        "one/runs/cluster/t3": (
            make_summary(1.0)[:-5],
            make_meta("cut summary", "1 B"),
        ),
        "one/runs/cluster/t4": (make_summary(1.0) + " junk", None),
        "one/runs/cluster/t5": (make_summary(1.0) + "," + make_summary(2.0), None),
        "one/runs/cluster/t6": (f"[{make_summary(1.0)}]", None),
        "one/runs/cluster/t7": ("{'iterations_total': 1}", None),
        "one/runs/cluster/t8": ("", "null"),
        "one/runs/cluster/t9": (None, make_meta("no summary", "1 B")),
        "one/runs/standalone/t1": (" {}\n", make_meta("", None)),
        "one/runs/standalone/t2": (make_summary(), make_meta("cut meta", "1 B")[:-3]),
        "one/runs/standalone/t3": (
            '{"durations_seconds_ok": null, "iterations_ok": null}',
            '{"data_sizes": null}',
        ),
        "one/runs/discarded/t1": (make_summary(1.0), make_meta("discarded", "1 B")),
        "one/runs/Cluster/t1": (make_summary(1.0), None),
        "one/runs/cluster/t1/deeper": (make_summary(1.0), None),
        "two é/cluster/standalone/t1": (make_summary(3.0), None),
        "cluster/t0": (make_summary(4.0), None),
    }
    files = [
        (f"{folder}/{name}", text)
        for folder, texts in folders.items()
        for name, text in zip(("summary.json", "meta.json"), texts)
        if text is not None
    ]
    return [
        *files,
        ("summary.json", "{}"),
        ("one/runs/cluster/t9/old_summary.json", make_summary(1.0)),
    ]


def storage_entries():
    folders = ("/sea_1", "/sea_10", "/sea_1/raw", "/sea_1/empty")
    folders += ("/Sea_1", "/sea_10/é b", "/sea_10/unlisted/deep", "/tib")
    files = {
        "/sea_1/raw/a": 1152,
        "/sea_1/_SUCCESS": 0,
        "/sea_10/é b/x": 1048575,
        "/sea_10/unlisted/deep/y": 1408,
    }
    files |= {
        "/sea_10/unlisted/z": 2**30,
        "/Sea_1/small": 1023,
        "/tib/huge": 2**52,
        "/top_file": 1,
        "/sea_1.bak": 9,
    }
    return [
        {"path": path, "is_dir": path in folders, "size_bytes": files.get(path, 0)}
        for path in (*folders, *files)
    ]


def tables():
    """Return the rows of every table by table name, as tuples or as dicts of only the relevant columns."""
    reports = position_reports()
    factories = (raw_lines, vessel_registry, sea_zones, saved_requests)
    factories += (run_iterations, run_meta, run_files, storage_entries)
    other_tables = {factory.__name__: factory() for factory in factories}
    return {
        "position_reports": reports,
        "stored_positions": stored_positions(reports),
        **other_tables,
    }


def write_tables(output_dir, schema_dir, rows_by_table) -> str:
    """Write Parquet tables using the schemas in `schema_dir`. Tables not in `rows_by_table` are written empty."""
    for name in TABLE_NAMES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
