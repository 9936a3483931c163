import hashlib
import math
import random
import struct
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    JULY_START_MS,
    NAN,
    assert_rows_equal,
    make_df,
    haversine_km,
    report,
)
from wakeline.functions import clock, geo, paths, text
from wakeline.functions.signature import record_signature, shortest_text


def evaluate(spark, values, data_type, column_fn):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def shortest_digits(value):
    if math.isnan(value) or math.isinf(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        90.0,
        23.61,
        1.5e-4,
        0.001,
        1e7,
        9999999.0,
        2e23,
        1e23,
        2.82879384806159e17,
        NAN,
        -math.inf,
    ]
    values += [rng.uniform(-400, 400) for _ in range(5000)] + [
        round(rng.uniform(-180, 180), 5) for _ in range(5000)
    ]
    values += [
        struct.unpack("d", struct.pack("Q", rng.randrange(2**52, 2047 * 2**52)))[0]
        for _ in range(5000)
    ]
    assert evaluate(spark, values, "double", shortest_text) == list(
        map(shortest_digits, values)
    )


def test_signature_hashes_report_fields_and_excludes_source_file(spark):
    rows = [
        report(5, " é ", 23.61, None, NAN, 90.0, -0.0, file)
        for file in ("a.csv", "b.csv")
    ]
    rows.append((None,) * 7 + ("c",))
    payloads = ["5|| é ||23.61||<NULL>||NaN||90.0||-0.0"] * 2 + [
        "||".join(["<NULL>"] * 7)
    ]
    expected = [(hashlib.sha256(payload.encode()).hexdigest(),) for payload in payloads]
    assert_rows_equal(make_df(spark, rows).select(record_signature()), expected)


def test_seconds_are_formatted_from_their_exact_binary_value(spark):
    values = (
        [n / 2000 for n in range(6000)]
        + [n / 16 for n in range(99)]
        + [1e-9, 0.00049, 0.00051, 123456789.0005]
    )
    assert evaluate(spark, [*values, None], "double", text.seconds_text) == [
        *[f"{v:.3f}" for v in values],
        "n/a",
    ]


def test_sizes_are_formatted_with_largest_applicable_unit(spark):
    expected = {
        0: "0 B",
        1023: "1023 B",
        1024: "1.00 KiB",
        1152: "1.12 KiB",
        1408: "1.38 KiB",
        1048575: "1024.00 KiB",
    }
    expected |= {
        2**20: "1.00 MiB",
        5 * 2**29: "2.50 GiB",
        2**40: "1.00 TiB",
        2**52: "4096.00 TiB",
        None: None,
    }
    assert evaluate(spark, expected, "bigint", text.size_text) == list(
        expected.values()
    )


def test_markdown_row_sanitizes_cells(spark):
    lines = evaluate(
        spark,
        ["a|b\nc", "", None],
        "string",
        lambda cell: text.markdown_row(cell, lit(1)),
    )
    assert lines == ["| a\\|b c | 1 |", "| n/a | 1 |", "| n/a | 1 |"]


def test_date_parts_use_utc_regardless_of_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    rng = random.Random(0)
    timestamps = [
        JULY_START_MS,
        JULY_START_MS - 1,
        0,
        -1,
        *[rng.randrange(-6 * 10**13, 25 * 10**13) for _ in range(500)],
    ]
    datetimes = [datetime(1970, 1, 1) + timedelta(milliseconds=ts) for ts in timestamps]
    actual = make_df(
        spark, [(ts,) for ts in timestamps], "timestamp bigint"
    ).withColumns(clock.event_time_columns())
    assert_rows_equal(
        actual,
        [
            (ts, dt, dt.year, dt.month, dt.day, dt.hour)
            for ts, dt in zip(timestamps, datetimes)
        ],
    )


def test_out_of_range_timestamps_yield_null_dates(spark):
    timestamps_df = make_df(
        spark, [(2**63 - 1,), (-(2**63),), (None,)], "timestamp bigint"
    )
    actual = timestamps_df.withColumns(clock.event_time_columns())
    assert_rows_equal(
        actual.select("event_ts", "year", "month", "day"), [(None,) * 4] * 3
    )


@pytest.mark.parametrize(
    "places",
    [(23.0, 37.0, 24.0, 38.0), (179.9, 0.0, -179.9, 0.0), (23.6, 37.8, -156.4, -37.8)],
)
def test_great_circle_distance(spark, places):
    lon_a, lat_a, lon_b, lat_b = map(lit, places)
    distance = (
        spark.range(1)
        .select(geo.distance_km(geo.place(lon_a, lat_a), geo.place(lon_b, lat_b)))
        .first()[0]
    )
    assert distance == pytest.approx(haversine_km(*places))


def test_path_parent_and_percent_decoding(spark):
    assert evaluate(spark, ["/a/é b/c", "/a", "a"], "string", paths.parent) == [
        "/a/é b",
        "",
        None,
    ]
    assert evaluate(spark, ["a+b%20c%2541", "a+b"], "string", paths.unescaped) == [
        "a+b c%41",
        "a+b",
    ]
