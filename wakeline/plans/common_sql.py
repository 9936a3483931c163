"""Shared SQL fragments for the DuckDB queries in this package. Like Spark, DuckDB orders NaN above every number."""

FIELDS = "timestamp, vessel_id, lon, lat, heading, speed, course"
HAS_VESSEL = "trim(vessel_id, ' ') <> ''"
IS_USABLE = (
    f"timestamp IS NOT NULL AND {HAS_VESSEL} AND abs(lon) <= 180 AND abs(lat) <= 90"
)
FINITE_SPEED = "CASE WHEN isfinite(speed) AND speed >= 0 THEN speed END"
REPAIRED_FIELDS = """timestamp, vessel_id, lon, lat,
    CASE WHEN heading BETWEEN 0 AND 360 THEN heading END AS heading,
    CASE WHEN speed >= 0 THEN speed END AS speed,
    CASE WHEN course BETWEEN 0 AND 360 THEN course END AS course"""
EVENT_DATE = "epoch_ms(timestamp)::DATE"
YEAR_MONTH = (
    "year(epoch_ms(timestamp))::INT AS year, month(epoch_ms(timestamp))::INT AS month"
)
FAULT_FLAGS = f"""
    timestamp IS NULL OR lon IS NULL OR lat IS NULL OR ({HAS_VESSEL}) IS NOT TRUE AS missing_required,
    (abs(lon) > 180 OR abs(lat) > 90) IS TRUE AS invalid_geo,
    (speed < 0) IS TRUE AS invalid_speed,
    (heading NOT BETWEEN 0 AND 360) IS TRUE AS invalid_heading,
    (course NOT BETWEEN 0 AND 360) IS TRUE AS invalid_course"""

USABLE = f"usable AS (SELECT * FROM position_reports WHERE {IS_USABLE})"
CLEAN = f"""{USABLE},
originals AS (SELECT {FIELDS}, min(source_file) AS source_file FROM usable GROUP BY ALL),
clean AS (SELECT {REPAIRED_FIELDS}, source_file, {YEAR_MONTH} FROM originals)"""
CLEAN_FINITE = (
    f"{CLEAN},\nfinite AS (SELECT * REPLACE ({FINITE_SPEED} AS speed) FROM clean)"
)
FIXES = f"""{USABLE},
fixes AS (
    SELECT * FROM (SELECT vessel_id, timestamp, lon, lat, {FINITE_SPEED} AS speed FROM usable)
    QUALIFY row_number() OVER (PARTITION BY vessel_id, timestamp ORDER BY lon, lat, speed NULLS LAST) = 1)"""

_LINE_CONTENT = r"regexp_replace(line, '\r$', '')"
_IS_DATA_LINE = f"source_file LIKE '%.csv' AND NOT contains(source_file, 'sample') AND trim({_LINE_CONTENT}, ' ') <> ''"
LINES_AFTER_HEADER = f"""data_lines AS (
    SELECT * FROM raw_lines WHERE {_IS_DATA_LINE} QUALIFY line_no > min(line_no) OVER (PARTITION BY source_file))"""
LINES_AFTER_FIRST = (
    f"data_lines AS (SELECT * FROM raw_lines WHERE {_IS_DATA_LINE} AND line_no <> 1)"
)

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
_PARSED_MEASURES = ",\n        ".join(
    f"CASE WHEN regexp_full_match(fields[{position}], '{_DECIMAL_PATTERN}') THEN try_cast(fields[{position}] AS DOUBLE) END"
    f" AS {name}"
    for position, name in enumerate(
        ("lon", "lat", "heading", "speed", "course"), start=3
    )
)
PARSED = rf"""split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all({_LINE_CONTENT} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM data_lines),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS timestamp,
        nullif(fields[2], '') AS vessel_id,
        {_PARSED_MEASURES}
    FROM split_lines)"""


def classification_cte(table: str) -> str:
    """Build the `judged` CTE: each row of `table` with its data quality flags and quarantine reason codes."""
    return f"""flagged AS (
    SELECT {FIELDS}, source_file,
        row_number() OVER (PARTITION BY {FIELDS} ORDER BY source_file) > 1 AS duplicate_row, {FAULT_FLAGS}
    FROM {table}),
judged AS (
    SELECT *,
        list_filter([
            CASE WHEN missing_required THEN 'missing_required' END,
            CASE WHEN invalid_geo THEN 'invalid_geo' END,
            CASE WHEN duplicate_row THEN 'duplicate_row' END],
            lambda code: code IS NOT NULL) AS quarantine_reason_codes,
        invalid_speed OR invalid_heading OR invalid_course AS quality_has_soft_issues
    FROM flagged)"""


def statistics_sql(*metrics: str) -> str:
    """Build the select list for `records` and each metric's min, max, mean and standard deviation.

    DuckDB's `stddev_pop` fails on NaN, so non-finite values are handled separately.
    """
    metric_exprs = [
        f"""min({m}) AS {m}_min, max({m}) AS {m}_max, avg({m}) AS {m}_avg,
    CASE WHEN bool_or(NOT isfinite({m})) THEN 'NaN'::DOUBLE
        ELSE stddev_pop({m}) FILTER (isfinite({m})) END AS {m}_stddev"""
        for m in metrics
    ]
    return ",\n    ".join(["count(*) AS records", *metric_exprs])


def distance_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return SQL for the great-circle (haversine) distance between two positions, in kilometres."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


def period_start_sql(period_ms: int) -> str:
    """Return SQL that floors `timestamp` to the start of its period, including for timestamps before 1970."""
    return f"(timestamp - (timestamp % {period_ms} + {period_ms}) % {period_ms})"
