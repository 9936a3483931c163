"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from wakeline.plans.common_sql import (
    CLEAN,
    CLEAN_FINITE,
    FAULT_FLAGS,
    FIELDS,
    FIXES,
    LINES_AFTER_FIRST,
    LINES_AFTER_HEADER,
    PARSED,
    REPAIRED_FIELDS,
    USABLE,
    classification_cte,
    period_start_sql,
    statistics_sql,
)

_IN_ZONES = "usable JOIN sea_zones ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat"

_ROUTED = f"""SELECT 'clean' AS destination, {REPAIRED_FIELDS}, quarantine_reason_codes
FROM judged WHERE len(quarantine_reason_codes) = 0
UNION ALL
SELECT 'quarantine', {FIELDS}, quarantine_reason_codes FROM judged WHERE len(quarantine_reason_codes) > 0"""

STREAM_PREPROCESS = f"WITH {classification_cte('position_reports')} {_ROUTED}"

STREAM_RAW_FILES = (
    f"WITH {LINES_AFTER_HEADER}, {PARSED}, {classification_cte('parsed')} {_ROUTED}"
)

STREAM_FILE_QUALITY = f"""
WITH {LINES_AFTER_FIRST}, {PARSED}
SELECT source_file, count(*) AS total_records, count(*) FILTER (missing_required) AS missing_required_records,
    count(*) FILTER (invalid_geo) AS invalid_geo_records,
    count(*) FILTER (invalid_speed OR invalid_heading OR invalid_course) AS soft_issue_records
FROM (SELECT source_file, {FAULT_FLAGS} FROM parsed) GROUP BY source_file"""

STREAM_HOURLY_STATS = f"""
WITH {CLEAN_FINITE} SELECT {period_start_sql(3_600_000)} AS hour_ts, {statistics_sql("speed")} FROM finite GROUP BY hour_ts"""

STREAM_LATEST_POSITIONS = f"""
WITH {CLEAN}
SELECT {FIELDS} FROM clean
QUALIFY row_number() OVER (
    PARTITION BY vessel_id
    ORDER BY timestamp DESC, lon, lat, heading NULLS LAST, speed NULLS LAST, course NULLS LAST) = 1"""

STREAM_REPORTING_GAPS = f"""
WITH {FIXES}
SELECT vessel_id, timestamp AS start_ts, lead(timestamp) OVER (PARTITION BY vessel_id ORDER BY timestamp) AS end_ts,
    lon, lat, speed
FROM fixes QUALIFY speed > 1 AND end_ts - start_ts > 1800000"""

STREAM_ZONE_OCCUPANCY = f"""
WITH {USABLE}
SELECT zone_id, start_ts, count(DISTINCT vessel_id) AS vessels
FROM (
    SELECT zone_id, vessel_id, {period_start_sql(900_000)} - 900000 * unnest(range(4)) AS start_ts
    FROM {_IN_ZONES} WHERE kind IN ('port', 'anchorage'))
GROUP BY ALL"""

STREAM_SPEEDING_EPISODES = f"""
WITH {USABLE},
breaches AS (
    SELECT zone_id, vessel_id, timestamp, max(speed) AS speed FROM {_IN_ZONES}
    WHERE isfinite(speed) AND speed > speed_limit GROUP BY ALL),
paused AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY zone_id, vessel_id ORDER BY timestamp) AS ms FROM breaches),
numbered AS (
    SELECT *, count(*) FILTER (ms > 600000) OVER (PARTITION BY zone_id, vessel_id ORDER BY timestamp) AS episode
    FROM paused)
SELECT zone_id, vessel_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS instants,
    max(speed) AS speed_max
FROM numbered GROUP BY zone_id, vessel_id, episode"""
