"""DuckDB reference queries for the data quality plans."""

from wakeline.plans.common_sql import (
    FAULT_FLAGS,
    FIELDS,
    HAS_VESSEL,
    LINES_AFTER_HEADER,
    PARSED,
    USABLE,
    classification_cte,
)

_JUDGED = classification_cte("position_reports")
_COUNTERS = """count(*) AS total_records,
    count(*) FILTER (len(quarantine_reason_codes) = 0) AS clean_records,
    count(*) FILTER (len(quarantine_reason_codes) > 0) AS quarantine_records,
    count(*) FILTER (invalid_speed) AS invalid_speed_records,
    count(*) FILTER (invalid_heading) AS invalid_heading_records,
    count(*) FILTER (invalid_course) AS invalid_course_records,
    count(*) FILTER (missing_required) AS missing_required_records,
    count(*) FILTER (invalid_geo) AS invalid_geo_records,
    count(*) FILTER (duplicate_row) AS duplicate_records"""

QUALITY_SUMMARY = f"WITH {_JUDGED} SELECT {_COUNTERS} FROM judged"

QUALITY_BY_FILE = (
    f"WITH {_JUDGED} SELECT source_file, {_COUNTERS} FROM judged GROUP BY source_file"
)

QUARANTINE_REASON_COUNTS = f"""
WITH {_JUDGED}
SELECT reason, count(*) AS records FROM (SELECT unnest(quarantine_reason_codes) AS reason FROM judged)
GROUP BY reason ORDER BY records DESC, reason"""

QUALITY_BY_VESSEL = f"""
WITH flagged AS (
    SELECT vessel_id, {FAULT_FLAGS}, invalid_speed OR invalid_heading OR invalid_course AS soft
    FROM (SELECT DISTINCT {FIELDS} FROM position_reports WHERE {HAS_VESSEL}))
SELECT vessel_id, count(*) AS records, count(*) FILTER (missing_required) AS missing_records,
    count(*) FILTER (invalid_geo) AS invalid_geo_records, count(*) FILTER (soft) AS soft_issue_records,
    avg((missing_required OR invalid_geo OR soft)::INT) AS fault_share
FROM flagged GROUP BY vessel_id"""

DUPLICATE_GROUPS = f"""
SELECT {FIELDS}, count(*) AS copies, count(DISTINCT source_file) AS file_count,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM position_reports GROUP BY ALL HAVING count(*) > 1"""

DUPLICATE_RANKS = f"""
SELECT *, count(*) OVER (PARTITION BY {FIELDS}) AS copies,
    row_number() OVER (PARTITION BY {FIELDS} ORDER BY source_file) AS copy_no
FROM position_reports"""

_BAD_FIELDS = ", ".join(
    f"CASE WHEN fields[{position}] <> '' AND {name} IS NULL THEN '{name}' END"
    for position, name in enumerate(FIELDS.split(", "), start=1)
)
MALFORMED_LINES = f"""
WITH {LINES_AFTER_HEADER}, {PARSED}
SELECT source_file, line_no, len(fields)::INT AS field_count,
    list_filter([{_BAD_FIELDS}], lambda name: name IS NOT NULL) AS bad_fields, line
FROM parsed WHERE field_count <> 7 OR len(bad_fields) > 0"""


def _column_profile_sql(name: str) -> str:
    is_nan = "false" if name in ("timestamp", "vessel_id") else f"isnan({name})"
    value_expr = f"length({name})" if name == "vessel_id" else name
    return f"""
SELECT '{name}' AS field_name, count(*) - count({name}) AS null_records, count(*) FILTER ({is_nan}) AS nan_records,
    count(DISTINCT {name}) FILTER (NOT {is_nan}) AS distinct_values,
    (min({value_expr}) FILTER (NOT {is_nan}))::DOUBLE AS min_value, (max({value_expr}) FILTER (NOT {is_nan}))::DOUBLE AS max_value
FROM position_reports"""


COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, FIELDS.split(", ")))

CONFLICTING_REPORTS = f"""
WITH {USABLE}
SELECT vessel_id, timestamp, count(DISTINCT (lon, lat)) AS places,
    min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM usable GROUP BY ALL HAVING places > 1"""

LATE_REPORTS = r"""
WITH named AS (
    SELECT *, try_cast(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])') || '-01' AS DATE) AS file_month
    FROM position_reports)
SELECT source_file, date_diff('month', epoch_ms(timestamp)::DATE, file_month)::INT AS months_late,
    count(*) AS records, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM named GROUP BY ALL"""

FILE_OVERLAPS = f"""WITH {USABLE},
sightings AS (SELECT DISTINCT *, min(source_file) OVER (PARTITION BY {FIELDS}) AS first_file FROM usable),
sizes AS (SELECT source_file, count(*) AS records FROM sightings GROUP BY ALL)
SELECT source_file, first_file, count(*) AS shared_records, count(*) / any_value(records) AS share_of_file
FROM sightings JOIN sizes USING (source_file) WHERE source_file <> first_file GROUP BY ALL"""

VESSEL_ID_VARIANTS = f"""WITH {USABLE},
ids AS (
    SELECT vessel_id, lower(trim(vessel_id, ' ' || chr(9))) AS tidied, count(*) AS records FROM usable GROUP BY ALL),
usual AS (SELECT DISTINCT ON (tidied) * FROM ids ORDER BY records DESC, vessel_id)
SELECT ids.vessel_id, ids.records, usual.vessel_id AS usual_id, usual.records AS usual_records
FROM ids JOIN usual USING (tidied) WHERE ids.vessel_id <> usual.vessel_id"""

REPAIR_REPORT_CLOCKS = r"""
WITH dated AS (
    SELECT *, timestamp::HUGEINT AS ts, 1024 * 7 * 86400000::HUGEINT AS wrap,
        try_cast(regexp_extract(source_file, '\d{4}-(0[1-9]|1[0-2])') || '-01' AS DATE) AS file_month
    FROM position_reports),
bounded AS (
    SELECT *, epoch_ms(file_month - INTERVAL 12 MONTH) AS low, epoch_ms(file_month + INTERVAL 2 MONTH) - 1 AS high
    FROM dated),
judged AS (
    SELECT *,
        CASE WHEN ts IS NULL OR low IS NULL THEN 'unchecked'
            WHEN ts BETWEEN low AND high THEN 'plausible'
            WHEN ts * 1000 BETWEEN low AND high THEN 'seconds'
            WHEN ts + wrap BETWEEN low AND high OR ts - wrap BETWEEN low AND high THEN 'rollover'
            ELSE 'implausible' END AS clock_status
    FROM bounded)
SELECT
    CASE clock_status WHEN 'seconds' THEN ts * 1000 WHEN 'rollover' THEN ts + sign(low - ts) * wrap ELSE ts END::BIGINT
        AS timestamp,
    vessel_id, lon, lat, heading, speed, course, source_file, ts::BIGINT AS reported_ts, clock_status
FROM judged"""
