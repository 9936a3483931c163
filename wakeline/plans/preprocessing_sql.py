"""DuckDB reference queries for the preprocessing plans."""

from wakeline.plans.common_sql import (
    FIELDS,
    IS_USABLE,
    LINES_AFTER_HEADER,
    PARSED,
    REPAIRED_FIELDS,
    YEAR_MONTH,
    classification_cte,
    statistics_sql,
)

_EVENT_TIME = f"""epoch_ms(timestamp) AS event_ts, {YEAR_MONTH},
    day(epoch_ms(timestamp))::INT AS day, hour(epoch_ms(timestamp))::INT AS hour"""

LAND_RAW_FILES = """
SELECT source_file, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS size_bytes,
    arg_min(line, line_no) = 'timestamp,vessel_id,lon,lat,heading,speed,course' AS has_header,
    source_file LIKE '%.csv' AND NOT contains(source_file, 'sample') AS selected
FROM raw_lines GROUP BY source_file"""

PARSE_RAW_FILES = (
    f"WITH {LINES_AFTER_HEADER}, {PARSED} SELECT {FIELDS}, source_file FROM parsed"
)

PREPROCESS_RAW_FILES = f"""
WITH {LINES_AFTER_HEADER}, {PARSED}, {classification_cte("parsed")}
SELECT 'clean' AS destination, {REPAIRED_FIELDS}, source_file, quarantine_reason_codes, {YEAR_MONTH}
FROM judged WHERE len(quarantine_reason_codes) = 0
UNION ALL
SELECT 'quarantine', {FIELDS}, source_file, quarantine_reason_codes, {YEAR_MONTH}
FROM judged WHERE len(quarantine_reason_codes) > 0"""

RAW_FILES_TO_MONTHLY_STATS = f"""
WITH {LINES_AFTER_HEADER}, {PARSED},
clean AS (SELECT {REPAIRED_FIELDS}, {YEAR_MONTH} FROM (SELECT DISTINCT {FIELDS} FROM parsed WHERE {IS_USABLE}))
SELECT month, {statistics_sql("speed")} FROM clean WHERE year = 2018 GROUP BY month ORDER BY records DESC, month"""

CLASSIFY_REPORTS = f"WITH {classification_cte('position_reports')} SELECT * FROM judged"

CLEAN_TABLE = f"""
WITH {classification_cte("position_reports")}
SELECT {REPAIRED_FIELDS}, * EXCLUDE ({FIELDS}), {_EVENT_TIME} FROM judged WHERE len(quarantine_reason_codes) = 0"""

QUARANTINE_TABLE = f"""
WITH {classification_cte("position_reports")}
SELECT *, {_EVENT_TIME}, quarantine_reason_codes[1] AS quarantine_reason_primary
FROM judged WHERE len(quarantine_reason_codes) > 0"""


def _output_row_counts_sql(file_filter: str) -> str:
    return f"""(
    WITH delivery AS (SELECT * FROM position_reports WHERE {file_filter}), {classification_cte("delivery")}
    SELECT 'clean' AS output_name, count(*) AS n FROM judged WHERE len(quarantine_reason_codes) = 0
    UNION ALL SELECT 'quarantine', count(*) FROM judged WHERE len(quarantine_reason_codes) > 0
    UNION ALL SELECT 'summary', 1
    UNION ALL SELECT 'reason_counts', count(DISTINCT code)
        FROM (SELECT unnest(quarantine_reason_codes) AS code FROM judged))"""


PREPROCESS_SAVE_MODES = f"""
WITH first_run AS {_output_row_counts_sql("source_file < 'raw/2018-07'")},
second_run AS {_output_row_counts_sql("source_file >= 'raw/2018-07'")},
trials AS (
    SELECT unnest(['overwrite', 'append', 'ignore', 'error']) AS save_mode, output_name, a.n AS earlier, b.n AS later
    FROM first_run a JOIN second_run b USING (output_name))
SELECT save_mode, output_name,
    CASE save_mode WHEN 'overwrite' THEN later WHEN 'append' THEN earlier + later ELSE earlier END AS stored_rows,
    save_mode = 'error' AS second_run_failed
FROM trials"""

RESUME_PREPROCESS = f"""
WITH {classification_cte("position_reports")}
SELECT source_file,
    count(*) FILTER (len(quarantine_reason_codes) = 0) AS clean_records,
    count(*) FILTER (len(quarantine_reason_codes) > 0) AS quarantine_records
FROM judged GROUP BY source_file"""
