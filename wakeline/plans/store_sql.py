"""DuckDB reference queries for the position store plans."""

from wakeline.plans.common_sql import CLEAN, FIELDS, REPAIRED_FIELDS, USABLE, YEAR_MONTH

_STORED = (
    f"stored AS (SELECT {FIELDS}, source_file, {YEAR_MONTH} FROM stored_positions)"
)
_MEASURES = ("lon", "lat", "heading", "speed", "course")
_SAME_VALUES = " AND ".join(
    f"n.{name} IS NOT DISTINCT FROM s.{name}" for name in _MEASURES
)

APPEND_NEW_REPORTS = f"""
WITH {CLEAN}, {_STORED}
SELECT * FROM stored
UNION ALL
SELECT * FROM clean n
ANTI JOIN stored s ON n.timestamp = s.timestamp AND n.vessel_id = s.vessel_id AND {_SAME_VALUES}"""

REPLACE_MONTHS = f"""
WITH {CLEAN}, {_STORED}
SELECT * FROM stored WHERE NOT (year = 2018 AND month <= 2)
UNION ALL
SELECT * FROM clean WHERE year = 2018 AND month <= 2"""

_DEDUPLICATE_BY_KEY = """QUALIFY row_number() OVER (PARTITION BY vessel_id, timestamp
    ORDER BY source_file DESC, lon, lat, heading NULLS LAST, speed NULLS LAST, course NULLS LAST) = 1"""
_MERGED_VALUES = ", ".join(
    f"CASE WHEN n.source_file IS NULL THEN s.{name} ELSE n.{name} END AS {name}"
    for name in (*_MEASURES, "source_file")
)
UPSERT_CORRECTIONS = f"""
WITH {USABLE},
n AS (SELECT * FROM (SELECT {REPAIRED_FIELDS}, source_file FROM usable) {_DEDUPLICATE_BY_KEY}),
s AS (SELECT * FROM stored_positions {_DEDUPLICATE_BY_KEY})
SELECT timestamp, vessel_id, {_MERGED_VALUES},
    CASE WHEN s.source_file IS NULL THEN 'inserted' WHEN n.source_file IS NULL THEN 'kept'
        WHEN {_SAME_VALUES} THEN 'unchanged' ELSE 'updated' END AS outcome
FROM n FULL JOIN s USING (timestamp, vessel_id)"""

# Expected compaction report. The file count is omitted because it depends on the writer.
COMPACTED_MONTHS = f"""
WITH {_STORED}
SELECT year, month, count(*) AS rows_before, count(DISTINCT ({FIELDS})) AS rows_after,
    count(DISTINCT vessel_id) AS vessels, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM stored GROUP BY ALL"""

RECONCILE_STORE = f"""
WITH {CLEAN},
n AS (SELECT {FIELDS} FROM clean), s AS (SELECT {FIELDS} FROM stored_positions),
sides AS (
    SELECT *, 'both' AS side FROM (FROM n INTERSECT FROM s)
    UNION ALL SELECT *, 'delivered' FROM (FROM n EXCEPT FROM s)
    UNION ALL SELECT *, 'stored' FROM (FROM s EXCEPT FROM n))
SELECT {YEAR_MONTH}, count(*) FILTER (side = 'both') AS in_both,
    count(*) FILTER (side = 'delivered') AS only_delivered, count(*) FILTER (side = 'stored') AS only_stored
FROM sides GROUP BY ALL"""
