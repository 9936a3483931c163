"""DuckDB reference queries that define the expected results of the traffic plans."""

from wakeline.plans.common_sql import (
    CLEAN,
    CLEAN_FINITE,
    EVENT_DATE,
    HAS_VESSEL,
    USABLE,
    statistics_sql,
)

_VOLUME = "count(timestamp) AS records, count(DISTINCT vessel_id) AS vessels"

FEED_OUTAGE_DAYS = f"""
WITH {CLEAN},
days AS (
    SELECT event_date, count(timestamp) AS records
    FROM (SELECT DATE '2018-01-01' + range::INT AS event_date FROM range(365))
    LEFT JOIN clean ON {EVENT_DATE} = event_date GROUP BY event_date)
SELECT *, median(records::DOUBLE) OVER (ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline,
    (records < baseline / 4) IS TRUE AS outage
FROM days"""

TRAFFIC_TOTALS = f"""
WITH {CLEAN_FINITE}
SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year' WHEN day IS NULL THEN 'month' ELSE 'day' END
        AS period,
    year, month, day, {_VOLUME}, count(*) FILTER (speed <= 1) AS slow_records,
    count(*) FILTER (speed >= 20) AS fast_records, avg(speed) AS speed_avg
FROM (SELECT *, day({EVENT_DATE})::INT AS day FROM finite) GROUP BY ROLLUP (year, month, day)"""

WEEKLY_TRAFFIC_PROFILE = f"""
WITH {CLEAN_FINITE}
SELECT isodow({EVENT_DATE})::INT AS weekday, hour(epoch_ms(timestamp))::INT AS hour, {_VOLUME},
    quantile_cont(speed, 0.5) AS speed_p50, quantile_cont(speed, 0.9) AS speed_p90
FROM finite GROUP BY ALL"""

TRAFFIC_GRID = f"""
WITH {CLEAN_FINITE},
placed AS (SELECT *, floor(lon * 100)::INT AS cell_x, floor(lat * 100)::INT AS cell_y FROM finite),
cells AS (SELECT cell_x, cell_y, {_VOLUME}, avg(speed) AS speed_avg FROM placed GROUP BY ALL),
sectors AS (
    SELECT cell_x, cell_y, floor(course / 45)::INT % 8 AS main_sector FROM placed
    WHERE speed > 1 AND course IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, main_sector) = 1)
SELECT * FROM cells LEFT JOIN sectors USING (cell_x, cell_y)"""

ZONE_TRAFFIC = f"""
WITH {CLEAN_FINITE}
SELECT zone_id, zone_name, {_VOLUME}, count(*) FILTER (speed <= 1) AS slow_records,
    avg(speed) AS speed_avg, max(speed) AS speed_max
FROM sea_zones LEFT JOIN finite ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat GROUP BY ALL"""

ANCHORAGE_AREAS = f"""
WITH RECURSIVE {CLEAN},
dense AS MATERIALIZED (
    SELECT floor(lon * 500)::INT AS cell_x, floor(lat * 500)::INT AS cell_y, count(*) AS slow_records
    FROM clean WHERE speed <= 1 GROUP BY ALL HAVING count(*) >= 10),
reach AS (
    SELECT *, cell_x AS x, cell_y AS y FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.slow_records, d.cell_x, d.cell_y
    FROM reach r JOIN dense d ON d.cell_x BETWEEN x - 1 AND x + 1 AND d.cell_y BETWEEN y - 1 AND y + 1)
SELECT cell_x, cell_y, slow_records, min([x, y])[1] AS area_x, min([x, y])[2] AS area_y, count(*) AS area_cells
FROM reach GROUP BY ALL"""

SHIP_TYPE_STATS = f"""
WITH {CLEAN_FINITE},
declared AS (
    SELECT vessel_id, declared_ts, min(lower(trim(ship_type, ' '))) AS ship_type FROM vessel_registry
    WHERE declared_ts IS NOT NULL AND trim(ship_type, ' ') <> '' GROUP BY ALL)
SELECT coalesce(ship_type, 'unknown') AS ship_type, year, month, {statistics_sql("speed")}
FROM finite f ASOF LEFT JOIN declared d ON f.vessel_id = d.vessel_id AND timestamp >= declared_ts GROUP BY 1, 2, 3"""

VESSEL_DIRECTORY = f"""
WITH {USABLE},
declared AS (
    SELECT * FROM vessel_registry WHERE declared_ts IS NOT NULL AND {HAS_VESSEL}
    QUALIFY row_number() OVER (
        PARTITION BY vessel_id ORDER BY declared_ts DESC, vessel_name NULLS LAST, length_m NULLS LAST) = 1)
SELECT vessel_id, declared_ts IS NOT NULL AS registered, vessel_name, length_m,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(DISTINCT {EVENT_DATE}) AS active_days
FROM declared FULL JOIN usable USING (vessel_id) GROUP BY ALL"""

APPROX_BUSY_CELLS = f"""
WITH {USABLE}
SELECT floor(lon * 1000)::INT AS cell_x, floor(lat * 1000)::INT AS cell_y, count(*) AS records_estimate
FROM usable GROUP BY ALL HAVING count(*) >= 0.002 * (SELECT count(*) FROM usable)"""

# Exact distinct counts, the ground truth for `approx_distinct_vessels`.
DISTINCT_VESSELS = f"""
WITH {USABLE}
SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'total' END AS period,
    coalesce(day, month) AS start_date, count(DISTINCT vessel_id) AS vessels
FROM (SELECT vessel_id, {EVENT_DATE} AS day, date_trunc('month', {EVENT_DATE})::DATE AS month FROM usable)
GROUP BY ROLLUP (month, day)"""

# Sorted speeds per month, the ground truth for `approx_speed_quantiles`.
MONTHLY_SPEEDS = f"""
WITH {CLEAN_FINITE}
SELECT year, month, list(speed ORDER BY speed) AS speeds FROM finite WHERE speed IS NOT NULL GROUP BY ALL"""
