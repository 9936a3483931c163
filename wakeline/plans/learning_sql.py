"""DuckDB reference queries for the machine learning plans: expected results and ground truth for predictions."""

from wakeline.plans.common_sql import FIXES, USABLE

_OCTOBER = "epoch_ms(TIMESTAMP '2018-10-01')"

SPEED_ANOMALIES = f"""
WITH {FIXES},
placed AS (SELECT *, floor(lon * 100) AS cell_x, floor(lat * 100) AS cell_y FROM fixes WHERE speed IS NOT NULL),
norms AS (
    SELECT cell_x, cell_y, avg(speed) AS usual_speed, greatest(stddev_pop(speed), 0.5) AS usual_spread
    FROM placed WHERE timestamp < {_OCTOBER} GROUP BY ALL HAVING count(*) >= 30)
SELECT vessel_id, timestamp, speed, usual_speed, usual_spread,
    (abs(speed - usual_speed) > 3 * usual_spread) IS TRUE AS anomalous
FROM placed LEFT JOIN norms USING (cell_x, cell_y) WHERE timestamp >= {_OCTOBER}"""

VESSEL_LABELS = f"""
WITH {USABLE},
declared AS (
    SELECT vessel_id, declared_ts, lower(trim(ship_type, ' ')) AS label FROM vessel_registry
    WHERE declared_ts IS NOT NULL AND label <> ''
    QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY declared_ts, label) = 1)
SELECT vessel_id,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN declared_ts < epoch_ms(TIMESTAMP '2018-01-01') THEN 'train'
        ELSE 'test' END AS split,
    label
FROM (SELECT DISTINCT vessel_id FROM usable) LEFT JOIN declared USING (vessel_id)"""

SPEED_HABITS = f"""
WITH {FIXES}
SELECT vessel_id, avg((speed <= 1)::INT) AS slow_share, avg((speed >= 20)::INT) AS fast_share, avg(speed) AS speed_avg
FROM fixes GROUP BY vessel_id HAVING count(speed) >= 20"""

FORECAST_TARGETS = f"""
WITH {FIXES}
SELECT f.vessel_id, f.timestamp, t.timestamp AS target_ts, f.lon, f.lat, t.lon AS target_lon, t.lat AS target_lat
FROM fixes f ASOF JOIN fixes t ON f.vessel_id = t.vessel_id AND f.timestamp + 600000 <= t.timestamp
WHERE t.timestamp - f.timestamp <= 900000 AND f.timestamp >= {_OCTOBER}"""

SPEEDS_TO_ESTIMATE = f"""
WITH {FIXES} SELECT vessel_id, timestamp, speed FROM fixes WHERE speed IS NULL OR timestamp >= {_OCTOBER}"""

PORT_ARRIVALS = f"""
WITH {FIXES},
located AS (
    SELECT *, EXISTS (
        FROM sea_zones WHERE kind = 'port' AND lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
    ) AS in_port
    FROM fixes)
SELECT vessel_id, timestamp,
    min(timestamp) FILTER (in_port) OVER (PARTITION BY vessel_id ORDER BY timestamp DESC) AS arrival_ts
FROM located QUALIFY NOT in_port AND arrival_ts - timestamp <= 10800000"""
