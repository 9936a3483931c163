"""DuckDB reference queries that define the expected results of the track plans."""

from wakeline.plans.common_sql import EVENT_DATE, FIXES, distance_km, period_start_sql

_TRACK = "(PARTITION BY vessel_id ORDER BY timestamp)"
_INSIDE = "lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat"
_LEGS = f"""{FIXES},
linked AS (
    SELECT *, timestamp - lag(timestamp) OVER track AS ms, lag(lon) OVER track AS from_lon,
        lag(lat) OVER track AS from_lat, row_number() OVER track AS fix_no
    FROM fixes WINDOW track AS {_TRACK}),
legs AS (
    SELECT *, {distance_km("from_lon", "from_lat", "lon", "lat")} AS km, km / (ms / 3600000) AS kmh,
        count(*) FILTER (ms IS NULL OR ms > 1800000) OVER {_TRACK} AS trip_no
    FROM linked)"""

VESSEL_DAILY_DISTANCE = f"""
WITH {_LEGS}
SELECT vessel_id, {EVENT_DATE} AS event_date, count(*) AS fixes, count(*) FILTER (counts) AS legs,
    coalesce(sum(km) FILTER (counts), 0) AS distance_km, coalesce(sum(ms) FILTER (counts), 0)::BIGINT AS tracked_ms
FROM (SELECT *, ms <= 1800000 AND kmh <= 110 AS counts FROM legs) GROUP BY ALL"""

POSITION_SPIKES = f"""
WITH {_LEGS}
SELECT vessel_id, timestamp, lon, lat, kmh AS kmh_in, lead(kmh) OVER {_TRACK} AS kmh_out
FROM legs QUALIFY kmh_in > 110 AND kmh_out > 110"""

VESSEL_TRIPS = f"""
WITH {_LEGS}
SELECT vessel_id, trip_no, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS fixes,
    arg_min(lon, timestamp) AS start_lon, arg_min(lat, timestamp) AS start_lat,
    arg_max(lon, timestamp) AS end_lon, arg_max(lat, timestamp) AS end_lat
FROM legs GROUP BY ALL"""

VESSEL_STOPS = f"""
WITH {FIXES},
marked AS (
    SELECT *, speed > 1 OR timestamp - lag(timestamp) OVER {_TRACK} > 1800000 AS breaks
    FROM fixes WHERE speed IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (breaks) OVER {_TRACK} AS stop_no FROM marked)
SELECT vessel_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS fixes,
    avg(lon) AS lon, avg(lat) AS lat
FROM numbered WHERE speed <= 1 GROUP BY vessel_id, stop_no HAVING end_ts - start_ts >= 1200000"""

RESAMPLE_TRACKS = f"""
WITH {_LEGS},
ticks AS (SELECT *, {period_start_sql(300_000)} - 300000 * unnest(range(7)) AS tick_ts FROM legs WHERE ms <= 1800000)
SELECT vessel_id, timestamp AS tick_ts, lon, lat, false AS interpolated FROM fixes WHERE timestamp % 300000 = 0
UNION ALL
SELECT vessel_id, tick_ts, from_lon + (lon - from_lon) * (tick_ts - timestamp + ms) / ms,
    from_lat + (lat - from_lat) * (tick_ts - timestamp + ms) / ms, true
FROM ticks WHERE tick_ts > timestamp - ms AND tick_ts < timestamp"""

ZONE_VISITS = f"""
WITH {_LEGS},
inside AS (
    SELECT *, fix_no - row_number() OVER (PARTITION BY zone_id, vessel_id ORDER BY timestamp) AS fixes_outside
    FROM legs JOIN sea_zones ON {_INSIDE})
SELECT zone_id, vessel_id, min(timestamp) AS enter_ts, max(timestamp) AS leave_ts, count(*) AS fixes
FROM inside GROUP BY zone_id, vessel_id, trip_no, fixes_outside"""

PORT_FLOWS = f"""
WITH {FIXES},
calls AS (
    SELECT vessel_id, timestamp, min(zone_id) AS port FROM fixes JOIN sea_zones ON kind = 'port' AND {_INSIDE}
    GROUP BY ALL),
steps AS (
    SELECT vessel_id, lag(port) OVER track AS from_zone_id, port AS to_zone_id,
        timestamp - lag(timestamp) OVER track AS ms
    FROM calls WINDOW track AS {_TRACK})
SELECT from_zone_id, to_zone_id, count(*) AS passages, count(DISTINCT vessel_id) AS vessels,
    median(ms / 60000) AS median_minutes
FROM steps WHERE from_zone_id <> to_zone_id AND ms <= 43200000 GROUP BY ALL"""

_ENCOUNTERS = f"""{FIXES},
places AS (
    SELECT vessel_id, {period_start_sql(60_000)} AS minute_ts,
        arg_min(lon, timestamp) AS lon, arg_min(lat, timestamp) AS lat
    FROM fixes WHERE speed > 1 GROUP BY 1, 2),
meetings AS (
    SELECT a.vessel_id AS vessel_a, b.vessel_id AS vessel_b, minute_ts,
        1000 * {distance_km("a.lon", "a.lat", "b.lon", "b.lat")} AS metres
    FROM places a JOIN places b USING (minute_ts) WHERE a.vessel_id < b.vessel_id),
encounters AS (
    SELECT vessel_a, vessel_b, epoch_ms(minute_ts)::DATE AS event_date, count(*) AS close_minutes,
        min(minute_ts) AS first_minute_ts, min(metres) AS closest_m
    FROM meetings WHERE metres <= 300 GROUP BY ALL)"""

CLOSE_ENCOUNTERS = f"WITH {_ENCOUNTERS} SELECT * FROM encounters"

COMPANION_GROUPS = f"""
WITH RECURSIVE {_ENCOUNTERS},
pairs AS MATERIALIZED (
    SELECT vessel_a AS vessel_id, vessel_b AS other FROM encounters WHERE close_minutes >= 10
    UNION SELECT vessel_b, vessel_a FROM encounters WHERE close_minutes >= 10),
reach AS (FROM pairs UNION SELECT r.vessel_id, p.other FROM reach r JOIN pairs p ON r.other = p.vessel_id)
SELECT * FROM (SELECT vessel_id, count(*) AS companions FROM pairs GROUP BY ALL)
JOIN (SELECT vessel_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL) USING (vessel_id)"""
