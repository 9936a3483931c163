"""DuckDB SQL equivalents of the count, show and stats plans."""

from wakeline.plans.analytics import BUSIEST_FERRY
from wakeline.plans.common_sql import CLEAN, FIELDS, statistics_sql

_DEFAULT_COLUMNS = "timestamp, vessel_id, lon, lat, speed, year, month"
_JULY = "year = 2018 AND month = 7"
_DECEMBER = "year = 2018 AND month = 12"
_AREA_OF_INTEREST = "lon BETWEEN 23.6 AND 23.9 AND lat BETWEEN 37.7 AND 37.95"
_STANDARD_COUNTS = {
    "all": "true",
    "july": _JULY,
    "december": _DECEMBER,
    "july_fast": f"{_JULY} AND speed >= 20",
    "july_medium": f"{_JULY} AND speed BETWEEN 5 AND 15",
    "december_slow": f"{_DECEMBER} AND speed <= 1",
    "geo_window": _AREA_OF_INTEREST,
}


def _build_listing_sql(columns: str, condition: str, direction: str, limit: int) -> str:
    tiebreakers = ", ".join(f"{name} NULLS FIRST" for name in columns.split(", "))
    order_by = f"timestamp {direction}, {tiebreakers}"
    return f"WITH {CLEAN} SELECT {columns} FROM clean WHERE {condition} ORDER BY {order_by} LIMIT {limit}"


ANALYTICS_COUNT = f"WITH {CLEAN} " + " UNION ALL ".join(
    f"SELECT '{request}' AS request, count(*) AS records FROM clean WHERE {condition}"
    for request, condition in _STANDARD_COUNTS.items()
)

ANALYTICS_SHOW = _build_listing_sql(
    _DEFAULT_COLUMNS, f"{_JULY} AND speed >= 15", "DESC", 20
)
SHOW_VESSEL_TRACK = _build_listing_sql(
    _DEFAULT_COLUMNS, f"{_DECEMBER} AND vessel_id = '{BUSIEST_FERRY}'", "ASC", 30
)
SHOW_TIME_INTERVAL = _build_listing_sql(
    _DEFAULT_COLUMNS, "timestamp BETWEEN 1530403200000 AND 1530489599000", "ASC", 25
)
SHOW_NEWEST_REPORTS = _build_listing_sql(
    "timestamp, vessel_id, speed", "true", "DESC", 25
)
SHOW_MONTH_EXTRACT = _build_listing_sql(
    "timestamp, vessel_id, speed, lon, lat", _JULY, "DESC", 20
)
SHOW_HIDDEN_SORT = _build_listing_sql(
    "vessel_id, speed, lon, lat", "lon > 23.6 AND lat > 37.7", "DESC", 10
)

ANALYTICS_STATS = f"""
WITH {CLEAN} SELECT month, {statistics_sql("speed")} FROM clean WHERE year = 2018 GROUP BY month ORDER BY month"""

STATS_BUSIEST_MONTHS = f"""
WITH {CLEAN} SELECT month, {statistics_sql("speed")}
FROM clean WHERE year = 2018 GROUP BY month ORDER BY records DESC, month"""

STATS_HEADING_COURSE = f"""
WITH {CLEAN} SELECT month, {statistics_sql("heading", "course")}
FROM clean WHERE year = 2018 GROUP BY month ORDER BY month"""

STATS_YEAR_MONTH = f"""
WITH {CLEAN} SELECT year, month, {statistics_sql("speed", "course")}
FROM clean GROUP BY ALL ORDER BY year, month LIMIT 24"""

STATS_OVERALL = f"""
WITH {CLEAN}
SELECT {statistics_sql("speed", "lon", "lat")} FROM clean
WHERE vessel_id = '{BUSIEST_FERRY}' AND timestamp BETWEEN 1530403200000 AND 1531699199000 AND {_JULY}
    AND speed BETWEEN 5 AND 20 AND lat BETWEEN 37.7 AND 37.95"""

STATS_BUSIEST_VESSELS = f"""
WITH {CLEAN} SELECT vessel_id, count(*) AS records FROM clean GROUP BY ALL ORDER BY records DESC, vessel_id LIMIT 50"""

ANSWER_SAVED_REQUESTS = f"""
WITH {CLEAN}
SELECT request_id, count(c.timestamp) AS records
FROM saved_requests r LEFT JOIN clean c
    ON (coalesce(r.vessel_id, '') = '' OR r.vessel_id = c.vessel_id)
    AND (r.year IS NULL OR r.year = c.year) AND (r.month IS NULL OR r.month = c.month)
    AND (from_ts IS NULL OR timestamp >= from_ts) AND (to_ts IS NULL OR timestamp <= to_ts)
    AND (min_speed IS NULL OR speed >= min_speed) AND (max_speed IS NULL OR speed <= max_speed)
    AND (min_lon IS NULL OR lon >= min_lon) AND (max_lon IS NULL OR lon <= max_lon)
    AND (min_lat IS NULL OR lat >= min_lat) AND (max_lat IS NULL OR lat <= max_lat)
GROUP BY request_id"""

EXPORT_AREA_EXTRACT = (
    f"WITH {CLEAN} SELECT {FIELDS} FROM clean WHERE {_AREA_OF_INTEREST}"
)
