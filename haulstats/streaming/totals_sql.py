"""DuckDB reference queries for the final results of ``totals``."""

from haulstats.plans.inputs_sql import (
    DURATION,
    HISTORY,
    ROUTE_RECORDS,
    WEIGHT_RECORDS,
    WEIGHT_STATISTICS,
    date,
    points,
    route_days,
    utc,
)
from haulstats.plans.text_sql import WORD_COUNT

STREAM_WEIGHT_GROUP_STATS = f"""
WITH {WEIGHT_RECORDS} SELECT weight_group, {WEIGHT_STATISTICS} FROM weight_records GROUP BY weight_group"""

STREAM_INTAKE_WINDOWS = f"""
SELECT time_bucket(INTERVAL 2 HOURS, arrival) - to_hours(hours_back) AS window_start, weight_group,
    count(*) AS stops, coalesce(sum(kg) FILTER (isfinite(kg)), 0) AS weight,
    count(*) FILTER (arrival::DATE - service_date >= 2) AS late_stops
FROM (
    SELECT weight_group, weight AS kg, {utc("received_at")} AS arrival, {date("stop_date")} AS service_date,
        unnest([0, 2, 4]) AS hours_back
    FROM stop_history WHERE weight_group <> '')
GROUP BY window_start, weight_group"""

STREAM_WORD_COUNT = WORD_COUNT

STREAM_ROUTE_DAY_TOTALS = f"""
WITH {ROUTE_RECORDS}
SELECT route, stop_date, vehicle_type, stops, weight, {utc("last_received_at")} AS last_received_at
FROM {route_days("logged", "weight")}"""

STREAM_ROUTE_DAY_JOIN = f"""
SELECT route, stop_date, vehicle_type, x AS weight, row_id, y::INT AS total_minutes
FROM {points(HISTORY, DURATION)} QUALIFY row_id = max(row_id) OVER (PARTITION BY route, stop_date)"""
