"""DuckDB reference queries for ``routes``."""

from haulstats.plans.inputs_sql import (
    HISTORY,
    ROUTE_RECORDS,
    date,
    minutes,
    number,
    route_days,
)

ROUTE_DAY_TOTALS = f"""
SELECT route, stop_date, vehicle_type, stops, weight, parcels::BIGINT AS parcels FROM {route_days(HISTORY)}"""

ROUTE_DAY_WEIGHT = f"""
WITH {ROUTE_RECORDS}
SELECT route, stop_date, vehicle_type, weight FROM {route_days("logged", "weight")}"""

ROUTE_DAY_PARCELS = f"""
WITH {ROUTE_RECORDS}
SELECT route, stop_date, vehicle_type, parcels::BIGINT AS parcels FROM {route_days("logged", "parcels")}"""

STOP_VEHICLE_TYPES = f"WITH {ROUTE_RECORDS} SELECT DISTINCT vehicle_type FROM route_records WHERE status = 'ok'"

ROUTE_DAY_VEHICLE_TYPES = f"SELECT DISTINCT vehicle_type FROM ({ROUTE_DAY_WEIGHT})"

VEHICLE_TYPE_CENSUS = f"""
WITH {ROUTE_RECORDS}
SELECT vehicle_type, count(*) AS stops, count(*) FILTER (turn = 1) AS route_days
FROM (
    SELECT vehicle_type, row_number() OVER (PARTITION BY route, stop_date ORDER BY line_id, record_no) AS turn
    FROM logged WHERE status = 'ok')
GROUP BY vehicle_type"""

VEHICLE_SLICES = f"""
SELECT route, stop_date, vehicle_type, route || '_' || stop_date AS id, weight FROM ({ROUTE_DAY_WEIGHT})"""

ROUTE_DAY_JOIN = f"""
SELECT row_id, route, stop_date, vehicle_type, stops, weight, parcels::BIGINT AS parcels,
    {minutes("s.total_time")} AS total_minutes, {number("s.total_weight", "FLOAT")} AS total_weight,
    {number("s.total_cost", "FLOAT")} AS total_cost
FROM {route_days(HISTORY, "weight", "parcels")} JOIN route_summary s USING (route, stop_date)"""

ROUTE_DAY_COVERAGE = f"""
WITH {ROUTE_RECORDS},
h AS (SELECT route, stop_date, count(*) AS n FROM {HISTORY} GROUP BY ALL),
l AS (SELECT route, stop_date, count(*) AS n FROM logged GROUP BY ALL),
s AS (SELECT route, stop_date, count(*) AS n FROM route_summary WHERE route || stop_date IS NOT NULL GROUP BY ALL)
SELECT route, stop_date, coalesce(h.n, 0) AS history_stops, coalesce(l.n, 0) AS log_stops,
    coalesce(s.n, 0) AS summary_rows,
    CASE WHEN s.n IS NULL THEN 'no_summary' WHEN h.n IS NULL AND l.n IS NULL THEN 'no_stops'
        ELSE 'matched' END AS status
FROM h FULL JOIN l USING (route, stop_date) FULL JOIN s USING (route, stop_date)"""

WEIGHT_RECONCILIATION = f"""
WITH {ROUTE_RECORDS},
totals AS (
    SELECT route, stop_date, sum(weight) AS stop_weight
    FROM (SELECT route, stop_date, weight FROM stop_history UNION ALL SELECT route, stop_date, weight FROM logged)
    WHERE isfinite(weight) GROUP BY ALL)
SELECT row_id, route, stop_date, stop_weight, {number("total_weight")} AS reported_weight,
    round(reported_weight - stop_weight, 3) AS gap
FROM route_summary JOIN totals USING (route, stop_date) WHERE abs(gap) > 1"""

MIXED_VEHICLE_DAYS = f"""
SELECT route, stop_date, first_type, count(DISTINCT vehicle_type) AS n_types, sum(kg) AS weight,
    count(*) FILTER (vehicle_type <> first_type) AS other_stops,
    sum(kg) FILTER (vehicle_type <> first_type) AS other_weight
FROM (
    SELECT route, stop_date, vehicle_type, weight AS kg,
        first_value(vehicle_type) OVER (PARTITION BY route, stop_date ORDER BY stop_id) AS first_type
    FROM {HISTORY} WHERE vehicle_type IS NOT NULL AND isfinite(weight))
GROUP BY route, stop_date, first_type HAVING n_types > 1"""

ROUTE_ROLLING_LOAD = f"""
WITH days AS (
    SELECT route, {date("stop_date")} AS service_date, sum(weight) AS kg
    FROM {HISTORY} WHERE isfinite(weight) AND service_date IS NOT NULL GROUP BY ALL)
SELECT route, service_date, kg AS weight, sum(kg) OVER week AS weight_7d, (count(*) OVER week)::INT AS days_7d,
    (service_date - lag(service_date) OVER (PARTITION BY route ORDER BY service_date))::INT AS days_since_previous
FROM days
WINDOW week AS (PARTITION BY route ORDER BY service_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

ROUTE_VEHICLE_PERIODS = f"""
WITH days AS (
    SELECT route, vehicle_type, {date("stop_date")} AS service_date,
        row_number() OVER (PARTITION BY route ORDER BY stop_date)
            - row_number() OVER (PARTITION BY route, vehicle_type ORDER BY stop_date) AS run
    FROM {route_days(HISTORY)} WHERE service_date IS NOT NULL),
runs AS (SELECT route, vehicle_type, run, min(service_date) AS valid_from, count(*) AS n FROM days GROUP BY ALL)
SELECT route, valid_from, lead(valid_from) OVER (PARTITION BY route ORDER BY valid_from) AS valid_to,
    vehicle_type, n AS route_days
FROM runs"""

STOP_COST_ALLOCATION = f"""
WITH stops AS (SELECT DISTINCT * FROM {HISTORY} WHERE isfinite(weight) AND weight > 0),
costs AS (
    SELECT route, stop_date, {number("total_cost")} AS cost FROM route_summary WHERE cost IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY route, stop_date))
SELECT stop_id, route, stop_date, weight / sum(weight) OVER (PARTITION BY route, stop_date) AS share,
    share * cost AS allocated_cost
FROM stops LEFT JOIN costs USING (route, stop_date)"""
