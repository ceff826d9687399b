"""DuckDB reference queries for ``log_audits``."""

from haulstats.plans.inputs_sql import ROUTE_RECORDS, WEIGHT_RECORDS, number, utc

EXPLODE_RECORDS = (
    f"WITH {ROUTE_RECORDS} SELECT line_id, record_no, record FROM route_texts"
)

EXTRACT_FIELDS = f"""
WITH {ROUTE_RECORDS}
SELECT line_id, record_no, route, stop_date, vehicle_type, weight, parcels, weight_group
FROM route_records WHERE NOT malformed"""

PREVIEW_STOPS = f"""
WITH {WEIGHT_RECORDS}
SELECT line_id, record_no, weight_group, weight FROM weight_records ORDER BY line_id, record_no LIMIT 20"""

LOG_KEY_PROFILE = f"""
WITH {ROUTE_RECORDS},
fields AS (
    SELECT line_id, record_no, received_at, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS pair
    FROM route_records WHERE NOT malformed),
winners AS (
    SELECT pair[1] AS field_key, arg_max(pair[2], place) AS winner, count(*) AS mentions, received_at
    FROM fields GROUP BY line_id, record_no, received_at, field_key)
SELECT field_key, count(*) AS n_records, count(*) FILTER (mentions > 1) AS n_repeated,
    count(*) FILTER (winner = '') AS n_empty, count({number("winner")}) AS n_numeric,
    count(DISTINCT winner) AS n_distinct, max(length(winner))::INT AS max_length,
    {utc("min(received_at)")} AS first_seen
FROM winners GROUP BY field_key"""

READING_DIFFERENCES = f"""
WITH {ROUTE_RECORDS}, {WEIGHT_RECORDS},
by_route AS (SELECT line_id, count(*) AS n, sum(weight) AS kg FROM route_records WHERE status = 'ok' GROUP BY 1),
by_weight AS (SELECT line_id, count(*) AS n, sum(weight) AS kg FROM weight_records GROUP BY 1)
SELECT line_id, coalesce(by_route.n, 0) AS route_stops, coalesce(by_route.kg, 0) AS route_kg,
    coalesce(by_weight.n, 0) AS weight_stops, coalesce(by_weight.kg, 0) AS weight_kg
FROM by_route FULL JOIN by_weight USING (line_id)
WHERE route_stops <> weight_stops OR abs(route_kg - weight_kg) > 0.001"""

LOG_LINE_DEDUP = f"""
SELECT min(line_id) AS line_id, arg_min(file_name, line_id) AS file_name, count(*) AS copies,
    {utc("max(received_at)")} AS last_received_at
FROM stop_log GROUP BY line"""
