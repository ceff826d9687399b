"""DuckDB reference queries for ``summaries``."""

from haulstats.plans.inputs_sql import CORRECTIONS, minutes, month, number


def _trim_csv_cell(expr: str) -> str:
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


SUMMARY_CSV_SCAN = f"WITH {CORRECTIONS} SELECT * EXCLUDE (received_at) FROM corrections"

SUMMARY_LABELS = f"""
SELECT *, (3 - list_count([total_minutes, total_weight, total_cost]) - n_missing)::INT AS n_unreadable
FROM (
    SELECT row_id, route, stop_date, {minutes("s.total_time")} AS total_minutes,
        {number("s.total_weight", "FLOAT")} AS total_weight, {number("s.total_cost", "FLOAT")} AS total_cost,
        (3 - list_count([s.total_time, s.total_weight, s.total_cost]))::INT AS n_missing
    FROM route_summary s)"""

SUMMARY_KEY_CONFLICTS = """
SELECT route || '_' || stop_date AS id, count(*) AS n_rows, count(DISTINCT (route, stop_date)) AS n_keys,
    count(DISTINCT (m, total_distance, total_weight, total_time, total_cost)) AS n_versions,
    max(row_id) AS last_row_id,
    CASE WHEN n_keys > 1 THEN 'collision' WHEN n_versions > 1 THEN 'conflict' ELSE 'repeat' END AS kind
FROM route_summary WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

SUMMARY_EXPORT = f"""
SELECT {_trim_csv_cell("total_weight")} AS total_weight, {_trim_csv_cell("total_cost")} AS total_cost,
    {_trim_csv_cell("route || '_' || stop_date")} AS id
FROM route_summary WHERE route IS NOT NULL AND stop_date IS NOT NULL"""

COSTLIEST_ROUTES = f"""
WITH kept AS (
    SELECT route, {month("stop_date")} AS month, {number("total_cost")} AS day_cost,
        {number("total_distance")} AS km
    FROM route_summary WHERE route IS NOT NULL AND month IS NOT NULL AND day_cost + km IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY route, stop_date)),
totals AS (
    SELECT month, route, count(*) AS route_days, round(sum(day_cost), 2) AS cost, sum(km) AS km
    FROM kept GROUP BY month, route)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY cost DESC, route))::INT AS place,
    route, route_days, cost, CASE WHEN km > 0 THEN cost / km END AS cost_per_km
FROM totals QUALIFY place <= 10"""
