"""DuckDB SQL equivalents of the ``upkeep`` jobs, each computed as a full refresh."""

from haulstats.plans.inputs_sql import (
    CORRECTIONS,
    HISTORY,
    ROUTE_RECORDS,
    month,
    route_days,
    utc,
)

SUMMARY_UPSERT = f"""
WITH {CORRECTIONS},
versions AS (
    SELECT *, 'summary' AS origin, row_id AS id FROM route_summary
    UNION ALL BY NAME SELECT *, 'correction' AS origin, line_id AS id FROM corrections)
SELECT route, stop_date, m, total_distance, total_weight, total_time, total_cost,
    {utc("v.received_at")} AS received_at, origin
FROM versions v WHERE route IS NOT NULL AND stop_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route, stop_date ORDER BY v.received_at DESC, origin, id DESC) = 1"""

ROUTE_DAY_MERGE = f"""
WITH {ROUTE_RECORDS}
SELECT route, stop_date, coalesce(h.vehicle_type, l.vehicle_type) AS vehicle_type,
    coalesce(h.stops, 0) + coalesce(l.stops, 0) AS stops, coalesce(h.weight, 0) + coalesce(l.weight, 0) AS weight,
    CASE WHEN l.stops IS NULL THEN 'kept' WHEN h.stops IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM {route_days(HISTORY, "weight")} h FULL JOIN {route_days("logged", "weight")} l USING (route, stop_date)"""

HISTORY_COMPACTION = f"""
SELECT coalesce({month("stop_date")}, 'unknown') AS month, sum(copies)::BIGINT AS rows_read,
    count(*) AS rows_written, min(stop_id) AS first_stop_id, max(stop_id) AS last_stop_id,
    sum(kg) FILTER (isfinite(kg)) AS weight
FROM (SELECT stop_id, stop_date, weight AS kg, count(*) AS copies FROM stop_history GROUP BY ALL)
GROUP BY month"""
