"""DuckDB reference query for ``refresh``."""

from haulstats.plans.inputs_sql import (
    DURATION,
    ROUTE_RECORDS,
    WEIGHT_RECORDS,
    model_fit_ctes,
    route_days,
)

FULL_REFRESH = f"""
WITH {ROUTE_RECORDS}, {WEIGHT_RECORDS}, {model_fit_ctes("logged", DURATION)}
SELECT 'stops' AS output, count(*) AS n_rows FROM route_records WHERE status = 'ok'
UNION ALL SELECT 'rejects', count(*) FROM route_records WHERE status <> 'ok'
UNION ALL SELECT 'route_days', count(*) FROM {route_days("logged", "weight")}
UNION ALL SELECT 'points', count(*) FROM points
UNION ALL SELECT 'models', count(*) FROM models
UNION ALL SELECT 'weight_stats', count(DISTINCT weight_group) FROM weight_records
UNION ALL SELECT 'summary_export', count(route || stop_date) FROM route_summary"""
