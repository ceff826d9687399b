"""DuckDB reference queries for ``plots``."""

from haulstats.plans.inputs_sql import (
    COST,
    DURATION,
    HISTORY,
    ALL_MODEL_POINTS,
    model_fit_ctes,
    points,
)

SCATTER_POINTS = f"SELECT model, row_id, vehicle_type, y AS label, x AS feature FROM {ALL_MODEL_POINTS}"

SCATTER_DENSITY = f"""
SELECT vehicle_type, (5 * floor(x / 5))::BIGINT AS parcels_from, 10 * floor(y / 10) AS cost_from, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY vehicle_type) AS share
FROM {points(HISTORY, COST)} GROUP BY vehicle_type, parcels_from, cost_from"""

FITTED_LINE = f"""
WITH {model_fit_ctes(HISTORY, DURATION)}
SELECT vehicle_type, min(x) AS x0, intercept + slope * x0 AS y0, max(x) AS x1, intercept + slope * x1 AS y1
FROM points JOIN models USING (vehicle_type) GROUP BY vehicle_type, slope, intercept"""
