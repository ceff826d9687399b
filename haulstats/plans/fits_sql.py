"""DuckDB SQL reference queries for ``fits``."""

from haulstats.plans.inputs_sql import (
    COST,
    DURATION,
    HISTORY,
    ALL_MODEL_POINTS,
    ROUTE_RECORDS,
    model_fit_ctes,
    models,
    number,
    points,
    route_days,
)

ASSEMBLE_FEATURES = f"SELECT row_id, vehicle_type, [x] AS features, y AS label FROM {points(HISTORY, DURATION)}"

MODEL_TABLE = f"WITH points AS {ALL_MODEL_POINTS} SELECT * FROM {models('points', 'model, vehicle_type')}"

FIT_BY_ROUTE = f"""
WITH points AS {points(HISTORY, DURATION)}
SELECT * FROM {models("points", "route, vehicle_type")} WHERE n >= 10"""

FIT_RESIDUALS = f"""
WITH {model_fit_ctes(HISTORY, DURATION)}
SELECT row_id, vehicle_type, x AS weight, y::INT AS minutes, intercept + slope * x AS prediction,
    y - prediction AS residual
FROM points JOIN models USING (vehicle_type)"""

COST_OUTLIERS = f"""
WITH {model_fit_ctes(HISTORY, COST)}
SELECT row_id, route, stop_date, vehicle_type, y AS cost, intercept + slope * x AS expected_cost,
    (y - expected_cost) / rmse AS score
FROM points JOIN models USING (vehicle_type) WHERE r2 IS NOT NULL AND abs(score) > 3"""

FILL_MISSING_COSTS = f"""
WITH {model_fit_ctes(HISTORY, COST)}
SELECT row_id, route, stop_date, vehicle_type, parcels::BIGINT AS parcels,
    intercept + slope * parcels AS estimated_cost
FROM {route_days(HISTORY, "parcels")} JOIN route_summary USING (route, stop_date)
    LEFT JOIN models USING (vehicle_type)
WHERE {number("total_cost")} IS NULL"""

SCORE_NEW_ROUTE_DAYS = f"""
WITH {ROUTE_RECORDS}, {model_fit_ctes(HISTORY, DURATION)}
SELECT route, stop_date, vehicle_type, weight, intercept + slope * weight AS predicted_minutes
FROM {route_days("logged", "weight")} LEFT JOIN models USING (vehicle_type)"""
