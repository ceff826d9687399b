"""DuckDB SQL equivalents of the ``training`` jobs."""

from haulstats.plans.inputs_sql import (
    COST,
    DURATION,
    ROUTE_RECORDS,
    TOTAL_WEIGHT,
    model_fit_ctes,
    models,
    points,
)

DURATION_BY_WEIGHT = (
    f"WITH {ROUTE_RECORDS}, {model_fit_ctes('logged', DURATION)} SELECT * FROM models"
)

TOTAL_WEIGHT_BY_WEIGHT = f"WITH {ROUTE_RECORDS}, {model_fit_ctes('logged', TOTAL_WEIGHT)} SELECT * FROM models"

COST_BY_PARCELS = (
    f"WITH {ROUTE_RECORDS}, {model_fit_ctes('logged', COST)} SELECT * FROM models"
)

FIT_GLOBAL = f"""
WITH {ROUTE_RECORDS}, points AS (SELECT 1 AS fleet, x, y FROM {points("logged", DURATION)})
SELECT n, slope, intercept, rmse, r2 FROM {models("points", "fleet")}"""
