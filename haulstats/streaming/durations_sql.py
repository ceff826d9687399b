"""DuckDB reference queries for the final results of ``durations``."""

from haulstats.plans.inputs_sql import (
    DURATION,
    HISTORY,
    model_fit_ctes,
    models,
    points,
    utc,
)

STREAM_MODEL_REFRESH = f"WITH {model_fit_ctes(HISTORY, DURATION)} SELECT * FROM models"

STREAM_DURATION_ALERTS = f"""
WITH points AS (SELECT *, {utc("received_at")} < '2023-11-01' AS early FROM {points(HISTORY, DURATION)}),
training AS (SELECT * FROM points WHERE early)
SELECT row_id, route, stop_date, vehicle_type, y::INT AS minutes, intercept + slope * x AS predicted_minutes
FROM points JOIN {models("training")} USING (vehicle_type)
WHERE NOT early AND n >= 10 AND y - predicted_minutes > 2 * rmse"""
