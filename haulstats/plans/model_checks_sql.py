"""DuckDB reference queries for ``model_checks``. Each model is refitted from its own training points."""

from haulstats.plans.inputs_sql import (
    DURATION,
    HISTORY,
    minutes,
    models,
    month,
    number,
    points,
    route_days,
)

MONTHLY_BACKTEST = f"""
WITH dated AS (SELECT *, {month("stop_date")} AS month FROM {points(HISTORY, DURATION)} WHERE month IS NOT NULL),
past AS (
    SELECT m.vehicle_type, m.month, x, y
    FROM (SELECT DISTINCT vehicle_type, month FROM dated) m
        JOIN dated d ON d.vehicle_type = m.vehicle_type AND d.month < m.month)
SELECT vehicle_type, month, n AS n_train, count(*) AS n_test, slope, intercept,
    sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse, avg(abs(y - intercept - slope * x)) AS mae
FROM dated JOIN {models("past", "vehicle_type, month")} USING (vehicle_type, month)
WHERE n >= 10 GROUP BY vehicle_type, month, n, slope, intercept"""

PENALTY_CROSS_VALIDATION = f"""
WITH folded AS (
    SELECT vehicle_type, x, y, (row_id % 5 + 5) % 5 AS fold FROM {points(HISTORY, DURATION)}
    QUALIFY count(DISTINCT fold) OVER (PARTITION BY vehicle_type) = 5),
trials AS (
    SELECT *, unnest([0, 0.5, 0.8, 1])::DOUBLE AS mixing
    FROM (SELECT *, unnest([0.03, 0.3, 3, 30])::DOUBLE AS penalty FROM folded)),
training AS (SELECT * REPLACE (unnest([f FOR f IN range(5) IF f <> fold]) AS fold) FROM trials),
models AS {models("training", "vehicle_type, penalty, mixing, fold", "penalty * mixing", "penalty * (1 - mixing)")}
SELECT vehicle_type, penalty, mixing, count(*) AS n, sqrt(avg(pow(y - intercept - slope * x, 2))) AS cv_rmse
FROM trials JOIN models USING (vehicle_type, penalty, mixing, fold) GROUP BY vehicle_type, penalty, mixing"""

TUNED_DURATION_MODELS = f"""
WITH near_best AS (
    SELECT * FROM ({PENALTY_CROSS_VALIDATION})
    QUALIFY cv_rmse <= min(cv_rmse) OVER (PARTITION BY vehicle_type) + 1e-9),
chosen AS (
    SELECT * FROM near_best
    QUALIFY row_number() OVER (PARTITION BY vehicle_type ORDER BY penalty DESC, mixing DESC) = 1),
settled AS (
    SELECT vehicle_type, x, y, coalesce(penalty, 0.3) AS p, coalesce(mixing, 0.8) AS a
    FROM {points(HISTORY, DURATION)} LEFT JOIN chosen USING (vehicle_type))
SELECT vehicle_type, tuned.n, p AS penalty, a AS mixing, cv_rmse, slope, intercept
FROM {models("settled", "vehicle_type, p, a", "p * a", "p * (1 - a)")} tuned LEFT JOIN chosen USING (vehicle_type)"""

MEASURE_CORRELATIONS = f"""
WITH labelled AS (
    SELECT vehicle_type, stops, weight, parcels,
        unnest(['total_distance', 'total_weight', 'total_cost', 'total_time']) AS label,
        unnest([{number("total_distance")}, {number("total_weight")}, {number("total_cost")},
            {minutes("total_time")}]) AS y
    FROM {route_days(HISTORY, "weight", "parcels")} JOIN route_summary USING (route, stop_date)),
pairs AS (
    SELECT vehicle_type, label, y, unnest(['stops', 'weight', 'parcels']) AS measure,
        unnest([stops::DOUBLE, weight, parcels::DOUBLE]) AS x
    FROM labelled WHERE y IS NOT NULL)
SELECT vehicle_type, measure, label, count(*) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY vehicle_type, measure, label"""
