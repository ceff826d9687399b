"""DuckDB SQL equivalents of the ``weight_reports`` jobs."""

from haulstats.plans.inputs_sql import WEIGHT_RECORDS, WEIGHT_STATISTICS, month

WEIGHT_GROUP_STATS = f"""
WITH {WEIGHT_RECORDS}
SELECT weight_group, {WEIGHT_STATISTICS},
    least(total_weight, n) AS least_sum_count, greatest(total_weight, n) AS greatest_sum_count
FROM weight_records GROUP BY weight_group"""

WEIGHT_REPORT_EXPORT = f"""
WITH {WEIGHT_RECORDS}
SELECT weight_group, sum(weight) AS total_weight FROM weight_records GROUP BY weight_group"""

WEIGHT_BAND_AUDIT = """
SELECT weight_group, band, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY weight_group) AS share,
    weight_group = band AS agrees
FROM (
    SELECT weight_group,
        CASE WHEN weight IS NULL OR NOT isfinite(weight) THEN 'unknown'
            WHEN weight < 50 THEN '<50' WHEN weight < 300 THEN '<300' ELSE '>300' END AS band
    FROM stop_history WHERE weight_group <> '')
GROUP BY weight_group, band"""

WEIGHT_CUBE = f"""
SELECT grouping(weight_group, vehicle_type, month)::INT AS rolled_up, weight_group, vehicle_type, month,
    {WEIGHT_STATISTICS}
FROM (SELECT *, {month("stop_date")} AS month FROM stop_history WHERE isfinite(weight))
GROUP BY CUBE (weight_group, vehicle_type, month) HAVING count(*) > 0"""

WEIGHT_PERCENTILES = """
SELECT weight_group, count(*) AS n, quantile_cont(weight, 0.25) AS p25, quantile_cont(weight, 0.5) AS p50,
    quantile_cont(weight, 0.75) AS p75, quantile_cont(weight, 0.99) AS p99
FROM stop_history WHERE isfinite(weight) AND weight_group <> '' GROUP BY weight_group"""

HEAVIEST_STOPS = """
SELECT route, (row_number() OVER (PARTITION BY route ORDER BY weight DESC, stop_id))::INT AS place,
    stop_id, stop_date, weight
FROM (SELECT DISTINCT * FROM stop_history WHERE route IS NOT NULL AND isfinite(weight))
QUALIFY place <= 3"""
