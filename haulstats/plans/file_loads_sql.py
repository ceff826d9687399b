"""DuckDB SQL reference query for ``file_loads``."""

from haulstats.plans.inputs_sql import ROUTE_RECORDS

LOG_FILE_LOAD = f"""
WITH {ROUTE_RECORDS}
SELECT file_name, count(DISTINCT line_id) AS n_lines,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'missing_key') AS n_missing_key,
    count(*) FILTER (status = 'bad_field') AS n_bad_field,
    count(*) FILTER (status = 'bad_number') AS n_bad_number,
    min(line_id) FILTER (status IN ('bad_field', 'bad_number')) AS first_bad_line,
    first_bad_line IS NULL AS accepted,
    CASE WHEN accepted THEN n_ok ELSE 0 END AS n_loaded
FROM route_records GROUP BY file_name"""
