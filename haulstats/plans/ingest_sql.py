"""DuckDB SQL reference queries for ``ingest``."""

from haulstats.plans.inputs_sql import ROUTE_RECORDS, WEIGHT_RECORDS, WHITE_SPACE, date

INGEST_ROUTE_STOPS = f"""
WITH {ROUTE_RECORDS}
SELECT line_id, record_no, route, stop_date, vehicle_type, weight, parcels
FROM route_records WHERE status = 'ok'"""

INGEST_WEIGHT_STOPS = f"WITH {WEIGHT_RECORDS} SELECT * FROM weight_records"

RECORD_VALIDITY = f"""
WITH {ROUTE_RECORDS}
SELECT line_id, record_no, file_name, status, record FROM route_records WHERE status <> 'ok'"""

_PADDING = f"'^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$'"

CLEAN_STOP_TABLE = f"""
WITH {ROUTE_RECORDS},
candidates AS (
    SELECT DISTINCT 'history' AS origin, stop_id AS source_id, 1 AS record_no,
        route, stop_date, vehicle_type, weight, parcels, weight_group
    FROM stop_history
    UNION ALL
    SELECT 'log', line_id, record_no, route, stop_date, vehicle_type, weight, parcels, weight_group
    FROM route_records WHERE NOT malformed AND line_id IN (SELECT min(line_id) FROM stop_log GROUP BY line)),
dated AS (
    SELECT *, day.y || '-' || lpad(day.m, 2, '0') || '-' || lpad(day.d, 2, '0') AS iso
    FROM (
        SELECT *, regexp_extract(split_part(regexp_replace(stop_date, {_PADDING}, '', 'g'), ' ', 1),
            '^([0-9]{{4}})[-.]([0-9][0-9]?)[-.]([0-9][0-9]?)$', ['y', 'm', 'd']) AS day
        FROM candidates)),
tidied AS (
    SELECT origin, source_id, record_no, ltrim(regexp_replace(route, {_PADDING}, '', 'g'), '0') AS route,
        {date("iso")} AS service_date, regexp_replace(vehicle_type, {_PADDING}, '', 'g') AS vehicle_type,
        weight, parcels, nullif(regexp_replace(weight_group, '[{WHITE_SPACE}]', '', 'g'), '') AS weight_group
    FROM dated),
stops AS (
    SELECT *, count(*) OVER (PARTITION BY vehicle_type) AS uses FROM tidied
    WHERE service_date IS NOT NULL AND isfinite(weight) AND route <> '' AND vehicle_type <> '')
SELECT * EXCLUDE uses REPLACE (
    first(vehicle_type) OVER (PARTITION BY nfc_normalize(lower(vehicle_type)) ORDER BY uses DESC, vehicle_type)
    AS vehicle_type)
FROM stops"""

KEYED_STOP_DATES = f"""
WITH {ROUTE_RECORDS}
SELECT line_id, record_no, route || '_' || stop_date AS id, stop_date, length(stop_date)::INT AS date_length
FROM logged"""
