"""DuckDB reference queries for the final results of ``stops``."""

from haulstats.plans.inputs_sql import ROUTE_RECORDS, utc

STREAM_STOP_INGEST = f"""
WITH {ROUTE_RECORDS}
SELECT line_id, record_no, {utc("received_at")} AS received_at, route, stop_date, vehicle_type, weight
FROM route_records WHERE status = 'ok'"""

STREAM_STOP_DEDUP = (
    f"SELECT DISTINCT * REPLACE ({utc('received_at')} AS received_at) FROM stop_history"
)
