"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

They implement the format specifications step by step, using lists and two-pass statistics, and share
no code with the Spark jobs they validate.
"""

WHITE_SPACE = r"\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS BIGINT) END"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND abs(try_cast({expr} AS DOUBLE)) < 1e38 THEN try_cast({expr} AS {sql_type}) END"""


def minutes(expr: str) -> str:
    hours, mins = (integer(f"split_part({expr}, ':', {part})") for part in (1, 2))
    return f"CASE WHEN len(string_split({expr}, ':')) = 2 THEN try_cast(60::HUGEINT * {hours} + {mins} AS INT) END"


def date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def month(expr: str) -> str:
    return f"CASE WHEN {date(expr)} IS NOT NULL THEN left({expr}, 7) END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _field_values(key: str) -> str:
    return f"[pair[2] FOR pair IN pairs IF pair[1] = '{key}']"


ROUTE_RECORDS = f"""
route_texts AS (
    SELECT line_id, file_name, received_at, generate_subscripts(parts, 1)::INT AS record_no,
        unnest(parts) AS record
    FROM (
        SELECT *, string_split(substr(line, 3, greatest(length(line) - 4, 0)), '}}}}{{{{') AS parts
        FROM stop_log)),
route_pairs AS (
    SELECT *, split[1:list_position([len(pair) FOR pair IN split] || [1], 1) - 1] AS pairs
    FROM (SELECT *, [string_split(f, '=') FOR f IN string_split(record, '}}{{')] AS split FROM route_texts)),
route_values AS (
    SELECT *, len([pair FOR pair IN pairs IF len(pair) > 2]) > 0 AS malformed,
        {_field_values("marsrutas")}[-1] AS route,
        {_field_values("sustojimo data")}[-1] AS stop_date,
        {_field_values("Masinos tipas")}[-1] AS vehicle_type,
        {_field_values("svoris")}[-1] AS weight_text,
        {_field_values("siuntu skaicius")}[-1] AS parcels_text,
        {_field_values("svorio grupe")}[-1] AS weight_group
    FROM route_pairs),
route_records AS (
    SELECT *, {number("weight_text")} AS weight, {integer("parcels_text")} AS parcels,
        CASE WHEN malformed THEN 'bad_field'
            WHEN route || stop_date || vehicle_type || weight_text IS NULL THEN 'missing_key'
            WHEN weight IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status
    FROM route_values),
logged AS (
    SELECT *, (line_id, record_no) AS place FROM route_records
    WHERE NOT malformed AND route IS NOT NULL AND stop_date IS NOT NULL)"""

WEIGHT_RECORDS = f"""
weight_texts AS (
    SELECT line_id, generate_subscripts(parts, 1)::INT AS record_no, unnest(parts) AS record
    FROM (
        SELECT line_id,
            string_split(regexp_replace(line, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'), '}}}}{{{{') AS parts
        FROM stop_log)),
weight_fields AS (
    SELECT *, [string_split(f, '=') FOR f IN string_split(regexp_replace(record, '^[{{][{{]', ''), '}}{{')] AS split
    FROM weight_texts),
weight_values AS (
    SELECT line_id, record_no, {_field_values("svorio grupe")}[-1] AS weight_group,
        [w FOR w IN [{number("v")} FOR v IN {_field_values("svoris")}] IF w IS NOT NULL][-1] AS readable
    FROM (
        SELECT *, [[p[1], replace(replace(p[2], '}}}}', ''), '{{{{', '')] FOR p IN split] AS pairs
        FROM weight_fields WHERE len([p FOR p IN split IF len(p) <> 2]) = 0)),
weight_records AS (
    SELECT line_id, record_no, weight_group, coalesce(readable, 0) AS weight, readable IS NULL AS defaulted
    FROM weight_values WHERE weight_group <> '')"""

HISTORY = "(SELECT *, stop_id AS place FROM stop_history WHERE route IS NOT NULL AND stop_date IS NOT NULL)"
WEIGHT_STATISTICS = """count(*) AS n, sum(weight) AS total_weight, avg(weight) AS mean_weight,
    min(weight) AS min_weight, max(weight) AS max_weight"""

# The (feature column, label expression) pair for each model.
DURATION = ("weight", minutes("total_time"))
TOTAL_WEIGHT = ("weight", number("total_weight", "FLOAT"))
COST = ("parcels", number("total_cost", "FLOAT"))


def route_days(stops: str, *measures: str) -> str:
    """Build a subquery that aggregates ``stops`` with a vehicle type and finite ``measures`` by route-day."""
    finite_filters = "".join(
        f" AND isfinite({measure}::DOUBLE)" for measure in measures
    )
    return f"""(
    SELECT route, stop_date, arg_min(vehicle_type, place) AS vehicle_type, count(*) AS stops,
        sum(weight) FILTER (isfinite(weight)) AS weight, sum(parcels) AS parcels,
        max(received_at) AS last_received_at
    FROM {stops} WHERE vehicle_type IS NOT NULL{finite_filters} GROUP BY route, stop_date)"""


def points(stops: str, target: tuple[str, str]) -> str:
    """Build a subquery of a model's training points, with feature ``x`` and label ``y``."""
    measure, label = target
    return f"""(
    SELECT row_id, route, stop_date, vehicle_type, received_at, {measure}::DOUBLE AS x, ({label})::DOUBLE AS y
    FROM {route_days(stops, measure)} JOIN route_summary USING (route, stop_date) WHERE y IS NOT NULL)"""


def models(
    table: str,
    keys: str = "vehicle_type",
    l1_penalty: str = "0.24",
    l2_penalty: str = "0.06",
) -> str:
    """Build a subquery that fits an elastic net to the points in ``table``, grouped by ``keys``."""
    return f"""(
    SELECT {keys}, n, slope, intercept, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse,
        CASE WHEN min(y) = max(y) THEN NULL WHEN slope = 0 THEN 0 ELSE 1 - rmse * rmse / var_pop(y) END AS r2
    FROM {table} JOIN (
        SELECT {keys}, count(*) AS n,
            CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0
                ELSE sign(covar_pop(x, y)) * greatest(abs(covar_pop(x, y)) - {l1_penalty} * stddev_pop(x), 0)
                    / (var_pop(x) * (1 + {l2_penalty} / stddev_pop(y))) END AS slope,
            CASE WHEN min(y) = max(y) THEN min(y) ELSE avg(y) - slope * avg(x) END AS intercept
        FROM {table} GROUP BY {keys}) USING ({keys})
    GROUP BY {keys}, n, slope, intercept)"""


def model_fit_ctes(stops: str, target: tuple[str, str]) -> str:
    """Build the ``points`` and ``models`` CTEs, with one model per vehicle type."""
    return f"points AS {points(stops, target)}, models AS {models('points')}"


ALL_MODEL_POINTS = f"""(
    SELECT 'duration' AS model, * FROM {points(HISTORY, DURATION)}
    UNION ALL SELECT 'total_weight', * FROM {points(HISTORY, TOTAL_WEIGHT)}
    UNION ALL SELECT 'cost', * FROM {points(HISTORY, COST)})"""

CORRECTIONS = """
csv_lines AS (
    SELECT line_id, file_name, received_at, is_header, [
        nullif(CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"')
            ELSE cell END, '')
        FOR cell IN regexp_extract_all(
            CASE WHEN is_header AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
        FROM summary_lines WHERE replace(line, ' ', '') <> '')),
corrections AS (
    SELECT line_id, file_name, received_at,
        cells[list_position(header, 'marsrutas')] AS route,
        cells[list_position(header, 'sustojimo data')] AS stop_date,
        cells[list_position(header, 'M')] AS m,
        cells[list_position(header, 'BendrasAtstumas')] AS total_distance,
        cells[list_position(header, 'BendrasSvoris')] AS total_weight,
        cells[list_position(header, 'BendrasLaikas')] AS total_time,
        cells[list_position(header, 'BendraKaina')] AS total_cost
    FROM csv_lines JOIN (SELECT file_name, cells AS header FROM csv_lines WHERE is_header) USING (file_name)
    WHERE NOT is_header)"""
