"""DuckDB reference queries for ``text``."""

from haulstats.plans.inputs_sql import WHITE_SPACE, integer

_INTEGERS = f"(SELECT line_id, {integer('line')} AS x FROM number_lines)"

TOKENIZE = f"""
SELECT line_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^{WHITE_SPACE}]+') AS words FROM text_lines)"""

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({TOKENIZE}) GROUP BY word"

WORD_GROUPS = f"SELECT word, list(1) AS ones FROM ({TOKENIZE}) GROUP BY word"

PAIR_WITH_ONE = "SELECT line_id, line, 1 AS value FROM text_lines"

EXCLUDE_VALUE = "SELECT line_id, line FROM text_lines WHERE line <> 'b'"

KEEP_ODD = f"SELECT line_id, x AS value FROM {_INTEGERS} WHERE x % 2 <> 0"

EXPAND_NESTED = f"""
SELECT line_id, [x, hundredfold, 42] AS expanded
FROM (SELECT *, try_cast(100::HUGEINT * x AS BIGINT) AS hundredfold FROM {_INTEGERS})
WHERE hundredfold IS NOT NULL"""

EXPAND_FLAT = f"SELECT line_id, unnest([1, 2, 3]) AS slot, unnest(expanded) AS value FROM ({EXPAND_NESTED})"
