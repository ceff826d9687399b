"""Parse CSV lines whose column count and order are not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTED_CELL = r'"(?:[^"]++|"")*+'
_QUOTED_CELL = f'{_OPEN_QUOTED_CELL}"'
_CELL = f'(?:{_QUOTED_CELL}|(?!")[^,]*+)'


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of cells, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def cell_value(cell: Column) -> Column:
    """Return a cell's unquoted value, or null if it is empty. Whitespace is preserved."""
    is_quoted = cell.startswith('"') & cell.rlike(rf"\A{_QUOTED_CELL}\z")
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def is_complete_row(line: Column) -> Column:
    """Return whether every quoted cell in ``line`` ends exactly at its first unescaped closing quote."""
    return ~line.contains('"') | line.rlike(rf"\A(?:{_CELL},)*+{_CELL}\z")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether ``line`` ends in an unterminated quoted cell, as in a multiline record."""
    return line.contains('"') & line.rlike(rf"\A(?:{_CELL},)*+{_OPEN_QUOTED_CELL}\z")
