"""String trimming and whitespace tokenization.

Spark's ``trim`` removes only U+0020 and Java's ``\\s`` matches only six characters, so this module
defines its own whitespace class.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class for Unicode whitespace and the four ASCII separators.
WHITE_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    # The lookbehind tries each whitespace run only once, keeping matching linear on long interior runs.
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def trim_bytes(text: Column, front: int = 0, back: int = 0) -> Column:
    """Remove ``front`` leading and ``back`` trailing bytes. Both cuts must fall on character boundaries.

    Slicing by character would scan the whole string to count characters.
    """
    return F.substring(
        text.cast("binary"), front + 1, F.octet_length(text) - (front + back)
    ).cast("string")


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` from ``text``, if present."""
    return F.when(
        text.startswith(prefix), trim_bytes(text, front=len(prefix.encode()))
    ).otherwise(text)


def words(text: Column) -> Column:
    """Split ``text`` on whitespace into an array of non-empty words."""
    # split() recompiles its pattern for every row unless it is a single literal character.
    return F.array_remove(F.split(F.regexp_replace(text, WHITE_SPACE, " "), " "), "")
