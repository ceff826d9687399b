"""Word counts and row transforms over the plain text inputs."""

from pyspark.sql import DataFrame, SparkSession

from haulstats.operators import lines, words
from haulstats.sources.tables import read_table
from haulstats.sources.text_files import read_lines


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into one row per word, with the word's position in the line."""
    return words.tokenize(read_table(spark, data_dir, "text_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(read_table(spark, data_dir, "text_lines"))


def count_words_in_files(spark: SparkSession, text_path: str) -> DataFrame:
    """Count the occurrences of each word in text files."""
    return words.count_words(read_lines(spark, text_path))


def word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with an array containing a 1 for every occurrence.

    The array is built after aggregation, so only counts are shuffled.
    """
    return words.expand_counts_to_ones(word_count(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the text (heavy hitters), using bounded memory."""
    return words.find_heavy_hitters(read_table(spark, data_dir, "text_lines"))


def pair_with_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each line with the value 1, the first step of a count by key."""
    return lines.with_constant_value(read_table(spark, data_dir, "text_lines"), 1)


def exclude_value(spark: SparkSession, data_dir: str, value: str = "b") -> DataFrame:
    """Filter out text lines that exactly match ``value``."""
    return lines.without_value(read_table(spark, data_dir, "text_lines"), "line", value)


def keep_odd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odd integers in ``number_lines``, skipping lines that do not parse as integers."""
    return lines.filter_odd_values(
        lines.integers(read_table(spark, data_dir, "number_lines"))
    )


def expand_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each integer ``x`` to the array ``[x, 100 * x, 42]``."""
    return lines.expand(lines.integers(read_table(spark, data_dir, "number_lines")))


def expand_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each integer ``x`` into three rows: ``x``, ``100 * x`` and 42."""
    return lines.flatten(expand_nested(spark, data_dir), "expanded")
