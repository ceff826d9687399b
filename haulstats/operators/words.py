"""Word count operators. Case, punctuation and Unicode form are not normalized."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstats.functions.text import words
from haulstats.operators.execution import ensure_parallelism, with_sketch_shard

# An array in a row must stay under 2 GiB, at 4 bytes plus one null bit per element.
_MAX_ARRAY_LENGTH = 520_000_000


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line`` into one row per ``word``, with its 1-based position in the line as ``word_no``."""
    tokens = ensure_parallelism(lines).select(
        "*", F.posexplode(words(F.col("line"))).alias("word_no", "word")
    )
    return tokens.withColumn("word_no", F.col("word_no") + 1).drop("line")


def count_words(lines: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count ``n``.

    Splitting on a literal space needs no regex and is several times faster than splitting on all whitespace,
    so lines are split on spaces first and only the distinct chunks are fully tokenized.
    """
    chunks = (
        ensure_parallelism(lines)
        .select(F.explode(F.split("line", " ")).alias("piece"))
        .groupBy("piece")
        .count()
    )
    return (
        chunks.select(F.explode(words(F.col("piece"))).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("n"))
    )


def expand_counts_to_ones(counts: DataFrame) -> DataFrame:
    """Return each ``word`` with an array of ``n`` ones.

    If a count exceeds Spark's array size limit, the job fails with an error naming the word.
    """
    n = F.col("n")
    error_message = F.format_string(
        "the word %s occurs %d times, more than one list can hold", "word", n
    )
    length = F.when(n > _MAX_ARRAY_LENGTH, F.raise_error(error_message)).otherwise(
        n.cast("int")
    )
    return counts.select("word", F.array_repeat(F.lit(1), length).alias("ones"))


def find_heavy_hitters(
    lines: DataFrame, min_share: float = 0.001, tolerance: float = 0.0001
) -> DataFrame:
    """Find words that make up at least ``min_share`` of the text, in a single pass with bounded memory.

    No word below ``min_share - tolerance`` is returned, and each ``estimate`` is within
    ``tolerance * total_words`` of the true count. Each task builds a frequent-items sketch, and the
    sketches are merged in two stages so that no single task receives them all.
    """
    # A sketch with M slots has a maximum error of 3.5 / M of the total count and tracks up to 0.75 * M items.
    max_items_tracked = F.lit(math.ceil(0.75 * 3.5 / (tolerance / 2)))
    threshold = min_share - tolerance / 2
    partial_sketches = (
        with_sketch_shard(tokenize(lines.select("line")))
        .groupBy("shard")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Without a grouping key Spark would merge the empty sketches of empty partitions, which fails.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("n").alias("total_words"),
    )
    top_k = F.lit(math.ceil(1 / (min_share - tolerance)))
    return (
        merged.select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_words",
        )
        .toDF("word", "estimate", "total_words")
        .where(F.col("estimate") >= threshold * F.col("total_words"))
    )
