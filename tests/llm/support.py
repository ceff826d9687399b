"""Small synthetic corpora and brute-force reference implementations for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n  ",
    "a",
    "It's 12,345.6 km,\tisn't it?  Yes.\n\n  No ",
    "ÉCOLE İstanbul ΟΔΟΣ straße é क़",
    "a  b  \n c\u0085 d\x1c e​ f　",
    "汉字かな 🙂👩‍👩‍👧 \x00﻿�",
    "end<|endoftext|>. <|endoftext|> <|startoftext|>\n<|endoftext",
    "a" * 3000 + " " * 500 + "ab" * 700,
]


def table(spark, schema: str, rows, partitions: int = 3):
    """Create a DataFrame from literal rows and repartition it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def documents(spark, texts, partitions: int = 3):
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts), partitions)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random nonsense words determined by the seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def read_stored_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir) / f"{table_name}.parquet")
        ).create_view(table_name)
        return pa.table(connection.sql(sql))


def brute_force_groups(items: dict, is_similar) -> list[tuple]:
    """Find connected components by comparing all pairs and return (id, degree, component_id, is_kept) tuples."""
    neighbors = {
        src: [dst for dst in items if dst != src and is_similar(items[src], items[dst])]
        for src in items
    }
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (node, len(neighbors[node]), component_ids[node], component_ids[node] == node)
        for node in sorted(items)
    ]


def brute_force_jaccard(texts: dict, threshold: float = 0.8) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    def is_similar(left, right):
        return (
            not left.isdisjoint(right)
            and len(left & right) / len(left | right) >= threshold
        )

    return brute_force_groups(
        {doc_id: set(map(hash, get_shingles(text))) for doc_id, text in texts.items()},
        is_similar,
    )
