import math
import random

import numpy as np
import pytest

from haulstats.llm import jobs
from haulstats.llm.components import connected_components
from haulstats.llm.embedding_dedup import CosineSimilarity, find_near_duplicate_vectors
from haulstats.llm.jaccard_join import (
    ShingleJaccard,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_groups,
    brute_force_jaccard,
    documents,
    random_words,
    read_stored_rows,
    table,
)
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def apply_random_edits(words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def brute_force_cosine(vectors):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = {vec_id: normalize(vector) for vec_id, vector in vectors.items()}
    return brute_force_groups(
        unit_vectors,
        lambda left, right: len(left) == len(right) and left @ right >= 0.95,
    )


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    edges = (
        [(n + 1, n) for n in range(60)]
        + list(zip(shuffled, shuffled[1:]))
        + [(n, 900) for n in range(500, 900)]
    )
    edges += [(3, 4), (2000, 2000), (None, 5), (2001, None)]
    expected = [
        (n, root)
        for root, end in ((0, 61), (500, 901), (1000, 1200))
        for n in range(root + 1, end)
    ]
    assert (
        to_sorted_tuples(
            connected_components(table(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize("block_rows", [12, 1024])
def test_jaccard_join_matches_brute_force(spark, block_rows):
    shared_prefix = random_words(1, 90)
    story = random_words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(random_words(3, 120), n % 4, n) for n in range(150)),
        *(" ".join(shared_prefix + random_words(100 + n, n)) for n in range(60)),
        *(" ".join(story[start : start + 100]) for start in range(0, 300, 8)),
        *(apply_random_edits(random_words(4, 30_000), 200 * n, n) for n in range(3)),
        *["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7"],
        *["One  TWO", "one two", "one two three", "x " * 5, "x " * 9],
    ]
    result = jaccard_join(documents(spark, texts), block_rows=block_rows)
    assert to_sorted_tuples(result) == brute_force_jaccard(dict(enumerate(texts)))


def test_counts_large_near_duplicate_cluster_without_all_pairs_comparison(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingShingleJaccard(ShingleJaccard):
        def links(self, contents, left, right):
            is_similar = ShingleJaccard.links(self, contents, left, right)
            comparison_count.add(is_similar.size)
            return is_similar

    words = random_words(6, 100)
    texts = [f"{' '.join(words)} visitor {n}" for n in range(4000)] + [
        " ".join(words[:88]),
        " ".join(words[:75]),
    ]
    result = jaccard_join(documents(spark, texts), CountingShingleJaccard())
    assert to_sorted_tuples(result.groupBy("n_links", "class_id").count()) == [
        (1, 0, 1),
        (4000, 0, 4000),
        (4001, 0, 1),
    ]
    assert comparison_count.value < 5 * len(texts)


def test_reduces_prefix_depth_when_measured_recall_is_too_low(spark):
    forest = ShingleJaccard()
    labels = np.random.default_rng(1).integers(0, 255, (forest.trees + 1, 8), np.uint8)
    perturbed_labels = labels.copy()
    perturbed_labels[1:, 3] += 1

    def get_depth(*signatures):
        return forest.matching_depth(
            table(
                spark,
                "labels binary",
                [(bytes(signature),) for signature in signatures],
            )
        )

    assert (get_depth(labels), get_depth(labels, perturbed_labels)) == (6, 3)


def test_keeps_one_document_per_cluster_with_arbitrary_column_names(spark):
    words = random_words(5, 200)
    rows = [
        (None, " ".join(words), 1, 2),
        (3, apply_random_edits(words, 1, 1), 3, 4),
        (7, None, None, 6),
        (8, "", 7, 8),
    ]
    duplicate = (9, " ".join(words), 0, 0)
    docs = table(
        spark,
        f"{DOCUMENTS_SCHEMA}, id int, `kept.row` int",
        [*rows, duplicate, duplicate],
    )
    assert to_sorted_tuples(drop_near_duplicates(docs)) == rows


def test_returns_one_row_per_id(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a b"), (1, "a b"), (2, "A B"), (3, "c"), (3, "d"), (None, "a b")],
    )
    assert to_sorted_tuples(jaccard_join(docs)) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_duplicate_rows_count_once_in_clique(spark):
    rows = [(n, f"{' '.join(random_words(7, 100))} {n}") for n in range(6)]
    result = jaccard_join(table(spark, DOCUMENTS_SCHEMA, rows * 2), block_rows=2)
    assert to_sorted_tuples(result) == [(n, 5, 0, n == 0) for n in range(6)]


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_near_duplicate_vectors_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=24)
    threshold_angle = math.acos(0.95)
    vectors = [
        *(centroid + 0.2 * rng.normal(size=(120, 24))).tolist(),
        *rng.normal(size=(100, 24)).tolist(),
        *[centroid.tolist()] * 40,
        *[(centroid * scale).tolist() for scale in (3, -1, 1e300, 1e-300)],
        *([math.cos(0.2 * step), math.sin(0.2 * step), 0.0] for step in range(20)),
        *(
            [math.cos(angle), math.sin(angle)]
            for angle in (0, threshold_angle - 1e-9, -threshold_angle - 1e-9)
        ),
        *[None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2,
    ]
    embeddings = table(
        spark,
        f"{VECTORS_SCHEMA}, content int",
        [(n, vector, 1) for n, vector in enumerate(vectors)],
    )
    result = find_near_duplicate_vectors(
        embeddings, CosineSimilarity(recall=0.999_999), block_rows=block_rows
    )
    assert to_sorted_tuples(result) == brute_force_cosine(dict(enumerate(vectors)))


def test_meets_target_recall_at_similarity_threshold(spark):
    planes = np.linalg.qr(np.random.default_rng(3).normal(size=(1000, 64, 2))).Q
    pairs = np.concatenate(
        [planes @ [1, 0], planes @ [0.9501, math.sqrt(1 - 0.9501**2)]]
    )
    result = find_near_duplicate_vectors(
        table(spark, VECTORS_SCHEMA, enumerate(pairs.tolist()))
    )
    assert result.where("n_links = 1 AND component_id = vec_id - 1000").count() >= 995


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join(documents(spark, [])).count()
        == find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])).count()
        == 0
    )


def test_jobs_match_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(sample_dir, "documents")
    }
    assert to_sorted_tuples(
        jobs.near_duplicate_documents(spark, sample_dir)
    ) == brute_force_jaccard(texts)
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(sample_dir, "embeddings")
    }
    assert to_sorted_tuples(
        jobs.embedding_near_duplicates(spark, sample_dir)
    ) == brute_force_cosine(vectors)
