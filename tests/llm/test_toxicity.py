from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulstats.llm import jobs
from haulstats.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score,
    train,
)
from haulstats.llm.words import shared_stem_hashes, split_words
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_stored_rows,
    table,
)
from tests.support import to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults, and non-toxic phrases that use the same words in a different order.
TOXIC_PHRASES = ["Grobnak!", "soggy turnip", "eat {} gravel"]
CLEAN_PHRASES = ["", "turnip soggy", "gravel {} eat"]


def generate_labelled_texts(count, first_seed=0):
    for seed in range(first_seed, first_seed + count):
        words = random_words(seed, 30)
        is_toxic = seed % 4 == 0
        words[10] = (TOXIC_PHRASES if is_toxic else CLEAN_PHRASES)[seed % 3].format(
            f"filler{seed}"
        )
        yield " ".join(words), int(is_toxic)


def train_test_model(spark, partitions=3, training=TrainingConfig()):
    texts, labels = zip(*generate_labelled_texts(1200))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (5000, 1)]
    return train(
        documents(spark, texts, partitions),
        table(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
        training,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark)


def test_learns_sparse_model_of_unigrams_bigrams_and_skip_grams(model):
    texts, labels = zip(*generate_labelled_texts(300, first_seed=10_000))
    assert (model.scores(pa.array(texts)) >= 0.3).tolist() == list(labels)
    assert len(model.features) < 100


@given(st.lists(st.text("abAé ,", max_size=30), min_size=1, max_size=5))
def test_one_stem_hash_per_prefix_shared_by_distinct_words(texts):
    lengths = (1, 2, 3)
    for length, stem_hashes in zip(
        lengths,
        shared_stem_hashes(
            split_words(pa.array(texts), drop_punctuation=True), lengths
        ),
    ):
        stem_counts = [
            Counter(
                word[:length] for word in set(text.lower().replace(",", " ").split())
            )
            for text in texts
        ]
        assert stem_hashes.distinct().sizes.tolist() == [
            sum(count > 1 for count in counts.values()) for counts in stem_counts
        ]


def test_generalizes_to_unseen_forms_of_toxic_word(spark):
    def make_text(seed):
        stem = "grobnak" if seed % 4 == 0 else "turnip"
        return " ".join([f"{stem}{seed}a", *random_words(seed, 30), f"{stem}{seed}b"])

    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)]
    model = train(
        documents(spark, map(make_text, range(200))),
        table(spark, LABELS_SCHEMA, labels),
    )
    test_seeds = range(1000, 1100)
    assert (model.scores(pa.array(map(make_text, test_seeds))) >= 0.3).tolist() == [
        seed % 4 == 0 for seed in test_seeds
    ]


def test_model_is_partition_independent_and_unchanged_by_save_and_load(
    spark, model, output
):
    train_test_model(spark, partitions=7).save(output)
    loaded = ToxicityModel.load(output)
    assert (loaded.features.tolist(), loaded.weights.tolist()) == (
        model.features.tolist(),
        model.weights.tolist(),
    )
    assert loaded.bias == model.bias


@pytest.mark.parametrize("bound", [{"rows_per_class": 1}, {"most_features": 1}])
def test_training_sample_respects_configured_limits(spark, bound):
    assert len(train_test_model(spark, training=TrainingConfig(**bound)).features) == 0


def test_scores_edge_case_rows_on_full_text(spark, model):
    long_toxic_text = " ".join(random_words(1, 500_000)) + " GROBNAK"
    rows = [
        (n, text, "old", 1)
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_toxic_text])
    ] + [(None, "", None, None)] * 2
    docs = table(spark, f"{DOCUMENTS_SCHEMA}, score string, `a.b` int", rows)
    scored = score(docs, model)
    assert scored.columns == ["doc_id", "text", "a.b", "score", "predicted"]
    scores = scored.select("doc_id", "score", "predicted").collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.predicted] == [len(EDGE_CASE_TEXTS)]
    assert len({row.score for row in scores if row.doc_id in (None, 0, 1)}) == 1
    assert to_sorted_tuples(drop_toxic(docs, model)) == rows[-2:] + rows[:-3]


def test_empty_training_set_predicts_non_toxic(spark):
    model = train(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert drop_toxic(documents(spark, ["anything", None]), model).count() == 2
    assert score(documents(spark, []), model).count() == 0


def test_training_without_words_learns_only_bias(spark):
    model = train(
        documents(spark, [None, "", " ", "?"]),
        table(spark, LABELS_SCHEMA, enumerate([0, 1, 0, 0])),
    )
    assert len(model.features) == 0 and model.bias < 0


def test_job_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_scores = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        labelled_scores.where("held_out").select("predicted", "toxic").collect(), bool
    ).T
    assert actual[predicted].mean() > 0.95 and predicted[actual].mean() > 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    pq.write_table(
        pa.Table.from_pylist(read_stored_rows(sample_dir, "documents")),
        tmp_path / "documents.parquet",
    )
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = jobs.read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    pq.write_table(labels.toArrow(), tmp_path / "labels.parquet")
    assert to_sorted_tuples(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(jobs.toxicity_scores(spark, sample_dir))
