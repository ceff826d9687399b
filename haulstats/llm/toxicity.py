"""A toxicity classifier: logistic regression on hashed unigrams, bigrams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Each feature has its own learning rate, and the L1 penalty leaves all but a few hundred weights
at exactly zero, so the model is a small broadcast and scoring is one pass without a shuffle.

In inflected languages, the labelled texts cover only some forms of an insult. A stem shared by two words
at any distance in a text is therefore also a feature, which generalizes to unseen forms.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstats.functions.names import column
from haulstats.llm.ragged import RaggedArray
from haulstats.llm.tasks import (
    map_batches,
    columns_except,
    replace_column,
    ship_package,
    slices,
    sanitize_text,
)
from haulstats.llm.words import shared_stem_hashes, ngram_hashes, split_words
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import temporary_table

THRESHOLD = 0.3

# Unigrams, bigrams, and skip-grams that skip one word.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Prefix lengths used to detect words with a shared stem.
_STEM_LENGTHS = (4, 5, 6, 7)
# Word pairs are numerous and mostly noise, so they need more evidence than unigrams to get a non-zero weight.
_PAIR_SCALE = 0.4
# Additive smoothing: each feature is treated as occurring in this many extra texts of average toxicity.
_SMOOTHING = 30
_FILTER_SHIFT = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and FTRL-proximal hyperparameters.

    The sample holds up to ``rows_per_class`` texts of each class, selected by id hash, and is truncated
    once it reaches ``most_features`` features (4 bytes each). Training runs in a single task.
    The per-feature learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.
    """

    rows_per_class: int = 10_000
    most_features: int = 32_000_000
    epochs: int = 10
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. ``texts`` must not contain nulls."""
        logits = np.full(len(texts), self.bias)
        for feature_hashes in _extract_features(texts):
            candidates = feature_hashes.where(
                self._may_have_weight[feature_hashes.values >> _FILTER_SHIFT]
            ).distinct()
            indices, found = _search_sorted(self.features, candidates.values)
            logits += np.bincount(
                candidates.owners()[found], self.weights[indices[found]], len(texts)
            )
        return _sigmoid(logits)

    def save(self, folder: Folder) -> None:
        with folder.building() as staging:
            staging.write_note(
                "model.json",
                json.dumps([self.features.tolist(), self.weights.tolist(), self.bias]),
            )

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        features, weights, bias = json.loads(folder.read_note("model.json"))
        return cls(np.array(features, np.uint32), np.array(weights, np.float64), bias)

    @cached_property
    def _may_have_weight(self) -> np.ndarray:
        table = np.zeros(2 ** (32 - _FILTER_SHIFT), bool)
        table[self.features >> _FILTER_SHIFT] = True
        return table


def train(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Null ids and other labels are ignored, and an id with both labels is toxic. Duplicate documents count
    once per occurrence. With no toxic examples, or no examples at all, every score is below 0.1.
    """
    texts = docs.select(
        column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    doc_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    with temporary_table(
        doc_labels.join(texts, "id", "left_semi"), "labels"
    ) as matched_labels:
        class_counts = {0: 0, 1: 0} | dict(
            matched_labels.groupBy("label").count().collect()
        )
        clean, toxic = (
            matched_labels.where(F.col("label") == label)
            .orderBy(F.xxhash64("id"), "id")
            .limit(training.rows_per_class)
            for label in (0, 1)
        )
        sample = texts.join(F.broadcast(clean.union(toxic)), "id")
        examples = replace_column(
            sample, "text", F.col("text"), _serialize_features, "features binary"
        )
        ordered = (
            examples.repartition(1)
            .sortWithinPartitions(F.hash("id"), "features")
            .select("label", "features")
        )
        fitted = map_batches(
            ordered, partial(_fit, training), "feature bigint, weight double"
        ).toArrow()

    weights = fitted.drop_null()
    learned_bias = sum(fitted["weight"].filter(fitted["feature"].is_null()).to_pylist())
    # Toxic texts may be heavily oversampled, so restore the corpus's class prior.
    bias = learned_bias + _log_odds(class_counts[1], class_counts[0])
    return ToxicityModel(
        weights["feature"].to_numpy().astype(np.uint32),
        weights["weight"].to_numpy(),
        bias,
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1, over the full text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with those names are replaced. Null or empty text is scored from the bias alone.
    The row count is preserved, and identical texts get identical scores.
    """
    scored = docs.select(
        *columns_except(docs, "score", "predicted"),
        _score_column(docs, model, text_column).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score`` predicts to be clean, unchanged."""
    return docs.where(_score_column(docs, model, text_column) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(chunk["text"]) for chunk in chunks]
            )
        )

    return toxicity(sanitize_text(text_column))


def _extract_features(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield 32-bit hashes for each feature type. The lowest bit is 1 for word pairs, 0 for unigrams and stems."""
    words = split_words(texts, drop_punctuation=True)
    hashes = words.hashes()
    for offsets in _NGRAM_OFFSETS:
        ngrams = ngram_hashes(hashes, offsets)
        yield RaggedArray(
            ngrams.values.astype(np.uint32) << 1 | (len(offsets) > 1), ngrams.bounds
        )
    for stem_hashes in shared_stem_hashes(words, _STEM_LENGTHS):
        yield RaggedArray(stem_hashes.values.astype(np.uint32) << 1, stem_hashes.bounds)


def _serialize_features(texts: pa.Array) -> list[list[bytes]]:
    features_by_type = [
        feature_hashes.distinct() for feature_hashes in _extract_features(texts)
    ]
    return [[np.concatenate(parts).tobytes() for parts in zip(*features_by_type)]]


def _fit(training: TrainingConfig, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Fit the model and yield its non-zero weights. A null feature holds the bias, relative to the sample log-odds."""
    examples, labels = _read_sample(batches, training.most_features)
    if len(set(labels)) < 2:
        return
    vocabulary = _find_repeated_features(examples.values)
    counts = np.zeros((2, len(vocabulary)), np.float32)
    for features, label in zip(examples, labels):
        indices, found = _search_sorted(vocabulary, features)
        counts[label, indices[found]] += 1
        features[:] = np.where(found, indices, len(vocabulary))
    values = _log_count_ratios(counts) * np.where(vocabulary & 1, _PAIR_SCALE, 1)

    # A gradient is bounded by its feature's value, so most features can never exceed the L1 penalty and are pruned.
    candidates = np.flatnonzero(
        training.epochs * counts.max(axis=0) * values > training.l1
    )
    index_map = np.full(len(vocabulary) + 1, -1, np.int32)
    index_map[candidates] = np.arange(len(candidates))
    examples = RaggedArray(index_map[examples.values], examples.bounds)
    examples = examples.where(examples.values >= 0)
    weights, bias = _fit_ftrl(examples, labels, values[candidates], training)
    active = candidates[weights != 0]
    yield [
        [*vocabulary[active].tolist(), None],
        [*(weights[weights != 0] * values[active]).tolist(), bias],
    ]


def _read_sample(
    batches: Iterator[pa.RecordBatch], max_features: int
) -> tuple[RaggedArray, list[int]]:
    """Read the examples into one buffer, which, unlike many small ones, is released to the OS after training."""
    buffer, sizes, labels = bytearray(), [], []
    for batch in batches:
        for label, features in zip(
            batch["label"].to_pylist(),
            RaggedArray.from_binary(batch["features"], np.uint32),
        ):
            if len(buffer) < max_features * features.itemsize:
                buffer += features.data
                sizes.append(len(features))
                labels.append(label)
    return RaggedArray.from_sizes(np.frombuffer(buffer, np.uint32), sizes), labels


def _find_repeated_features(features: np.ndarray) -> np.ndarray:
    sorted_features = np.sort(features)
    duplicates = sorted_features[1:][sorted_features[1:] == sorted_features[:-1]]
    return duplicates[np.diff(duplicates, prepend=~duplicates[:1]) != 0]


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's absolute log-count ratio, used as its value when present (Wang and Manning, 2012)."""
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = np.log(counts / class_shares + _SMOOTHING)
    return np.abs(toxic - clean)


def _fit_ftrl(
    examples: RaggedArray,
    labels: Sequence[int],
    values: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with FTRL-proximal. The bias is an extra, unpenalized coordinate in every example."""
    state = np.zeros((len(values) + 1, 4))
    state[:, 2], state[:-1, 3] = np.append(values, 1), training.l1
    examples = RaggedArray.from_sizes(
        np.insert(examples.values, examples.bounds[1:], len(values)), examples.sizes + 1
    )
    sample_log_odds = _log_odds(sum(labels), len(labels) - sum(labels))

    def compute_weights(
        z: np.ndarray, sqrt_n: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        return (np.minimum(np.maximum(z, -l1), l1) - z) / (
            (training.beta + sqrt_n) / training.alpha + training.l2
        )

    for _ in range(training.epochs):
        for indices, label in zip(examples, labels):
            # Per-coordinate state: z accumulator, sqrt of the sum of squared gradients, feature value, L1 penalty.
            z, sqrt_n, value, l1 = state.take(indices, axis=0).T
            weights = compute_weights(z, sqrt_n, l1)
            gradient = (_sigmoid(weights @ value + sample_log_odds) - label) * value
            new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
            state[indices, 0] = (
                z + gradient - (new_sqrt_n - sqrt_n) / training.alpha * weights
            )
            state[indices, 1] = new_sqrt_n
    z, sqrt_n, _, l1 = state.T
    weights = compute_weights(z, sqrt_n, l1)
    return weights[:-1], float(weights[-1])


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion indices of ``keys`` in ``sorted_values`` and a mask of the keys that are present."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return indices, found


def _log_odds(toxic_count: int, clean_count: int) -> float:
    return math.log((toxic_count + 0.1) / (clean_count + 1))


def _sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))
