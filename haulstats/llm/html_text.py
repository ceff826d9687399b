"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Features include the word count and link density of a block and its neighbours (Kohlschütter et al.,
"Boilerplate Detection using Shallow Text Features", 2010). Those alone cannot distinguish a one-word paragraph
from a label, or a user comment from the article, so the tree also uses features of the enclosing markup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from haulstats.llm.html_blocks import compute_block_features, extract_blocks
from haulstats.llm.tasks import map_rows, replace_column, sanitize_text


@dataclass(frozen=True)
class Split:
    """An internal tree node: follow ``low`` if the feature is at most ``threshold``, and ``high`` otherwise."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


# A leaf is the prediction: True if the block is main text.
Tree = Split | bool


def train_tree(labelled_pages: DataFrame, max_depth: int = 8) -> Tree:
    """Fit the block classifier on pages with ``html`` and ``main_blocks`` (the texts of the blocks to keep).

    ``generate_labelled_pages`` provides a generic training set; extend it with pages from your own sites.
    Nulls are treated as empty.
    """

    def label_blocks(rows: Iterator[tuple]) -> Iterator[tuple[list[float], float]]:
        for html, main_blocks in rows:
            blocks, main_texts = extract_blocks(html), set(main_blocks or ())
            yield from zip(
                compute_block_features(blocks),
                (float(block.text in main_texts) for block in blocks),
            )

    pages = labelled_pages.select(sanitize_text("html").alias("html"), "main_blocks")
    training_df = map_rows(pages, label_blocks, "values array<double>, label double")
    training_df = training_df.withColumn(
        "features", array_to_vector("values")
    ).persist()
    try:
        if not training_df.count():
            raise ValueError("the labelled pages hold no text")
        model = DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, seed=0).fit(
            training_df
        )
        return _convert_mllib_tree(model._java_obj.rootNode())
    finally:
        training_df.unpersist()


def extract_main_text(
    pages: DataFrame, tree: Tree, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``: the blocks ``tree`` classifies as main text, space-joined in order.

    Null HTML and pages without main text produce an empty string. Each input row, including duplicates, produces
    one output row. Other columns pass through, except an existing ``text`` column. Does not shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, tree) for html in html_batch.to_pylist()]]

    return replace_column(
        pages, html_column, sanitize_text(html_column), extract_batch, "text string"
    )


def extract_page_text(html: str, tree: Tree) -> str:
    """Extract the main text of a single page."""
    blocks = extract_blocks(html)
    return " ".join(
        block.text
        for block, features in zip(blocks, compute_block_features(blocks))
        if _predict_is_main_text(tree, features)
    )


def _predict_is_main_text(tree: Tree, features: Sequence[float]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _convert_mllib_tree(node) -> Tree:
    """Convert an MLlib tree to Python so blocks can be classified in the parsing task, without regrouping by page."""
    if not node.numDescendants():
        return bool(node.prediction())
    split = node.split()
    return Split(
        split.featureIndex(),
        split.threshold(),
        _convert_mllib_tree(node.leftChild()),
        _convert_mllib_tree(node.rightChild()),
    )
