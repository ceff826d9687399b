"""Corpus pipeline: filter toxic documents, remove exact and near duplicates, then build a packing plan.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Every stage except
the last is a filter that returns the retained documents unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from haulstats.llm import jobs
from haulstats.llm.exact_dedup import drop_exact_duplicates
from haulstats.llm.jaccard_join import drop_near_duplicates
from haulstats.llm.toxicity import drop_toxic
from haulstats.storage.scratch import output_folder

INPUT_TABLES = ("documents", "labels")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, jobs.KEEP_STRATEGY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a packing plan that assigns every token a position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each stage's output is written under its name and read by the next.

    A rerun with the same ``output_dir`` resumes after the last completed stage, or fails if an input table changed.
    """
    folder = output_folder(spark, output_dir, "corpus")
    if output_dir:
        jobs.require_same_tables(spark, sf_dir, INPUT_TABLES, folder)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = folder / name
        docs = (
            spark.read.parquet(output.path)
            if output.exists()
            else output.write_table(stage(spark, docs, sf_dir))
        )
    return docs
