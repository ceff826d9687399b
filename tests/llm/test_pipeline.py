import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulstats import cli
from haulstats.llm import exact_dedup, html_text, jaccard_join, jobs, packing, warc
from haulstats.llm.__main__ import CLI_JOBS
from haulstats.llm.labelled_pages import generate_labelled_pages
from haulstats.llm.tokenizing import resolve_tokenizer_path
from haulstats.storage.fingerprints import ChangedInputError
from tests.llm.support import (
    brute_force_jaccard,
    documents,
    random_words,
    read_stored_rows,
    table,
)

CONFLICTING_COLUMN_NAMES = "id row content score predicted keep_id kept range run key start length offset ids _key_hash".split()


def test_each_stage_applies_only_its_own_filter_to_previous_output(
    spark, sample_dir, output
):
    chunks = corpus_pipeline.run(spark, sample_dir, output.path)
    docs = {doc["doc_id"]: doc for doc in read_stored_rows(sample_dir, "documents")}
    non_toxic_ids = sorted(
        row.doc_id
        for row in jobs.toxicity_scores(spark, sample_dir)
        .where("predicted = 0")
        .collect()
    )
    exact_dedup_ids = sorted(
        {
            docs[doc_id]["text"].encode().lower(): doc_id for doc_id in non_toxic_ids
        }.values()
    )
    near_dedup_ids = [
        row[0]
        for row in brute_force_jaccard(
            {doc_id: docs[doc_id]["text"] for doc_id in exact_dedup_ids}
        )
        if row[3]
    ]
    assert len(docs) > len(non_toxic_ids) > len(exact_dedup_ids) > len(near_dedup_ids)

    for (name, _), expected_ids in zip(
        corpus_pipeline.STAGES, (non_toxic_ids, exact_dedup_ids, near_dedup_ids)
    ):
        stage_output = (
            spark.read.parquet((output / name).path).orderBy("doc_id").toArrow()
        )
        assert stage_output.to_pylist() == [docs[doc_id] for doc_id in expected_ids]
    assert (
        sorted(row.doc_id for row in chunks.where("start = 0").collect())
        == near_dedup_ids
    )


def test_stages_accept_null_text_and_preserve_arbitrary_columns(spark, sample_dir):
    extra_column = F.create_map(F.lit("own id"), F.col("doc_id"))
    docs = documents(spark, [None, "", None]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, extra_column)
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sample_dir)
    assert docs.collect() == [
        (2, None, *[{"own id": 2}] * len(CONFLICTING_COLUMN_NAMES))
    ]
    chunks = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert chunks.select("doc_id", "length", "sequence_id", "offset").collect() == [
        (2, 1, 0, 0)
    ]


def test_failed_run_resumes_after_completed_stages_unless_input_changed(
    spark, output, monkeypatch
):
    def write_input_tables(name, texts):
        docs = documents(spark, texts).withColumn(
            "a.b", F.create_map(F.lit("own id"), F.col("doc_id"))
        )
        (output / name / "documents.parquet").write_table(docs)
        (output / name / "labels.parquet").write_table(
            table(spark, "doc_id bigint, toxic int", [])
        )
        return (output / name).path

    def failing_stage(spark, docs, sf_dir):
        return docs.where(F.raise_error(F.lit("stopped")).isNull())

    data_dir = write_input_tables("first", ["a b", "A b", "c"])
    result_dir = output / "result"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("dedup", corpus_pipeline.remove_exact_copies), ("pack", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, result_dir.path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("dedup", failing_stage), ("pack", corpus_pipeline.pack_sequences)],
    )
    chunks = corpus_pipeline.run(spark, data_dir, result_dir.path)
    assert sorted(chunks.select("doc_id", "length").collect()) == [(1, 3), (2, 2)]

    with pytest.raises(ChangedInputError, match="documents has changed"):
        corpus_pipeline.run(
            spark, write_input_tables("second", ["a b", "A b", "d"]), result_dir.path
        )
    with pytest.raises(FileExistsError, match="unknown input"):
        corpus_pipeline.run(spark, data_dir, output.path)


def test_end_to_end_from_crawl_to_training_sequences(spark, output):
    story = " ".join(random_words(1, 200))
    other = " ".join(random_words(2, 50))
    articles = [story, story.upper().replace("É", "é"), f"{story} again", other]
    crawl = [
        (n, "http://example.org/", f"<nav>Page {n}</nav><article>{text}")
        for n, text in enumerate(articles)
    ]
    warc.write_archives(
        table(spark, "page_id bigint, url string, html string", crawl), output / "crawl"
    )
    path_args = [
        "--archive-path",
        (output / "crawl").path,
        "--output-dir",
        (output / "read").path,
    ]
    cli.main(["salvage-archives", *path_args], cli.build_parser(CLI_JOBS))

    records = spark.read.parquet((output / "read" / "records").path)
    pages = records.selectExpr("page_id AS doc_id", "string(payload) AS html")
    docs = html_text.extract_main_text(
        pages, html_text.train_tree(generate_labelled_pages(spark))
    )
    docs = jaccard_join.drop_near_duplicates(exact_dedup.drop_exact_duplicates(docs))
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_VOCABULARY)
    [sequence] = packing.assemble_sequences(
        packing.pack(packing.tokenize_and_chunk(docs, tokenizer_path, end_id=50256))
    ).collect()
    ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens].tolist()
    assert (
        Tokenizer.from_file(tokenizer_path).decode(ids, False)
        == f"{story}<|endoftext|>{other}<|endoftext|>"
    )
