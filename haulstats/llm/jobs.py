"""End-to-end jobs that run the corpus operators on a folder of Parquet tables, with production settings.

``documents``   doc_id, text and any additional columns
``labels``      doc_id and toxic (0 or 1), for a subset of the documents
``embeddings``  vec_id and embedding
``pages``       page_id, url and html

Where an operator's output is large, its job returns a digest instead, which can be compared across runs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstats.functions.names import column
from haulstats.functions.status import is_valid
from haulstats.llm import bpe, packing, toxicity, warc
from haulstats.llm.embedding_dedup import find_near_duplicate_vectors
from haulstats.llm.exact_dedup import find_exact_duplicates
from haulstats.llm.html_text import extract_main_text, train_tree
from haulstats.llm.jaccard_join import jaccard_join
from haulstats.llm.labelled_pages import generate_labelled_pages
from haulstats.llm.tokenizing import resolve_tokenizer_path
from haulstats.sources.tables import table_path
from haulstats.storage.fingerprints import verify_input_fingerprint
from haulstats.storage.folders import Folder
from haulstats.storage.scratch import materialize, output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# Keep the most recently added document in each duplicate group.
KEEP_STRATEGY = "largest"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def require_same_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str], folder: Folder
) -> None:
    """Raise unless ``folder`` is new or its recorded input fingerprints match the given tables."""
    for table_name in table_names:
        fingerprint_path = folder / "_inputs" / table_name
        if folder.names() and not fingerprint_path.exists():
            raise FileExistsError(
                f"{folder.path} holds results of unknown input; use a new output folder"
            )
        df = read_corpus_table(spark, data_dir, table_name)
        # Cast to string so that columns of any type can be hashed.
        string_columns = [
            column(field).cast("string").alias(f"cell_{index}")
            for index, field in enumerate(df.columns)
        ]
        verify_input_fingerprint(
            fingerprint_path, df.select(string_columns), table_name
        )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.95, its component and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.train(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored = toxicity.score(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each chunk of ``docs`` a sequence and offset, replacing its token ids with their CRC-32."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), END_ID
    )
    return packing.pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents, using sequences of 4,096 tokens."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count and connected component at five-word shingle Jaccard similarity >= 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, train_tree(generate_labelled_pages(spark)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id retained for that group."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), KEEP_STRATEGY
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and list their records. Any corrupt byte range fails the job."""
    folder = output_folder(spark, output_dir, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    records = materialize(
        warc.scan_archives(spark, folder.path).drop("payload"), "records"
    )
    if bad_record := records.where(~is_valid()).first():
        raise OSError(
            f"{bad_record.file} is damaged from byte {bad_record.start} to {bad_record.end}: {bad_record.status}"
        )
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )
