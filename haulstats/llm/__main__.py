"""CLI entry point for the corpus jobs: ``python -m haulstats.llm --help``."""

from pyspark.sql import DataFrame, SparkSession

from haulstats.cli import build_parser, main
from haulstats.llm import chat, jobs, token_counts, warc
from haulstats.storage.folders import Folder


def salvage_archives(
    spark: SparkSession, archive_path: str, output_dir: str
) -> DataFrame:
    """Save the valid records from WARC files and list the quarantined corrupt byte ranges."""
    return warc.salvage_archives(
        spark, archive_path, Folder(spark, output_dir)
    ).quarantine()


def format_chat_log(spark: SparkSession, events_path: str) -> DataFrame:
    """Render conversations and their loss masks from a Parquet table of chat events."""
    return chat.format_chats(spark.read.parquet(events_path))


CLI_JOBS = (
    jobs.archived_pages,
    salvage_archives,
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.exact_duplicate_documents,
    jobs.near_duplicate_documents,
    jobs.embedding_near_duplicates,
    format_chat_log,
    jobs.bpe_round_trip,
    jobs.packed_documents,
    token_counts.count_tokens,
)

if __name__ == "__main__":
    main(parser=build_parser(CLI_JOBS, "haulstats.llm"))
