"""Queries that run each corpus operator on a directory of tables and return auditable results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.llm import (
    documents,
    html_text,
    jaccard,
    mixing,
    neighbours,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    tasks,
    warc,
)
from pitledger.llm.excerpts import covered_length
from pitledger.llm.shingles import Similarity
from pitledger.storage.scratch import materialise, scratch_path
from pitledger.tables import read_table

# Vectors whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_EVERY = 20

CLOSE_COPY = Similarity(words=3, percent=90)


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th embedding."""
    embeddings_df = read_table(spark, tables, "embeddings")
    queries_df = embeddings_df.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(embeddings_df), queries_df)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and classifier."""
    docs = read_table(spark, tables, "documents")
    model = quality.train(docs, read_table(spark, tables, "labels"))
    return quality.score_documents(tasks.repartition_if_small(docs), model).select(
        "doc_id", *quality.VERDICT_COLUMNS
    )


def similar_document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at a 90% Jaccard similarity threshold on word trigrams."""
    return jaccard.classes(read_table(spark, tables, "documents"), CLOSE_COPY)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, tables, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs))


def archived_pages(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write pages as WARC files to the new directory ``out`` and read back the record metadata."""
    archive_dir = out or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, tables, "pages"), archive_dir)
    records_df = materialise(warc.read_archives(spark, archive_dir).drop("payload"))
    return warc.resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = html_text.extract_main_text(read_table(spark, tables, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 200-byte substrings."""
    return suffix_dedup.find_repeated_spans(
        read_table(spark, tables, "documents")
    ).select(
        "doc_id",
        F.length(documents.utf8("text")).cast("bigint").alias("n_bytes"),
        covered_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(suffix_dedup.remove_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 35-word sequences."""
    return substring_dedup.remove_repeated_spans(
        read_table(spark, tables, "documents")
    ).select(
        "doc_id",
        "n_words",
        covered_length("spans").alias("n_removed"),
        F.sha2(documents.utf8("text"), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the placement of each document piece in packed sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, tables, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )
