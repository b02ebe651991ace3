"""The corpus operators applied to whole tables.

Each query takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet tables
``documents``, ``benchmark``, ``labels`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcourt.llm import (
    decontamination,
    exact_dedup,
    html_text,
    importance,
    language_model,
    line_dedup,
    merkle,
    mixture,
    packing,
    quality,
    repeated_passages,
    simhash,
    token_counts,
)
from streetcourt.sources.tables import read_table


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and how many of their words stand in benchmark passages of ten words."""
    documents = read_table(spark, tables_dir, "documents")
    return decontamination.benchmark_hits(documents, read_table(spark, tables_dir, "benchmark"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the one that stays of those with the same text, white space aside."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, their tokens, and whether they are over 4,096 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the group of near-duplicates they belong to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of several lines that earlier documents have."""
    return line_dedup.drop_repeated_chunks(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and their log10 probability under a model of nine tenths of them."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and their quality, as learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    return quality.quality_scores(documents, quality.train(documents, read_table(spark, tables_dir, "labels")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages and their main text."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.main_text(pages, html_text.train(pages))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, how many words repeat passages of earlier ones, and a hash of what is left."""
    left = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and their rank among the tenth that was drawn to look like the benchmark."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and how many of their words a mix of all sources by weight takes."""
    return mixture.mix(read_table(spark, tables_dir, "documents")).drop("copies", "spans")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their leaf in a Merkle tree, its roots, and whether a tampered copy would be found out.

    The copy that is verified has one character too many noted for about every seventh document.
    """
    documents = read_table(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    noted = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    checked = merkle.manifest(documents, received={"n_chars": noted})
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified"
    )
