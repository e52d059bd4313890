"""The operators with production settings, over whole tables.

Each job is a function of (spark, tables_dir) that reads `<tables_dir>/<table>.parquet`.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (bottom_k_groups, cutting_stock, letter_profiles, merged_transforms, multiset_fingerprints, norm_pruned_search, patience_lines, piece_agenda,
                            positive_unlabelled, ranked_merges, suffix_tree_scores)
from cohortwise.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents beside those of edited versions and neighbours."""
    return multiset_fingerprints.edited_neighbours(documents(spark, tables_dir))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of 2048 tokens from all documents."""
    return cutting_stock.pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json").read_text())


def piece_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and what they decode to, as digests."""
    return piece_agenda.encode_and_decode(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model").read_bytes())


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and which documents exceed a context of 1024."""
    return ranked_merges.token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json").read_text())


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return bottom_k_groups.near_duplicates(documents(spark, tables_dir), width=3, percent=85)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document has in the same order."""
    return (patience_lines.drop_repeated_lines(documents(spark, tables_dir))
            .select("doc_id", F.col("line_counts.lines").alias("n_lines"), F.col("line_counts.removed").alias("n_removed"), "text"))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return norm_pruned_search.top_products(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 50 == 0)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels; the other fifth is marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    weights = positive_unlabelled.learn(docs.where(~held_out), labels.where(~held_out))
    return positive_unlabelled.score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that occur earlier."""
    return merged_transforms.drop_repeated_bytes(documents(spark, tables_dir)).drop("kept_text")


def suffix_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of all documents, learnt from four fifths of them."""
    return suffix_tree_scores.suffix_scores(documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learnt from four fifths of them; the other fifth is marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, tables_dir)
    found = letter_profiles.identify(docs, letter_profiles.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
