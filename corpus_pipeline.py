"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each is a function of (spark, docs, tables_dir)
whose result is written as Parquet and read again as the next one's docs. All but
the last keep the columns of the documents table. Rows without an id pass through,
and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import bottom_k_groups, cutting_stock, jobs, merged_transforms, patience_lines, positive_unlabelled
from cohortwise.llm.stored import possibly_in, stored
from cohortwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that score 0.5 or more."""
    weights = positive_unlabelled.learn(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return positive_unlabelled.reject(docs, weights, 0.5)


def _with_text(docs: DataFrame, columns: list[str], lost: str) -> DataFrame:
    """The columns of documents with n_chars counted again, without documents that lost all their text."""
    left = docs.where(~(F.col(lost) > 0) | F.coalesce("text", F.lit("")).rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col(lost) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines that an earlier document has in the same order."""
    rows = patience_lines.drop_repeated_lines(docs)
    return _with_text(rows.withColumn("lost", F.col("line_counts.removed")), docs.columns, "lost")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one of repeated rows."""
    groups = stored(bottom_k_groups.near_duplicates(docs), "near_duplicates")
    gone = groups.where("not kept").select("doc_id")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    concerned = stored(gone.unionByName(repeated), "near_duplicates")
    asked = possibly_in(docs, concerned, "doc_id", concerned.count())
    rest = asked.where("possible").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return asked.where("not possible").select(docs.columns).unionByName(rest.select(docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove strings of 100 bytes or more that occur earlier."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = merged_transforms.drop_repeated_bytes(docs, carried=others)
    return _with_text(rows.withColumn("text", F.col("kept_text")).select("doc_id", "text", "n_removed", "carried.*"), docs.columns, "n_removed")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 2048 tokens."""
    return cutting_stock.pack(docs, jobs.tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
