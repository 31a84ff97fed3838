"""From raw documents to training files: judge, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  ``folder``
also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import decontamination, mixing, quality, similarity_join, token_files
from deedflow.llm.tables import read_table
from deedflow.session import materialize


def with_working_ids(docs: DataFrame) -> DataFrame:
    """The documents with ``_own``, a number that only rows with the same id and text share.

    It is the document's id.  Rows without one, and those whose id also stands
    for another text, get a number from 2^62 on that follows from id and text.
    """
    made_up = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    digest = F.xxhash64(F.lit("text"), "text")
    texts = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.min(digest).alias("_first"), F.max(digest).alias("_last"))
    shared = materialize(texts.where("_first <> _last").select("_id", "_first"), "shared-ids")
    other = F.col("doc_id").isNull() | (F.col("_first").isNotNull() & (F.col("_first") != digest))
    return (docs.join(shared, docs["doc_id"] == shared["_id"], "left")
            .select(*docs.columns, F.when(other, made_up).otherwise(F.col("doc_id").cast("long")).alias("_own")))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, quality.learn(docs, read_table(spark, folder, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id come last."""
    named = with_working_ids(docs)
    found = similarity_join.similar_documents(named.withColumn("doc_id", F.col("_own")))
    dropped = found.where("component_id <> doc_id").select(F.col("doc_id").alias("_own"))
    # Rows with the same id and text have their own number as component: one of them stays.
    return named.join(dropped, "_own", "left_anti").dropDuplicates(["_own"]).select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    named = with_working_ids(docs)
    found = decontamination.find_items(named.withColumn("doc_id", F.col("_own")), read_table(spark, folder, "benchmark"))
    leaks = materialize(found.select(F.col("doc_id").alias("_own")).distinct(), "leaks")
    return named.join(leaks, "_own", "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights."""
    return mixing.mix(docs, mixing.repetition_rates(docs)).select(docs.columns)


def tokenized_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and report what they hold for each document."""
    return token_files.token_files(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("similarity_join", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("token_files", tokenized_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
