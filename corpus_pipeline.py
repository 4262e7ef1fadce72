"""Prepares the documents of a folder for training, one Parquet table after each stage.

Run with ``run(spark, folder)``. Every stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.llm.batches import read_table
from ledgerloom.llm.bpe import default_path, encode_documents, read_ranks
from ledgerloom.llm.decontaminate import drop_overlapping
from ledgerloom.llm.personal_data import mask_personal_data
from ledgerloom.llm.quality import keep_sampled
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.sources.tables import stored


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality sample holds."""
    return keep_sampled(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one document with the smallest id; null counts as the largest."""
    # Ids may be null or repeated, so rows get numbers, which have to stay the same when they are read again.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    first = (rows.select("number", "row.doc_id").join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
             .groupBy("component_id").agg(F.min(order).alias("first")))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return drop_overlapping(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_documents(docs, read_ranks(default_path("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
