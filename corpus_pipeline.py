"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet in between.
Ids of documents may be missing or occur more than once, so the first stage
gives every row a ``row_key``, by which the later ones tell rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import exact_dedup, near_dedup, packing, quality, suffix_dedup
from tickwise.llm.scratch import stored

# Passages of more than 50 words count as long.
PASSAGE_WORDS = 51
NEAR_PERCENT = 80


def with_rank(docs: DataFrame) -> DataFrame:
    """Add ``rank``, unique per row: among copies the lowest stays, which has the smallest id if any has one."""
    return docs.withColumn("rank", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each with a key of its own."""
    return quality.keep_good(docs).withColumn("row_key", F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact_dedup.exact_duplicates(with_rank(docs), "rank").where("not kept").select("rank.row_key")
    return docs.join(copies, "row_key", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs, "row_key", percent=NEAR_PERCENT).select("row_key", "component_id")
    ranks = with_rank(docs).select("row_key", "rank")
    kept = groups.join(ranks, "row_key").groupBy("component_id").agg(F.min("rank").alias("rank"))
    return docs.join(kept.select("rank.row_key"), "row_key", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that occur more than once."""
    return suffix_dedup.without_repeats(docs, "row_key", words=PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and their place in the training sequences."""
    rows = docs.withColumn("row", F.struct("doc_id", "row_key"))
    return packing.pack_documents(rows, id_column="row").select("row.*", "*").drop("row")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table of a data folder through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
