"""Corpus jobs over a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    best_fit, byte_bpe, exact_dedup, language_id, near_dedup, packing, quality, sharding, suffix_dedup, token_counts, warc,
    whitening,
)

SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 shards, so that training reads a uniform shuffle."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard(read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with equal text and name the one to keep."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by the threshold table."""
    return quality.judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules",
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over a context of 2,048."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level ids, decode them again and fingerprint both."""
    return byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents"))))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of every document into training sequences of 4,096."""
    return packing.fingerprint(packing.pack_documents(read(spark, data_dir, "documents")))


def pack_by_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of every document into as few sequences of 2,048 as best fit needs."""
    packed = packing.fingerprint(best_fit.pack_documents(read(spark, data_dir, "documents")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then list the records read back."""
    return warc.archive_pages(read(spark, data_dir, "pages")).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and keep the first of each group."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from three quarters of the labelled documents and predict them for all."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(documents.where(~held_out).select("doc_id", "text", "lang"))
    predicted = language_id.predict(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs twice, and fingerprint what is left."""
    cleaned = suffix_dedup.remove_repeats(read(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return cleaned.withColumns({"kept_sha256": F.sha2("kept_bytes", 256), "text": text}).drop("kept_bytes")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every embedding along the four leading components."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))
