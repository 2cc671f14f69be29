"""Exact duplicates found by sorting the corpus by content."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.quality import SPACE_CHARS
from tickwise.llm.scratch import stored

SPLITTER_CHARS = 64


def mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row of a sorted partition the digest of its run of equal texts.

    Each text is compared in full with the one before it, and only the first of
    a run is hashed.
    """
    last, digest = None, b""
    for batch in batches:
        digests = []
        for text in batch.column("_normal"):
            data = text.as_buffer()
            if last is None or not last.equals(data):
                digest = hashlib.sha256(data).digest()
                last = data
            digests.append(digest)
        last = None if last is None else pa.py_buffer(last.to_pybytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id"), batch.column("_length"), pa.array(digests, pa.binary())], ["_id", "_length", "_digest"]
        )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the group of equal texts it is in and the row that stays.

    Texts are equal if they are identical without ASCII white space; a null text
    counts as empty, and all empty texts are one group.  The row with the most
    code points in its original text stays, then the one with the smallest id.

    Sampled splitters (the first characters, a hash and the id) range-partition
    the texts and an external sort puts equals side by side.  Because the id is
    part of the splitter, a text that makes up a large share of all rows is
    spread over several partitions; its runs meet again by digest, as narrow
    rows.  Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; other input columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    normal = docs.select(
        F.col(id_column).alias("_id"),
        F.length(text).alias("_length"),
        F.translate(text, SPACE_CHARS, "").alias("_normal"),
    )
    order = [F.substring("_normal", 1, SPLITTER_CHARS), F.xxhash64("_normal")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = (
        normal.repartitionByRange(parts, *order, "_id")
        .sortWithinPartitions(*order, "_normal", "_id")
        .select("_id", "_length", F.col("_normal").cast("binary").alias("_normal"))
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    runs = stored(in_order.mapInArrow(mark_runs, f"_id {id_type}, _length int, _digest binary"), "exact-dedup")
    groups = runs.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("_length"), F.col("_id").alias("id"))).alias("_best")
    )
    return runs.join(groups, "_digest").select(
        F.col("_id").alias(id_column),
        F.col("_best.id").alias("keep_id"),
        "group_size",
        F.col("_id").eqNullSafe(F.col("_best.id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )
