"""The shares-outstanding log: decoding, landing and the current count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import decode_int32_be
from tickwise.schemas import RECORD_ID
from tickwise.sources.logs import distinct_records


def ingest_shares(share_log: DataFrame) -> DataFrame:
    """Every distinct record decoded: ticker, 4-byte big-endian count, delete flag, validity."""
    rec = distinct_records(share_log)
    width_ok = F.col("value").isNull() | (F.octet_length("value") == 4)
    return rec.select(
        *RECORD_ID,
        "timestamp",
        F.col("key").cast("string").alias("symbol"),
        decode_int32_be("value").alias("shares"),
        F.col("value").isNull().alias("is_delete"),
        (F.col("key").isNotNull() & width_ok).alias("valid"),
        "key",
        "value",
    )


def shares_table(ingested: DataFrame) -> DataFrame:
    """The landed shares table: valid records; a null count is a delete."""
    return ingested.where("valid").select(*RECORD_ID, "timestamp", "symbol", "shares")


def shares_quarantine(ingested: DataFrame) -> DataFrame:
    """Records with a null key or a value that is not 4 bytes, with raw bytes."""
    return ingested.where(~F.col("valid")).select(*RECORD_ID, "timestamp", "key", "value")


def latest_shares(shares: DataFrame) -> DataFrame:
    """Current count per ticker: its last record in log order, unless that is a delete."""
    last = shares.groupBy("symbol").agg(
        F.max_by(
            F.struct("shares", "timestamp", "partition", "offset"),
            F.struct("timestamp", "topic", "partition", "offset"),
        ).alias("_last")
    )
    return last.where(F.col("_last.shares").isNotNull()).select(
        "symbol", "_last.shares", "_last.timestamp", "_last.partition", "_last.offset"
    )
