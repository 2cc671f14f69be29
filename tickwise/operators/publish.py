"""Writing trades, share counts and metric changelogs back as keyed logs.

Each function returns rows in the log layout (topic, key, value, timestamp)
plus the source position, ready for a Kafka sink or a Parquet folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import encode_float64_be, encode_int32_be, utf8
from tickwise.functions.payloads import trade_json
from tickwise.schemas import SHARES_TOPIC, TRADES_TOPIC


def publish_trades(valid: DataFrame, topic: str = TRADES_TOPIC) -> DataFrame:
    """Valid trades as JSON payloads keyed by ticker, carrying the instrument code."""
    return valid.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(topic).alias("topic"),
        utf8("symbol").alias("key"),
        utf8(trade_json("code", "volume", "price")).alias("value"),
        "timestamp",
    )


def publish_shares(shares: DataFrame, topic: str = SHARES_TOPIC) -> DataFrame:
    """Share counts as 4-byte big-endian integers keyed by ticker; deletes as null."""
    return shares.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(topic).alias("topic"),
        utf8("symbol").alias("key"),
        encode_int32_be("shares").alias("value"),
        "timestamp",
    )


def publish_feed(changelog: DataFrame, topic: str, key_col: str, value_col: str) -> DataFrame:
    """A metric changelog as 8-byte big-endian doubles keyed by text; null stays null."""
    return changelog.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(topic).alias("topic"),
        utf8(key_col).alias("key"),
        encode_float64_be(value_col).alias("value"),
        "timestamp",
    )
