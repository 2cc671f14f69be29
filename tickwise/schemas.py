"""Schemas and names shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# The layout of a landed broker log, as Spark's Kafka source produces it.
LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("listing_order", T.LongType()),
        T.StructField("base_price", T.DecimalType(18, 2)),
        T.StructField("base_shares", T.IntegerType()),
    ]
)

INDEX_DEFS = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("constituents", T.ArrayType(T.StringType())),
        T.StructField("weights", T.ArrayType(T.IntegerType())),
        T.StructField("base_value", T.DoubleType()),
    ]
)

PRICE = T.DecimalType(18, 2)

# A record's identity inside a landed log; redelivered copies share it.
RECORD_ID = ["topic", "partition", "offset"]

# Log order across topics and partitions: producer time first, then position.
LOG_ORDER = ["timestamp", "topic", "partition", "offset"]

# Topic names the aggregation and index topologies use.
TRADES_TOPIC = "t-raw-trades"
SHARES_TOPIC = "t-outstanding-shares"
WORTH_FEED = "t-sum-trade-worth"
TOTAL_FEED = "t-total-sum-trade-worth"
MIN_PRICE_FEED = "t-min-symbol-price"
MAX_PRICE_FEED = "t-max-symbol-price"
MARKET_CAP_FEED = "t-symbol-market-cap"
INDEX_FEED = "t-indexes"
TOTAL_KEY = "TOTAL"

# Header names on submitted trades and their replies.
CORRELATION_HEADER = "CorrelationID"
REPLY_TOPIC_HEADER = "ReplyTopic"
