"""Landing, validating and valuing trades from the raw trade log.

The trade log is landed at least once, its payloads are JSON written by
several producers, and some are damaged.  ``classify_trades`` decides every
distinct record once: valid, or rejected with the first failing reason.  All
later metrics start from ``valid_trades``, which is keyed by the ticker of
the payload's instrument code (the record key plays no part).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.headers import first_header, has_header
from tickwise.functions.payloads import with_payload
from tickwise.schemas import CORRELATION_HEADER, LOG_ORDER, RECORD_ID, REPLY_TOPIC_HEADER
from tickwise.sources.logs import distinct_records

REJECT_REASONS = ("null_payload", "malformed", "unknown_field", "unknown_symbol", "bad_price")


def code_lookup(instruments: DataFrame) -> DataFrame:
    """Payload code -> instrument (ticker, name, listing order); one row per code."""
    return instruments.groupBy(F.col("code").alias("_code")).agg(
        F.min_by(F.struct("symbol", "name", "listing_order"), F.col("listing_order")).alias("_inst")
    )


def ingest_trades(trade_log: DataFrame) -> DataFrame:
    """Decode every distinct record's payload without judging it against instruments."""
    decoded = with_payload(trade_log).select(
        *RECORD_ID,
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.coalesce(F.col("_p.parsed"), F.lit(False)).alias("parsed"),
        F.col("_p.code").alias("code"),
        F.col("_p.volume").alias("volume"),
        F.col("_p.price").alias("price"),
        F.col("_p.extra_fields").alias("extra_fields"),
        "headers",
    )
    return distinct_records(decoded)


def classify_trades(trade_log: DataFrame, instruments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct record with its decoded fields and ``reject_reason``.

    The reasons are tested in order: ``null_payload``, ``malformed`` (not a JSON
    object, a volume that is not a 32-bit integer literal, or a price that is
    not a number; quoted or bare NaN/Infinity pass on), ``unknown_field``,
    ``unknown_symbol`` (the code is not exactly an instrument code) and
    ``bad_price`` (NaN, infinite, or too large for 16 digits before the point).
    Missing volume or price count as 0.
    Valid rows carry the instrument's ticker, the volume and the price rounded
    half-up to two decimals; rejected rows carry nulls there.  Copies are
    dropped before decoding: a raw record has fewer columns to sort than a
    decoded one.  ``keep`` names further columns of the log to pass through.
    """
    rec = with_payload(distinct_records(trade_log))
    joined = rec.join(code_lookup(instruments), F.col("_p.code") == F.col("_code"), "left")
    p = F.col("_p")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(
            ~F.coalesce(p["parsed"], F.lit(False))
            | ~p["volume_ok"]
            | ~(p["price_ok"] | p["price_non_finite_text"]),
            F.lit("malformed"),
        )
        .when(p["extra_fields"] > 0, F.lit("unknown_field"))
        .when(F.col("_inst").isNull(), F.lit("unknown_symbol"))
        .when(
            p["price_non_finite_text"] | F.isnan(p["price"]) | F.isnull(p["price_decimal"]),
            F.lit("bad_price"),
        )
    )
    valid = F.col("reject_reason").isNull()
    return joined.withColumn("reject_reason", reason).select(
        *RECORD_ID,
        "timestamp",
        "key",
        "value",
        "headers",
        F.when(valid, F.col("_inst.symbol")).alias("symbol"),
        F.when(valid, p["code"]).alias("code"),
        F.when(valid, p["price_decimal"]).alias("price"),
        F.when(valid, p["volume"]).alias("volume"),
        F.when(valid, F.col("_inst.name")).alias("name"),
        "reject_reason",
        *keep,
    )


def split_invalid_trades(classified: DataFrame) -> DataFrame:
    """The classification as a report: position, time, trade fields and reason."""
    return classified.select(*RECORD_ID, "timestamp", "symbol", "price", "volume", "reject_reason")


def clean_trades(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The landed trades table: valid records with their request headers as text."""
    return classified.where(F.col("reject_reason").isNull()).select(
        *RECORD_ID,
        "timestamp",
        "symbol",
        "code",
        "price",
        "volume",
        first_header(CORRELATION_HEADER).alias("correlation_id"),
        first_header(REPLY_TOPIC_HEADER).alias("reply_topic"),
        *keep,
    )


def quarantine(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected records with their reason, raw bytes and position."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        *RECORD_ID, "timestamp", "reject_reason", "key", "value", "headers", *keep
    )


def valid_trades(classified: DataFrame) -> DataFrame:
    """Valid trades with everything later operators need."""
    return classified.where(F.col("reject_reason").isNull()).select(
        *RECORD_ID, "timestamp", "symbol", "code", "price", "volume", "key", "headers", "name"
    )


def worth_decimal(price: str = "price", volume: str = "volume"):
    """price × volume, exact: decimal(18,2) times a widened 32-bit volume."""
    return F.col(price) * F.col(volume).cast("decimal(10,0)")


def trade_worth(valid: DataFrame) -> DataFrame:
    """Each valid trade valued as price × volume, as the nearest double."""
    return valid.select(*RECORD_ID, "timestamp", "symbol", worth_decimal().cast("double").alias("worth"))


def trade_price(valid: DataFrame) -> DataFrame:
    """Each valid trade's ticker and two-decimal price."""
    return valid.select(*RECORD_ID, "timestamp", "symbol", "price")


def trade_quality_report(trade_log: DataFrame, classified: DataFrame) -> DataFrame:
    """Counts per outcome (valid or reject reason) plus surplus redelivered copies."""
    outcomes = classified.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records")
    )
    copies = (
        trade_log.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(F.lit("redelivered").alias("outcome"))
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("records"))
    )
    return outcomes.unionByName(copies)


def resolve_symbols(trade_log: DataFrame, instruments: DataFrame) -> DataFrame:
    """Look each record up twice: key as a ticker, payload symbol as a code."""
    rec = ingest_trades(trade_log)
    by_symbol = instruments.select(F.col("symbol").alias("_k"), F.col("listing_order").alias("key_listing_order"))
    by_symbol = by_symbol.groupBy("_k").agg(F.min("key_listing_order").alias("key_listing_order"))
    by_code = code_lookup(instruments)
    return (
        rec.join(by_symbol, F.col("key_text") == F.col("_k"), "left")
        .join(by_code, F.col("code") == F.col("_code"), "left")
        .select(
            *RECORD_ID,
            "key_text",
            "key_listing_order",
            F.col("code").alias("payload_code"),
            F.col("_inst.symbol").alias("code_symbol"),
        )
    )


def is_request():
    """A record is a submitted request when it carries a CorrelationID header."""
    return has_header(CORRELATION_HEADER)


__all__ = [
    "LOG_ORDER",
    "REJECT_REASONS",
    "classify_trades",
    "clean_trades",
    "code_lookup",
    "ingest_trades",
    "is_request",
    "quarantine",
    "resolve_symbols",
    "split_invalid_trades",
    "trade_price",
    "trade_quality_report",
    "trade_worth",
    "valid_trades",
    "worth_decimal",
]
