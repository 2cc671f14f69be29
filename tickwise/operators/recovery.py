"""Rejected trades read again by the looser rules of the producers' first decoder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.payloads import TRADE_FIELDS, with_fields
from tickwise.operators.trades import code_lookup
from tickwise.schemas import RECORD_ID

JSON_INTEGER = r"^-?(0|[1-9][0-9]*)$"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def _read(name: str, kind: str) -> Column:
    return F.try_variant_get(F.try_element_at("_fields", F.lit(name)), "$", kind)


def _type(name: str) -> Column:
    return F.schema_of_variant(F.try_element_at("_fields", F.lit(name)))


def _text(name: str) -> Column:
    """A text field without white space around it."""
    return F.when(_type(name) == "STRING", F.btrim(_read(name, "string"), F.lit(" \t\r\n")))


def read_again(rejected: DataFrame, instruments: DataFrame) -> DataFrame:
    """``rejected`` with ``symbol``, ``price`` and ``volume``; all three are null where nothing can be recovered.

    Allowed are a price or volume given as text, a fractional volume, which is
    cut towards zero, a null price or volume, which counts as 0, white space
    around texts, and a listing number in place of the instrument code.
    """
    absent = lambda name: F.coalesce(_type(name) == "VOID", F.lit(True))
    is_number = lambda name: _type(name).isin("BIGINT", "DOUBLE") | _type(name).startswith("DECIMAL")
    price = (
        F.when(absent("price"), F.lit(0).cast("decimal(18,2)"))
        .when(is_number("price"), _read("price", "decimal(18,2)"))
        .when(_text("price").rlike(JSON_NUMBER), _text("price").try_cast("decimal(18,2)"))
    )
    volume = (
        F.when(absent("volume"), F.lit(0.0))
        .when(is_number("volume"), _read("volume", "double"))
        .when(_text("volume").rlike(JSON_INTEGER), _text("volume").try_cast("double"))
    )
    # Any 32-bit number is exact as a double.
    whole = F.when(volume.between(-2147483649, 2147483648), volume.cast("long")).try_cast("int")
    listed = instruments.groupBy("listing_order").agg(F.min("symbol").alias("_listed"))
    fields = with_fields(rejected).withColumns({
        "_known": F.size(F.array_except(F.map_keys("_fields"), F.array(*map(F.lit, TRADE_FIELDS)))) == 0,
        "_code_text": _text("symbol"), "_number": F.when(_type("symbol") == "BIGINT", _read("symbol", "bigint")),
        "_price": price, "_whole": whole,
    })
    found = (
        fields.join(code_lookup(instruments), F.col("_code_text") == F.col("_code"), "left")
        .join(listed, F.col("_number") == F.col("listing_order"), "left")
        .withColumn("_symbol", F.coalesce("_inst.symbol", "_listed"))
    )
    good = F.col("_known") & F.col("_symbol").isNotNull() & F.col("_price").isNotNull() & F.col("_whole").isNotNull()
    return found.select(
        *rejected.columns,
        F.when(good, F.col("_symbol")).alias("symbol"), F.when(good, F.col("_price")).alias("price"),
        F.when(good, F.col("_whole")).alias("volume"),
    )


def recovered_trades(reread: DataFrame) -> DataFrame:
    return reread.where("symbol is not null").select(*RECORD_ID, "timestamp", "symbol", "price", "volume", "reject_reason")
