"""Decoding and encoding of trade payloads.

A trade payload is UTF-8 JSON ``{"symbol": CODE, "volume": int, "price": number}``
where CODE is the instrument's payload code.  Decoding goes through Spark's
VARIANT type (``try_parse_json``), which keeps the JSON type of every field, so
that an integer literal, a fractional number and a quoted number stay
distinguishable without any Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_FIELDS = ("symbol", "volume", "price")

# A bare NaN or Infinity as the price: not valid JSON, but producers write it.
_BARE_PRICE = r'("price"\s*:\s*)([-+]?Infinity|NaN)(?=\s*[,}])'
# Quoted spellings of non-finite prices that are judged as bad prices.
NON_FINITE_TEXTS = ("NaN", "Infinity", "+Infinity", "-Infinity")
# A payload as most producers write it: cut at its quotes, it has the code in part 3, the volume in 6 and the price in 8.
_PLAIN = (
    r'\A\{"symbol": ?"[ !#-\[\]-~]*", ?"volume": ?(?:0|[1-9][0-9]{0,8}), ?'
    r'"price": ?(?:0|[1-9][0-9]{0,11})(?:\.[0-9]{1,9})?\}\z'
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_fields(log: DataFrame, value: Column | None = None) -> DataFrame:
    """``log`` with the payload's ``_fields`` as VARIANTs by name; null unless ``value`` is one JSON object and nothing else.

    ``_bare`` tells that the price is a bare NaN or Infinity, which is read as a text.
    ``value`` is the log's column of that name unless another one is given.

    Each step is a column of its own.  Spark keeps costly columns that are used
    more than once apart, so a payload is parsed once.
    """
    raw = (F.col("value") if value is None else value).cast("string")
    bare = (raw.contains("NaN") | raw.contains("Infinity")) & raw.rlike(_BARE_PRICE)
    text = F.when(F.col("_bare"), F.regexp_replace(raw, _BARE_PRICE, '$1"$2"')).otherwise(raw)
    # The parser stops after the first value, so the text is put into a list in
    # front of its own hash: that comes second only if nothing follows the object.
    listed = F.concat(F.lit("["), "_text", F.lit(","), F.col("_mark").cast("string"), F.lit("]"))
    whole = F.try_variant_get("_list", "$[1]", "bigint") == F.col("_mark")
    fields = F.when(whole, F.try_variant_get("_list", "$[0]", "map<string,variant>"))
    parsed = log.withColumn("_bare", bare).withColumn("_text", text).withColumn("_mark", F.xxhash64("_text"))
    return parsed.withColumn("_list", F.try_parse_json(listed)).withColumn("_fields", fields).select(*log.columns, "_bare", "_fields")


def with_payload(log: DataFrame) -> DataFrame:
    """``log`` with a struct ``_p`` that describes the JSON shape of the trade payload in ``value``.

    Fields: ``parsed`` (a JSON object and nothing else), ``code`` (symbol when a
    JSON string), ``volume`` (integer literal in 32-bit range; 0 when missing),
    ``price`` (JSON number as double, bare NaN/Infinity included; 0 when
    missing), ``volume_ok`` / ``price_ok`` (absent, or of an acceptable JSON
    type), ``price_non_finite_text`` (a quoted NaN/Infinity), ``extra_fields``,
    ``price_decimal`` (price rounded half-up to two decimals; null if it has more
    than 16 digits before the point).  The struct is null if there is no such object.

    Parsing JSON takes most of the time of reading a log, so payloads of the
    plainest form are cut at their quotes instead, with the same result.
    """
    text = F.col("value").cast("string")
    cut = log.withColumn("_parts", F.when(text.rlike(_PLAIN), F.split(text, '"')))
    values = {f"_{name}": F.try_element_at("_fields", F.lit(name)) for name in TRADE_FIELDS}
    types = {f"_{name}_type": F.schema_of_variant(f"_{name}") for name in TRADE_FIELDS}
    price_type = F.col("_price_type")
    is_number = price_type.isin("BIGINT", "DOUBLE") | price_type.startswith("DECIMAL")
    # Few columns at a time: the JVM never compiles a method of more than 8,000 bytes.
    typed = with_fields(cut, F.when(F.col("_parts").isNull(), F.col("value"))).withColumns(values).withColumns(types).withColumns({
        "_long": F.when(F.col("_volume_type") == "BIGINT", F.try_variant_get("_volume", "$", "bigint")),
        "_quoted": F.when(price_type == "STRING", F.try_variant_get("_price", "$", "string")),
        "_is_number": F.coalesce(is_number, F.lit(False)),
    })
    read = typed.withColumns({
        "_int": F.when(F.col("_long").between(-2147483648, 2147483647), F.col("_long").cast("int")),
        "_double": F.when(F.col("_is_number"), F.try_variant_get("_price", "$", "double")),
        "_decimal": F.when(F.col("_is_number"), F.try_variant_get("_price", "$", "decimal(18,2)")),
    })
    return read.withColumn("_p", F.when(F.col("_parts").isNotNull(), _plain()).otherwise(_described())).select(*log.columns, "_p")


def _plain() -> Column:
    """The description of a payload of the plainest form, from its ``_parts``."""
    price = F.btrim(F.get("_parts", F.lit(8)), F.lit(": }"))
    return F.struct(
        F.lit(True).alias("parsed"),
        F.get("_parts", F.lit(3)).alias("code"),
        F.btrim(F.get("_parts", F.lit(6)), F.lit(": ,")).cast("int").alias("volume"),
        price.cast("double").alias("price"),
        F.lit(True).alias("volume_ok"),
        F.lit(True).alias("price_ok"),
        F.lit(False).alias("price_non_finite_text"),
        F.lit(0).alias("extra_fields"),
        price.cast("decimal(18,2)").alias("price_decimal"),
    )


def _described() -> Column:
    fields, bare, quoted = F.col("_fields"), F.col("_bare"), F.col("_quoted")
    no_volume, no_price = F.col("_volume").isNull(), F.col("_price").isNull()
    described = {
        "parsed": F.lit(True),
        "code": F.when(F.col("_symbol_type") == "STRING", F.try_variant_get("_symbol", "$", "string")),
        "volume": F.when(no_volume, F.lit(0)).otherwise(F.col("_int")),
        "price": F.when(no_price, F.lit(0.0)).when(F.col("_is_number"), F.col("_double")).when(bare, quoted.cast("double")),
        "volume_ok": no_volume | F.col("_int").isNotNull(),
        "price_ok": no_price | F.col("_is_number") | F.coalesce(bare, F.lit(False)),
        "price_non_finite_text": F.coalesce(quoted.isin(*NON_FINITE_TEXTS), F.lit(False)),
        "extra_fields": F.size(F.array_except(F.map_keys(fields), F.array(*map(F.lit, TRADE_FIELDS)))),
        "price_decimal": F.when(no_price, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("_decimal")),
    }
    return F.when(fields.isNotNull(), F.struct(*(c.alias(name) for name, c in described.items())))


def price_text(price: str | Column) -> Column:
    """A price as the shortest decimal that reads back as the same double,
    with at least one digit after the point (230.0, 106.97)."""
    return _c(price).cast("double").cast("string")


def trade_json(code: str | Column, volume: str | Column, price: str | Column) -> Column:
    """``{"symbol":"CODE","volume":V,"price":P}`` with no spaces, in that order.

    The price is written as a double, so it is the shortest decimal text
    that reads back as the same double (230.0, 106.97).
    """
    return F.to_json(
        F.struct(
            _c(code).alias("symbol"),
            _c(volume).cast("int").alias("volume"),
            _c(price).cast("double").alias("price"),
        )
    )
