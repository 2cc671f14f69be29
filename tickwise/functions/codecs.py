"""Wire formats of keyed metric logs, as Spark column expressions.

Share counts travel as 4-byte big-endian two's-complement integers and metric
values as 8-byte big-endian IEEE 754 doubles.  Spark has no bit-cast between
binary and numbers, so bytes are written and read as hex text.  A double's bits
come from Java's own function: the same in SQL arithmetic is too much code for
the JVM to compile.  Nulls (deletes) stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648
_TWO_52 = 4503599627370496
_MANTISSA_MASK = _TWO_52 - 1


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_int32_be(value: str | Column) -> Column:
    """Bytes to int when exactly 4 bytes long, else null."""
    v = _c(value)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def encode_int32_be(value: str | Column) -> Column:
    """Int to 4 big-endian bytes; null stays null."""
    v = _c(value).cast("bigint")
    unsigned = F.when(v < 0, v + _TWO_32).otherwise(v)
    return F.when(v.isNotNull(), F.unhex(F.lpad(F.hex(unsigned), 8, "0")))


def decode_float64_be(value: str | Column) -> Column:
    """Bytes to double when exactly 8 bytes long, else null.  NaN stays NaN."""
    v = _c(value)
    bits = F.conv(F.hex(v), 16, -10).cast("bigint")
    negative = bits < 0
    exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF)
    mantissa = bits.bitwiseAND(_MANTISSA_MASK)
    fraction = mantissa.cast("double") / float(_TWO_52)
    normal = (F.lit(1.0) + fraction) * F.pow(F.lit(2.0), (exponent - 1023).cast("double"))
    subnormal = fraction * F.pow(F.lit(2.0), F.lit(-1022.0))
    magnitude = (
        F.when(exponent == 0x7FF, F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, subnormal)
        .otherwise(normal)
    )
    signed = F.when(negative & ~F.isnan(magnitude), -magnitude).otherwise(magnitude)
    return F.when(F.octet_length(v) == 8, signed)


def encode_float64_be(value: str | Column) -> Column:
    """Double to 8 big-endian IEEE 754 bytes; null stays null, NaN is 7FF8000000000000."""
    x = _c(value).cast("double")
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), F.coalesce(x, F.lit(0.0))).cast("bigint")
    return F.when(x.isNotNull(), F.unhex(F.lpad(F.hex(bits), 16, "0")))


def utf8(text: str | Column) -> Column:
    """Text to UTF-8 bytes; null stays null."""
    return F.encode(_c(text), "UTF-8")
