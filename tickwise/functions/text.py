"""Text formats for printed feeds, boards and routing destinations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def two_decimals(value: str | Column) -> Column:
    """A double as text with exactly two decimals.

    Rounds half up on the shortest decimal text of the double, so 0.125 gives
    0.13 and 1.005 gives 1.01 (the double nearest 1.005 is slightly below it,
    but its shortest text is 1.005).  NaN prints NaN, infinities print
    Infinity / -Infinity and null stays null.
    """
    x = _c(value).cast("double")
    shortest = x.cast("string")
    # Below 1e15 the shortest text has at most 17 significant digits, so 20
    # decimals hold it exactly; above, it has two decimals at most and nothing
    # is left to round.
    small = F.round(shortest.cast("decimal(38,20)"), 2).cast("decimal(38,2)").cast("string")
    rounded = F.when(F.abs(x) < 1e15, small).otherwise(F.format_string("%.2f", x))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .otherwise(rounded)
    )


def destination_name(name: str | Column) -> Column:
    """A company name as a log name: each character outside A-Z, a-z, 0-9,
    '.', '_' and '-' becomes one '_' (one per Unicode character)."""
    return F.regexp_replace(_c(name), r"[^A-Za-z0-9._-]", "_")
