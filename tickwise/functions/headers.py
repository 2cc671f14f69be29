"""Record headers: reading the first value of a name, and stamping requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_header(name: str, headers: str | Column = "headers") -> Column:
    """UTF-8 text of the first header called exactly ``name``; null when absent."""
    matching = F.filter(_c(headers), lambda h: h["key"] == F.lit(name))
    return F.get(matching, 0)["value"].cast("string")


def has_header(name: str, headers: str | Column = "headers") -> Column:
    """True when at least one header is called exactly ``name``."""
    return F.coalesce(F.exists(_c(headers), lambda h: h["key"] == F.lit(name)), F.lit(False))


def header_entry(name: str, text: str | Column) -> Column:
    """One header struct with a UTF-8 value."""
    return F.struct(F.lit(name).alias("key"), F.encode(_c(text), "UTF-8").alias("value"))
