"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once.

    The result stays one expression of moderate size, also where the optimizer
    copies it, for instance to filter early.
    """
    return F.transform(F.array(value), body)[0]
