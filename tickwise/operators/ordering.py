"""Ordered prefix scans that stay parallel when one key dominates.

Changelogs need running aggregates in log order: a ticker's worth after each
trade, the market-wide total after each trade, the latest price before each
shares update.  A plain ``Window.partitionBy(key).orderBy(...)`` puts every
row of a key into one task, and a global ``Window.orderBy`` puts every row of
the log there.  When one ticker carries a third of the log, that task is the
job.

The scan here is two-phase.  Rows are cut into contiguous, size-balanced
buckets of the order key: the boundaries are approximate quantiles of the
first order column (a small array, one value per bucket), and each row's
bucket is a deterministic expression of its key, so every branch of the plan
and every retried task assigns the same bucket.  A hot ticker or a busy
second is split like any other range.  Phase one runs the window inside each
(bucket, key); phase two reduces each (bucket, key) to one summary row, scans
that small table across buckets and joins the carry-in back.  Both shuffles
are balanced, and the cross-bucket table has at most buckets × keys rows.
Rows that tie on the first order column share a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import default_buckets

BUCKET = "_bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    ``kind`` is ``sum``, ``max``, ``min`` or ``last`` (the last non-null value).
    ``inclusive`` includes the current row; otherwise only earlier rows count.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


def _sort_cols(order_cols: list[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c) for c in order_cols]


def _numeric(df: DataFrame, col: str) -> Column:
    """The column as a number: timestamps become microseconds."""
    if dict(df.dtypes)[col] in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("double")


def bucket_bounds(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Approximate quantiles of ``col`` cutting it into ``buckets`` even ranges."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    values = df.select(_numeric(df, col).alias("_q")).approxQuantile("_q", probs, 1.0 / (4 * buckets))
    return sorted({float(v) for v in values if v is not None})


def count_at_most(key: Column, bounds: list[float]) -> Column:
    """How many of the sorted ``bounds`` are <= ``key``.

    A binary search over one array constant, so the expression has the same
    size for ten bounds and for ten thousand.
    """
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(repr, bounds))), ",").cast("array<double>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(F.get(table, found + step - 1) <= key, found + step).otherwise(found),
    )


def with_buckets(
    df: DataFrame, order_cols: list[str], buckets: int | None = None, descending: bool = False
) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of the order key, numbered in scan order."""
    n = buckets or default_buckets(df.sparkSession)
    bounds = bucket_bounds(df, order_cols[0], n)
    rank = count_at_most(_numeric(df, order_cols[0]), bounds)
    bucket = F.lit(len(bounds)) - rank if descending else rank
    return df.withColumn(BUCKET, bucket.cast("int"))


def _local(kind: str, expr: Column, window) -> Column:
    if kind == "sum":
        return F.sum(expr).over(window)
    if kind == "max":
        return F.max(expr).over(window)
    if kind == "min":
        return F.min(expr).over(window)
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(window)
    raise ValueError(f"unknown scan kind {kind!r}")


def _summary(kind: str, expr: Column, order: Column, descending: bool) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    pick = F.min_by if descending else F.max_by
    return pick(expr, F.when(expr.isNotNull(), order))


def _carry(kind: str, col: Column, window) -> Column:
    if kind == "sum":
        return F.sum(col).over(window)
    if kind == "max":
        return F.max(col).over(window)
    if kind == "min":
        return F.min(col).over(window)
    return F.last(col, ignorenulls=True).over(window)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    return F.coalesce(local, carry)


def prefix_scan(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    scans: list[Scan],
    buckets: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add one column per ``Scan``: its running value per group in order.

    ``order_cols`` must order rows totally within a group.  If ``df`` has no
    ``_bucket`` column yet, it is range-partitioned on ``order_cols`` first; a
    frame already bucketed on the same order (for example an exploded child of
    a bucketed frame) keeps its buckets.  With ``descending`` the scan runs from
    the largest order key down.  The result keeps ``_bucket``.
    """
    if BUCKET not in df.columns:
        df = with_buckets(df, order_cols, buckets, descending)
    part = [BUCKET, *group_cols]
    order = _sort_cols(order_cols, descending)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    inclusive = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exclusive = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    local = df.select(
        "*",
        *[_local(s.kind, s.expr, inclusive if s.inclusive else exclusive).alias(f"_local_{s.name}") for s in scans],
    )
    summary = df.groupBy(*part).agg(*[_summary(s.kind, s.expr, order_struct, descending).alias(f"_sum_{s.name}") for s in scans])
    across_spec = Window.partitionBy(*[F.col(c) for c in group_cols]) if group_cols else Window
    across = across_spec.orderBy(F.col(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part, *[_carry(s.kind, F.col(f"_sum_{s.name}"), across).alias(f"_carry_{s.name}") for s in scans]
    )
    joined = local.join(carry, part, "inner")
    out = joined.select(
        *df.columns,
        *[_combine(s.kind, F.col(f"_local_{s.name}"), F.col(f"_carry_{s.name}")).alias(s.name) for s in scans],
    )
    return out
