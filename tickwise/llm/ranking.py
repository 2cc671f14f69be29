"""Gapless ranks inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 100_000


def ranked(stored_rows: DataFrame, group: str, key: str, rank: str, n_rows: int) -> DataFrame:
    """Add ``rank``: the row's place, from 0, inside its ``group`` in the order of ``key``.

    ``key`` is a 64-bit hash, so its value range splits every group into cells
    of nearly equal size.  A row's rank is the number of rows in earlier cells
    plus its place in its own cell; no task ever sorts a whole group.  The rows
    are read twice and should come from files.
    """
    bits = max(0, (n_rows // ROWS_PER_CELL).bit_length())
    celled = stored_rows.withColumn("_cell", F.shiftright(F.col(key), 63 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        celled.groupBy(group, "_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    others = [c for c in stored_rows.columns if c not in (group, key)]
    inside = Window.partitionBy(group, "_cell").orderBy(key, *others)
    return (
        celled.withColumn("_place", F.row_number().over(inside) - 1)
        .join(cells, [group, "_cell"])
        .withColumn(rank, F.col("_before") + F.col("_place"))
        .drop("_cell", "_before", "_place")
    )
