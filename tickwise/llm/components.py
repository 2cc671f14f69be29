"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.scratch import stored


class Union:
    """Components of a few rows in one task; each is named by its smallest position."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.root[max(a, b)] = min(a, b)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``node`` can reach, for every node with an edge.

    ``edges`` has the long columns ``a`` and ``b``.  Two steps alternate: every
    node links its larger neighbours, then itself and its smaller ones, to the
    smallest node next to it.  Both keep components as they are, and the edges
    end as one star around each root.  Every round is written to the shared
    folder, so plans stay short and lost tasks repeat one round at most.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    down = stored(down, "components")
    state = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        down = stored(small.select("e.u", "e.v").where("u <> v").distinct(), "components")
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return down.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now
