"""Uniform shuffle of a table into shards of exact size.

The communication matrix says how many rows each source block sends to each
shard.  It is drawn exactly, from the multivariate hypergeometric distribution,
before any row moves.  Rows are then permuted inside their block, sent to the
shard whose share of the block holds their place, and permuted again there.
Together that is a uniformly random permutation, cut into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.expressions import let
from tickwise.llm.ranking import ranked
from tickwise.llm.scratch import stored

ROWS_PER_BLOCK = 50_000


def hypergeometric(good: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` rows, taken from ``total``, are among ``good``.

    Inverts the distribution at ``uniform``.  Weights start at 1 at the mode and
    follow the ratio of neighbouring probabilities outwards, so no factorials
    are needed.  The walk ends 12 standard deviations (and 60 steps) out, where
    the remaining probability is below what a double can show.
    """
    wide = lambda c: c.cast("double")
    spread = F.sqrt(
        wide(drawn) * wide(good) / wide(total) * wide(total - good) / wide(total)
        * wide(total - drawn) / F.greatest(wide(total - 1), F.lit(1.0))
    )
    frame = F.struct(
        F.floor((wide(drawn) + 1) * (wide(good) + 1) / (wide(total) + 2)).cast("long").alias("mode"),
        F.ceil(12 * spread + 60).cast("long").alias("reach"),
        F.greatest(F.lit(0).cast("long"), drawn + good - total).alias("low"),
        F.least(drawn, good).alias("high"),
    )

    def pick(f: Column) -> Column:
        mode = F.least(F.greatest(f["mode"], f["low"]), f["high"])
        up, down = F.least(f["high"] - mode, f["reach"]), F.least(mode - f["low"], f["reach"])
        one = F.lit(1).cast("long")
        steps = F.concat(
            F.sequence(F.lit(0).cast("long"), up),
            F.when(down > 0, F.sequence(-one, -down, -one)).otherwise(F.array().cast("array<bigint>")),
        )

        def ratio(k: Column) -> Column:
            """Probability of k + 1 over that of k."""
            return wide(good - k) * wide(drawn - k) / (wide(k + 1) * wide(total - good - drawn + k + 1))

        def weight(previous: Column, mode: Column, step: Column) -> Column:
            k = mode + step
            return (
                F.when(step == 0, F.lit(1.0))
                .when(step > 0, previous * ratio(k - 1))
                .otherwise(F.when(step == -1, F.lit(1.0)).otherwise(previous) / ratio(k))
            )

        def walk(m: Column) -> Column:
            start = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"))
            add = lambda acc, step: let(
                weight(acc["w"], m["mode"], step),
                lambda w: F.struct(w.alias("w"), (acc["sum"] + w).alias("sum")),
            )
            goal = uniform * F.aggregate(m["steps"], start, add, lambda acc: acc["sum"])
            seek = lambda goal: F.aggregate(
                m["steps"],
                F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"), m["mode"].alias("k")),
                lambda acc, step: let(
                    weight(acc["w"], m["mode"], step),
                    lambda w: F.struct(
                        w.alias("w"),
                        (acc["sum"] + w).alias("sum"),
                        F.when(acc["sum"] <= goal, m["mode"] + step).otherwise(acc["k"]).alias("k"),
                    ),
                ),
                lambda acc: acc["k"],
            )
            return let(goal, seek)

        return let(F.struct(mode.alias("mode"), steps.alias("steps")), walk)

    return let(frame, pick)


def split_shares(shares: Column, drawn: Column, node: Column, seed: int) -> Column:
    """Split ``shares`` (rows per shard) for a part of ``drawn`` rows: its own rows per shard."""
    zero = F.lit(0).cast("long")
    start = F.struct(
        drawn.alias("drawn"),
        F.aggregate(shares, zero, lambda a, b: a + b).alias("total"),
        F.array().cast("array<bigint>").alias("out"),
    )

    def draw(acc: Column, good: Column) -> Column:
        noise = F.xxhash64(F.lit(seed), node, F.size(acc["out"]))
        uniform = (F.shiftrightunsigned(noise, 11).cast("double") + 0.5) / float(1 << 53)
        count = F.when((good == 0) | (acc["drawn"] == 0), zero).otherwise(
            hypergeometric(good, acc["total"], acc["drawn"], uniform)
        )
        return let(
            count,
            lambda n: F.struct(
                (acc["drawn"] - n).alias("drawn"),
                (acc["total"] - good).alias("total"),
                F.concat(acc["out"], F.array(n)).alias("out"),
            ),
        )

    return F.aggregate(shares, start, draw, lambda acc: acc["out"])


def communication_matrix(block_sizes: DataFrame, levels: int, shard_sizes: list[int], seed: int) -> DataFrame:
    """One row per block: ``_block`` and ``_shares``, its exact number of rows for each shard.

    ``block_sizes`` has ``_block`` (0 to 2**levels - 1) and ``_n``.  All blocks
    start as one node that owns every shard in full.  Each level halves the
    nodes and draws what the first half sends; the second half sends the rest.
    """
    spark = block_sizes.sparkSession
    every = spark.range(1 << levels).select(F.col("id").alias("_block"))
    sizes = every.join(block_sizes, "_block", "left").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_block", F.coalesce("_n", F.lit(0)).alias("n")))), lambda b: b["n"]
        ).alias("_sizes")
    )
    nodes = sizes.select(
        F.lit(0).cast("long").alias("_block"),
        "_sizes",
        F.array(*(F.lit(n).cast("long") for n in shard_sizes)).alias("_shares"),
    )
    for level in range(levels):
        half = 1 << (levels - level - 1)
        first = F.slice("_sizes", 1, half)
        drawn = F.aggregate(first, F.lit(0).cast("long"), lambda a, b: a + b)
        node = F.concat_ws("/", F.lit(level).cast("string"), F.col("_block").cast("string"))
        nodes = nodes.withColumn("_first", split_shares(F.col("_shares"), drawn, node, seed))
        rest = F.zip_with("_shares", "_first", lambda a, b: a - b)
        nodes = nodes.select(
            F.inline(
                F.array(
                    F.struct(F.col("_block"), first.alias("_sizes"), F.col("_first").alias("_shares")),
                    F.struct(
                        (F.col("_block") + half).alias("_block"),
                        F.slice("_sizes", half + 1, half).alias("_sizes"),
                        rest.alias("_shares"),
                    ),
                )
            )
        )
        if level == 7:
            nodes = nodes.repartition("_block")
    return nodes.select("_block", "_shares")


def shard(
    rows: DataFrame, n_shards: int, seed: int = 17, id_column: str = "doc_id", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most, and every arrangement is equally
    likely.  The result depends on the ids and the seed alone, so a task that is
    run again places its rows as before.  Ids should be unique; rows that share
    an id, or have none, lie in the same block and are still placed one by one.
    Input columns called ``shard`` or ``slot`` are replaced.  All rows move
    twice, so give the columns that are needed.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    levels = max(0, (total // rows_per_block).bit_length())
    shard_sizes = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]

    place = F.xxhash64(F.lit(seed), F.lit("block"), F.col(id_column))
    block = F.shiftrightunsigned(place, 64 - levels) if levels else F.lit(0).cast("long")
    blocked = rows.withColumn("_block", block)
    matrix = communication_matrix(
        blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n")), levels, shard_sizes, seed
    )
    local = Window.partitionBy("_block").orderBy(
        F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_column)), *(F.col(c) for c in rows.columns)
    )
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(n_shards)),
        lambda i: F.aggregate(F.slice("_shares", F.lit(1), i), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    sent = (
        blocked.withColumn("_place", F.row_number().over(local) - 1)
        .join(matrix.select("_block", ends.alias("_ends")), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_place"))))
        .withColumn("_key", F.xxhash64(F.lit(seed), F.lit("slot"), F.col(id_column)))
        .drop("_block", "_place", "_ends")
    )
    return ranked(stored(sent, "sharding"), "shard", "_key", "slot", total).drop("_key")
