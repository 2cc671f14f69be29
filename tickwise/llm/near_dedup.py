"""Near duplicates by an LSH forest, confirmed on full shingle sets.

Every distinct shingle set gets a MinHash signature, cut into several trees.
A region is all sets that agree on the beginning of their part of the signature
in one tree.  Within a region, sets with similar signatures are tied into
families; crowded regions are dealt out in pairs of blocks, so that any two of
their sets still meet.  Only families are then compared on their full sets,
block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import Union, connected_components
from tickwise.llm.scratch import stored
from tickwise.llm.shingles import shingle_set

TREE_PLACES = 8
DEPTH = 4
REGION_SETS = 4096
BLOCK_SETS = 256
PERCENT = 85


class Forest:
    """Trees and hash functions that find links at ``percent`` of the union.

    At 85%, 20 trees miss a link about once in 2.5 million times.  Lower
    percentages take as many more trees as keep that chance.
    """

    def __init__(self, percent: int):
        share = percent / 100
        self.percent = percent
        self.trees = round(20 * math.log(1 - 0.85 ** DEPTH) / math.log(1 - share ** DEPTH))
        places = self.trees * TREE_PLACES
        # Signatures of linked sets agree on this share of their places, give or
        # take a deviation; families also hold pairs 4.5 deviations below it.
        self.similar_places = share - 4.5 * math.sqrt(share * (1 - share) / places)
        random = np.random.default_rng(7)
        self.multipliers = random.integers(0, 1 << 31, places, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = random.integers(0, 1 << 32, places, dtype=np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each hash function over the set."""
        lowest = np.full(len(self.multipliers), 0xFFFFFFFF, np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
        for at in range(0, len(values), 512):
            part = values[at : at + 512]
            lowest = np.minimum(lowest, (part * self.multipliers[:, None] ^ self.offsets[:, None]).min(axis=1))
        return lowest

    def prefixes(self, lowest: np.ndarray) -> np.ndarray:
        """A 64-bit label for each tree: equal if the signatures agree on the tree's first places."""
        trees = lowest.reshape(self.trees, -1).astype(np.uint64)
        label = np.arange(1, self.trees + 1, dtype=np.uint64)
        for depth in range(DEPTH):
            label = (label ^ trees[:, depth]) * np.uint64(0x9E3779B97F4A7C15)
            label ^= label >> np.uint64(29)
        return label.view(np.int64)


def sign(forest: Forest, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, content hashes, tree labels and a sketch for every text."""
    import hashlib

    for batch in batches:
        sizes, digests, labels, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_buffer())
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                labels.append(None)
                sketches.append(None)
                continue
            lowest = forest.signature(shingles)
            digests.append(hashlib.blake2b(shingles, digest_size=16).digest())
            labels.append(forest.prefixes(lowest))
            # One byte of each place; other sets share it by chance once in 256 times.
            sketches.append((lowest * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(labels, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
            ],
            ["id", "n_shingles", "digest", "labels", "sketch"],
        )


def regions(sets: DataFrame) -> DataFrame:
    """``region``, ``id`` and ``sketch``: every tree's regions of two sets or more.

    A region of more than ``REGION_SETS`` sets is cut into blocks, and each pair
    of blocks comes as a region of its own.
    """
    placed = sets.select("id", F.explode("labels").alias("region"))
    blocks = placed.groupBy("region").count().where("count > 1")
    blocks = blocks.select("region", F.ceil(F.when(F.col("count") > REGION_SETS, F.col("count") * 2 / REGION_SETS).otherwise(1)).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("id"), "n").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda other: (other != F.col("block")) | (F.col("n") == 1))
    dealt = placed.join(blocks, "region").withColumn("block", block).withColumn("other", F.explode(others))
    pair = F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(F.when(F.col("n") == 1, F.col("region")).otherwise(pair).alias("region"), "id").join(
        sets.select("id", "sketch"), "id"
    )


def groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[bool, pa.Table]]:
    """Runs of equal first column, in pieces of ``limit`` rows at most; the flag marks a run's first piece."""
    held: list[pa.RecordBatch] = []
    rows, key, first = 0, None, True
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and keys[a] != key:
                yield first, pa.Table.from_batches(held)
                held, rows, first = [], 0, True
            elif keys[a] != key:
                first = True
            key = keys[a]
            while a < b:
                n = min(b - a, limit - rows)
                held.append(batch.slice(a, n))
                a, rows = a + n, rows + n
                if rows == limit:
                    yield first, pa.Table.from_batches(held)
                    held, rows, first = [], 0, False
    if held:
        yield first, pa.Table.from_batches(held)


def edge_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def similar_groups(sketches: np.ndarray, similar_places: float) -> np.ndarray:
    """For each sketch, the first one that it can reach over similar sketches."""
    roots = np.arange(len(sketches))
    apart = np.arange(len(sketches))
    while len(apart):
        first, apart = apart[0], apart[1:]
        reached = [first]
        while reached and len(apart):
            near = (sketches[apart] == sketches[reached.pop()]).mean(axis=1) >= similar_places
            reached += apart[near].tolist()
            roots[apart[near]] = first
            apart = apart[~near]
    return roots


def tie_families(forest: Forest, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that tie the sets of a region whose sketches are similar, one per set at most."""
    pairs: list[tuple[int, int]] = []
    for _, table in groups(batches, 1 << 30):
        ids = table.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        if len(ids) == 2:
            if (sketches[0] == sketches[1]).mean() >= forest.similar_places:
                pairs.append((ids[0], ids[1]))
        else:
            roots = similar_groups(sketches, forest.similar_places)
            pairs += [(ids[i], ids[r]) for i, r in enumerate(roots) if i != r]
        if len(pairs) > 20_000:
            yield edge_batch(pairs)
            pairs = []
    if pairs:
        yield edge_batch(pairs)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right."""
    if len(left) == len(right) == 1:
        return np.array([[len(np.intersect1d(left[0], right[0], assume_unique=True))]])
    common = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.float32)
    where = [[(i, np.searchsorted(common, s[np.isin(s, common, assume_unique=True)])) for i, s in enumerate(side)] for side in (left, right)]
    for at in range(0, len(common), 8192):
        width = min(8192, len(common) - at)
        sides = []
        for side in where:
            grid = np.zeros((len(side), width), np.float32)
            for i, places in side:
                a, b = np.searchsorted(places, [at, at + width])
                grid[i, places[a:b] - at] = 1
            sides.append(grid)
        counts += sides[0] @ sides[1].T
    return counts.astype(np.int64)


def confirm_links(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between sets that are similar enough in full, thinned to one per set and pair of blocks."""
    for _, table in groups(batches, 1 << 30):
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        order = np.argsort(side, kind="stable")
        ids, side = ids[order], side[order]
        sets = [shingle_set(table.column("text")[int(i)].as_buffer()) for i in order]
        half = int(np.searchsorted(side, 1))
        rows, columns = (slice(0, half), slice(half, None)) if half < len(ids) else (slice(0, half), slice(0, half))
        if len(ids) == 2 and half == 2:
            rows, columns = slice(0, 1), slice(1, 2)
        left, right = sets[rows], sets[columns]
        if not left or not right:
            continue
        both = shared_counts(left, right)
        sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
        linked = Union(len(ids))
        for i, j in np.argwhere(100 * both >= percent * (sizes - both)):
            linked.join(int(i), int(j) + (columns.start or 0))
        pairs = [(ids[i], ids[linked.find(i)]) for i in range(len(ids)) if linked.find(i) != i]
        if pairs:
            yield edge_batch(pairs)


def compare_families(texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Confirmed links inside families: every pair of blocks of a family is one small group."""
    blocks = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("n"))
    placed = families.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "n").cast("int"))
    dealt = (
        placed.hint("merge").join(texts, F.col("node") == F.col("id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select(
            F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
            "id",
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "text",
        )
    )
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = dealt.repartition(parts, "group").sortWithinPartitions("group")
    return grouped.mapInArrow(partial(confirm_links, percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Texts are read as words between ASCII white space, with A-Z in lower case.
    Two documents are linked if their sets of 5-word shingles share at least
    ``percent`` per cent of their union; a text with fewer words has one shingle, a null text or one
    without words has none and is linked with nothing.  ``component_id`` is the
    smallest id that can be reached over links, and that document is kept.

    Ids are unique integers; rows without one are left out, and other columns
    are ignored.  Documents with the same set are one node of the graph, so any
    number of copies costs one comparison.  Families of distinct but similar
    texts are compared in blocks, which takes time with the square of a family.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).cast("binary").alias("text")
    )
    forest = Forest(percent)
    signature = "id long, n_shingles long, digest binary, labels array<long>, sketch binary"
    signed = stored(texts.mapInArrow(partial(sign, forest), signature), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    nodes = stored(signed.select("id", "n_shingles", "digest").join(classes, "digest", "left").drop("digest"), "classes")
    firsts = nodes.where("id = first").select("id")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_regions = regions(signed.select("id", "labels", "sketch").join(firsts, "id"))
    ties = in_regions.select("region", "id", "sketch").repartition(parts, "region").sortWithinPartitions("region", "id")
    families = connected_components(ties.mapInArrow(partial(tie_families, forest), "a long, b long"))
    components = connected_components(compare_families(texts, families, percent))
    return (
        nodes.join(components.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("root", "first", "id").alias("component_id"))
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
    )
