"""Prefix tree of conversations: what a cache of shared beginnings would save.

Each turn becomes a code of fixed width, so a conversation is one string, and
sorting the strings puts everything that begins alike side by side.  Equal
conversations are merged, and the sorted rest is cut into shards of even size,
however popular a beginning is.  A shard packs its part of the tree into a
double array: over dense ids of its turns, the child of the node at slot s by
turn t lies at BASE[s] + t, where CHECK names s.  Only the nodes above a cut are
shared between shards; their counts are added up across all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.scratch import stored

CODE = 40
SHARD_SEQUENCES = 20_000
IDS_PER_CHUNK = 4096
TRIES = 32
FREE = -1

SEQUENCES = "path string, n long, conv_id long, ends_sha256 string"
NODES = (
    "shared boolean, node_key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class DoubleArray:
    """A trie in two arrays; slot 0 is the root."""

    def __init__(self):
        self.base, self.check, self.next_free, self.end = [0], [0], [1], 1

    def free_from(self, slot: int) -> int:
        """The first free slot from ``slot`` on."""
        self.reach(slot)
        while self.next_free[slot] != slot:
            onward = self.next_free[slot]
            self.reach(onward)
            self.next_free[slot] = slot = self.next_free[onward]
            self.reach(slot)
        return slot

    def reach(self, slot: int) -> None:
        """Make the arrays long enough to hold ``slot``."""
        size = len(self.check)
        if slot >= size:
            more = max(slot + 1 - size, size)
            self.base += [0] * more
            self.check += [FREE] * more
            self.next_free += range(size, size + more)

    def add_children(self, parent: int, turns: list[int]) -> list[int]:
        """Slots for the children by ``turns``, which are sorted: the first place where all of them are free.

        After some tries they go behind everything else.
        """
        slot = self.free_from(turns[0] + 1)
        for _ in range(TRIES):
            base = slot - turns[0]
            self.reach(base + turns[-1])
            if all(self.check[base + t] == FREE for t in turns):
                break
            slot = self.free_from(slot + 1)
        else:
            base = max(1, self.end - turns[0])
            self.reach(base + turns[-1])
        self.base[parent] = base
        slots = [base + t for t in turns]
        for slot in slots:
            self.check[slot], self.next_free[slot] = parent, slot + 1
        self.end = max(self.end, slots[-1] + 1)
        return slots

    def child(self, parent: int, turn: int) -> int | None:
        slot = self.base[parent] + turn
        return slot if 0 < slot < len(self.check) and self.check[slot] == parent else None

    def walk(self, turns: list[int]) -> list[int]:
        """The slots from the root along ``turns``, as far as the tree goes."""
        slots = [0]
        for turn in turns:
            slot = self.child(slots[-1], turn)
            if slot is None:
                break
            slots.append(slot)
        return slots


def pack_trie(rows: list[list[int]]) -> DoubleArray:
    """The trie of sorted rows of turn ids."""
    trie, open_nodes = DoubleArray(), [(0, 0, len(rows), 0)]
    while open_nodes:
        parent, low, high, depth = open_nodes.pop()
        low += low < high and len(rows[low]) == depth
        if low == high:
            continue
        turns, starts = [], []
        for at in range(low, high):
            turn = rows[at][depth]
            if not turns or turn != turns[-1]:
                turns.append(turn)
                starts.append(at)
        slots = trie.add_children(parent, turns)
        open_nodes += zip(slots, starts, [*starts[1:], high], [depth + 1] * len(slots), strict=True)
    return trie


def prefix_keys(path: str, depth: int) -> list[str]:
    """A key for each of the path's first nodes, the root included."""
    so_far = hashlib.sha256()
    keys = [so_far.hexdigest()]
    for at in range(0, CODE * depth, CODE):
        so_far.update(path[at : at + CODE].encode())
        keys.append(so_far.hexdigest())
    return keys


def shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard; those that other shards have too come with this shard's part of the counts.

    Rows with a ``side`` are the neighbours in sorted order, last of the shard
    before (-1) and first of the shard after (1).  A node that begins the one
    before has been counted there already.
    """
    table = table.sort_by("path")
    paths, side = table.column("path").to_pylist(), table.column("side").to_pylist()
    codes = np.frombuffer("".join(paths).encode(), f"S{CODE}")
    distinct, dense = np.unique(codes, return_inverse=True)
    ends = np.cumsum([len(p) // CODE for p in paths]).tolist()
    dense = dense.tolist()
    every = [dense[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    words = [int(code[-8:], 16) for code in distinct.tolist()]
    own = [i for i, s in enumerate(side) if s == 0]
    trie = pack_trie([every[i] for i in own])

    before = [trie.walk(every[i]) for i, s in enumerate(side) if s < 0]
    after = [trie.walk(every[i]) for i, s in enumerate(side) if s > 0]
    counted, continued = {slot for walk in before for slot in walk}, {slot for walk in after for slot in walk}
    shared = counted | continued | {0}
    keys = {}
    for i, s in enumerate(side):
        if s:
            walk = trie.walk(every[i])
            keys |= zip(walk, prefix_keys(paths[i], len(walk) - 1), strict=True)
    keys[0] = prefix_keys("", 0)[0]

    size = len(trie.check)
    n, first, depths, turn_words, last = [0] * size, [None] * size, [0] * size, [0] * size, {}
    rows = zip(table.column("n").to_pylist(), table.column("conv_id").to_pylist(), table.column("ends_sha256").to_pylist(), strict=True)
    for i, (count, conv_id, digest) in enumerate(rows):
        if side[i]:
            continue
        walk = trie.walk(every[i])
        for depth, slot in enumerate(walk):
            n[slot] += count
            if first[slot] is None or conv_id < first[slot]:
                first[slot] = conv_id
            depths[slot] = depth
            if depth:
                turn_words[slot] = words[every[i][depth - 1]]
        last[walk[-1]] = digest

    nodes = sorted((s for s in range(size) if first[s] is not None), key=lambda s: -depths[s])
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for slot in nodes:
        new = slot not in counted
        saved[slot] += (n[slot] - new) * turn_words[slot]
        if not leaves[slot] and not children[slot] and slot not in continued and slot in last:
            leaves[slot] = 1
        if slot:
            parent = trie.check[slot]
            children[parent] += new
            leaves[parent] += leaves[slot]
            saved[parent] += saved[slot]
    parents = [trie.check[s] if s else None for s in nodes]
    columns = [
        [s in shared for s in nodes],
        [keys.get(s) if s in shared else None for s in nodes],
        [keys[p] if p in shared else None for p in parents],
        [first[s] for s in nodes],
        [depths[s] for s in nodes],
        [None if p is None or p in shared else first[p] for p in parents],
        *([values[s] for s in nodes] for values in (n, children, leaves, saved)),
        [last.get(s) for s in nodes],
    ]
    names = [field.split()[0] for field in NODES.split(", ")]
    types = [pa.bool_(), pa.string(), pa.string(), *[pa.int64()] * 7, pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted chunks of ids, which are hashed one after another."""
    done: list[tuple] = []
    path, n, first, digest = None, 0, None, hashlib.sha256()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        names = ["path", "n", "conv_id", "ends_sha256"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if n:
                    done.append((path, n, first, digest.hexdigest()))
                path, n, first, digest = row["path"], 0, row["conv_id"], hashlib.sha256()
            digest.update(("," * (n > 0) + row["ids"]).encode())
            n += row["n"]
        if len(done) > 5000:
            yield batch_of(done)
            done = []
    if n:
        done.append((path, n, first, digest.hexdigest()))
    if done:
        yield batch_of(done)


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct conversation once, as the string of its turns' codes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    code = F.concat(F.substring(F.sha2(content.cast("binary"), 256), 1, CODE - 8), F.lpad(F.hex(words), 8, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", code.alias("code"))))
    paths = turns.groupBy("conv_id").agg(F.array_join(F.transform(ordered, lambda t: t["code"]), "").alias("path"))
    every = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    chunks = every.groupBy(F.coalesce("path", F.lit("")).alias("path"), F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    by_path = chunks.repartition(F.xxhash64("path")).sortWithinPartitions("path", "chunk")
    return by_path.mapInArrow(hash_ends, SEQUENCES)


def cut_into_shards(distinct: DataFrame, shard_sequences: int) -> DataFrame:
    """The sorted sequences by ``shard``, each shard with its neighbours' nearest ones."""
    n_shards = max(1, distinct.count() // shard_sequences)
    ranged = distinct.repartitionByRange(n_shards, "path").select(F.spark_partition_id().alias("shard"), "*", F.lit(0).alias("side"))
    shards = stored(ranged, "trie-shards")
    bounds = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    in_order = Window.orderBy("shard")  # one row per shard
    sides = bounds.select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    nearest = sides.select("shard", F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after")).alias("side", "path"))
    return shards.unionByName(nearest.where("path is not null"), allowMissingColumns=True)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns count in
    the order of ``turn``, nulls first.  ``conversations`` may list more ids:
    those without turns consist of the empty beginning.

    A node has ``conv_id`` (the smallest of those that begin so), ``depth``
    (turns), ``parent_conv_id`` (null at the top), ``n_convs``, ``n_children``,
    ``n_leaves`` (ends of the tree below it or at it), ``saved_tokens`` (words
    of its last turn and of all turns below it, each counted for every
    conversation but the first) and ``ends_sha256`` (a hash of the sorted ids
    that end there).

    A null role or text counts as empty.  Turns of equal number are put in an
    order of their own, repeated rows are turns of their own, rows without a
    ``conv_id`` are left out, and other columns are ignored.  Without
    conversations there are no nodes.  The codes of one conversation's turns,
    40 bytes each, must fit into memory.
    """
    known = turns.where("conv_id is not null")
    ids = known if conversations is None else conversations.where("conv_id is not null")
    distinct = stored(sequences(known, ids), "trie-sequences")
    shards = cut_into_shards(distinct, shard_sequences)
    nodes = stored(shards.groupBy("shard").applyInArrow(shard_nodes, NODES), "trie-nodes")
    upper = nodes.where("shared").groupBy("node_key").agg(
        F.first("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    lower = nodes.where("not shared")
    below = lower.where("parent_key is not null").unionByName(upper, allowMissingColumns=True).drop("parent_conv_id")
    parents = upper.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    everything = lower.where("parent_key is null").unionByName(below.join(parents, "parent_key", "left"))
    return everything.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
