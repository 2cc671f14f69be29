"""Remove long passages that occur more than once, by a sparse suffix sort.

A string of a given length is repeated if another suffix of the corpus starts
with it.  Sorting every suffix is out of reach, so suffixes are sampled by
their content: of all seeds in a string, each a quarter of its length, the one
with the lowest hash is its anchor.  Equal strings have their anchors at the
same place, and an anchor stands for many strings in a row, its context: about
150 for strings of 400 bytes.

Anchors whose seed occurs once need no more work, and those whose contexts are
all equal are repeated in full.  Only the rest, at the ends of passages, is
sorted: a mergesort of the strings in each group, which compares two suffixes
by finding their common extension in polynomial prefix hashes by binary search.
Neighbours that agree on the whole length are checked byte by byte.

Passages can be measured in words as well.  Each word then becomes a 32-bit
code, and the same search runs over codes in place of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.near_dedup import groups
from tickwise.llm.scratch import stored
from tickwise.llm.shingles import POWERS, U64, find_words, mix

LENGTH = 400
BLOCK = 1 << 16
SORTED_CONTEXTS = 2_000
SORTED_SYMBOLS = 1 << 20
PLACE = U64((1 << 20) - 1)
BYTE_VALUES = np.random.default_rng(99).integers(1, 1 << 63, 256, dtype=np.uint64)

CONTEXT = "key long, content long, lead int, copies long, data binary"


class PrefixHashes:
    """Hashes of all substrings of ``data``, bytes or codes, from one pass of polynomial prefix sums."""

    def __init__(self, data: np.ndarray):
        self.data = data
        up, self.down = POWERS(len(data) + 1)
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else mix(data + U64(1))
        self.sums = np.concatenate([np.zeros(1, U64), np.cumsum(values * up[:-1])])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    done, lowest = 1, values
    while 2 * done <= width:
        lowest = np.minimum(lowest[:-done], lowest[done:])
        done *= 2
    rest = width - done
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def find_anchors(text: np.ndarray, length: int) -> np.ndarray:
    """Rows of (first, last, at, key, content) that cover all strings of ``length``.

    The strings that start from ``first`` to ``last`` have their anchor at ``at``.
    ``content`` is a cryptographic digest of the context, so equal ones mean equal
    contexts, with their anchors at the same place.
    """
    found, seed = [], length // 4
    for begin in range(0, len(text) - length + 1, BLOCK):
        hashes = PrefixHashes(text[begin : begin + BLOCK + length - 1])
        seeds = np.arange(len(hashes.data) - seed + 1)
        keys = mix(hashes.of(seeds, seed))
        at = (sliding_minimum(keys & ~PLACE | seeds.astype(U64), length - seed + 1) & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        last = np.concatenate([first[1:] - 1, [len(at) - 1]])
        at = at[first]
        block, size = memoryview(hashes.data.tobytes()), text.itemsize
        spans = zip((size * first).tolist(), (size * (last + length)).tolist(), strict=True)
        digests = b"".join(blake2b(block[a:b], digest_size=8).digest() for a, b in spans)
        content = np.frombuffer(digests, U64) ^ mix((at - first).astype(U64))
        found.append(np.stack([first + begin, last + begin, at + begin, keys[at].view(np.int64), content.view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def symbols(text: pa.Buffer, kind: str) -> np.ndarray:
    """What a text is measured in: its bytes (``u1``), or a code for each of its words (``<u4``)."""
    return np.frombuffer(text, np.uint8) if kind == "u1" else find_words(text)[2].astype(kind)


def anchor_rows(length: int, kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "first", "last", "at", "key", "content"]
    for batch in batches:
        ids, tables, rows = batch.column(0).to_numpy(), [], 0
        for i, text in enumerate(batch.column(1)):
            table = find_anchors(symbols(text.as_buffer(), kind), length)
            if len(table):
                tables.append(np.column_stack([np.full(len(table), ids[i]), table]))
                rows += len(table)
            if rows > 50_000 or (tables and i == len(ids) - 1):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(tables).T], names)
                tables, rows = [], 0


def merge_sort(hashes: PrefixHashes, start: np.ndarray, segment: np.ndarray, most: int) -> np.ndarray:
    """Order the suffixes at ``start`` by ``most`` bytes inside each segment (sorted numbers); returns the permutation.

    Runs double in length.  Every suffix finds its new place by a binary search
    in the run beside its own, and all of them search at once.
    """
    n = len(start)
    origin = np.searchsorted(segment, segment, "left")
    size = np.searchsorted(segment, segment, "right") - origin
    inside, order, width = np.arange(n) - origin, np.arange(n), 1
    while n and width < size.max():
        right = inside // width % 2
        beside = (inside // width + 1 - 2 * right) * width
        length = np.clip(size - beside, 0, width)
        low, high = np.zeros(n, np.int64), length.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            mine, other = start[order[open_]], start[order[origin[open_] + beside[open_] + middle]]
            common = hashes.common(mine, other, most)
            within = np.minimum(common, most - 1)
            a, b = hashes.data[mine + within], hashes.data[other + within]
            # Equal suffixes keep their order: those of the left run go first.
            after = np.where(common == most, right[open_] == 1, b < a)
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        place = origin + inside - inside % width - right * width + inside % width + low
        order[place] = order.copy()
        width *= 2
    return order


def repeated_strings(
    data: np.ndarray, begin: np.ndarray, n: np.ndarray, lead: np.ndarray, group: np.ndarray, length: int
) -> np.ndarray:
    """Which strings of each context also start another suffix of their group.

    Context i holds ``n[i]`` strings from ``begin[i]`` on.  Returns one flag per
    string, context after context.  Only strings with the anchor at the same
    place can be equal, so each such place is a segment of its own.
    """
    context = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(context)) - np.repeat(np.cumsum(n) - n, n)
    segment = group[context] << 10 | (lead[context] - within)
    by_segment = np.argsort(segment, kind="stable")
    ordered = segment[by_segment]
    same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    by_segment = by_segment[same[1:] | same[:-1]]
    start, segment = (begin[context] + within)[by_segment], segment[by_segment]
    flags = np.zeros(len(context), bool)
    if len(start):
        hashes = PrefixHashes(data)
        order = merge_sort(hashes, start, segment, length)
        a, b = start[order[:-1]], start[order[1:]]
        near = np.flatnonzero((segment[1:] == segment[:-1]) & (hashes.of(a, length) == hashes.of(b, length)))
        for at in range(0, len(near), 4096):
            pair = near[at : at + 4096]
            strings = np.lib.stride_tricks.sliding_window_view(data, length)
            true = pair[(strings[a[pair]] == strings[b[pair]]).all(axis=1)]
            flags[by_segment[order[true]]] = flags[by_segment[order[true + 1]]] = True
    return flags


def sort_contexts(length: int, kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated stretches of each context, as (key, content, start, end) from the context's first place.

    Several groups are sorted at once, until their contexts hold ``SORTED_SYMBOLS`` bytes or codes.
    """
    held: list[pa.Table] = []
    size = 0

    def flush() -> pa.RecordBatch:
        table = pa.concat_tables(held).combine_chunks()
        parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column("data").combine_chunks()]
        lengths = np.array([len(p) for p in parts])
        begin, n = np.cumsum(lengths) - lengths, lengths - length + 1
        keys = table.column("key").to_numpy()
        group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])]).astype(np.int64)
        flags = repeated_strings(np.concatenate(parts), begin, n, table.column("lead").to_numpy().astype(np.int64), group, length)
        flags |= np.repeat(table.column("copies").to_numpy() > 1, n)
        owner = np.repeat(np.arange(len(n)), n)
        border = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
        padded = np.concatenate([[False], flags, [False]])
        opens = np.flatnonzero(flags & (~padded[:-2] | border[:-1]))
        closes = np.flatnonzero(flags & (~padded[2:] | border[1:]))
        base = (np.cumsum(n) - n)[owner[opens]]
        rows = pa.array(owner[opens])
        return pa.RecordBatch.from_arrays(
            [
                table.column("key").combine_chunks().take(rows), table.column("content").combine_chunks().take(rows),
                pa.array(opens - base), pa.array(closes - base + length),
            ],
            ["key", "content", "start", "end"],
        )

    for _, table in groups(batches, 1 << 30):
        held.append(table)
        size += pc.sum(pc.binary_length(table.column("data"))).as_py() // np.dtype(kind).itemsize
        if size >= SORTED_SYMBOLS:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def list_strings(length: int, kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with two hashes for every string of every context."""
    names = ["key", "content", "copies", "start", "low", "high"]
    for batch in batches:
        for i in range(batch.num_rows):
            data = np.frombuffer(batch.column("data")[i].as_buffer(), kind)
            start = np.arange(len(data) - length + 1)
            half = length // 2
            hashes = PrefixHashes(data)
            labels = [mix(hashes.of(start, half)).view(np.int64), mix(hashes.of(start + half, length - half)).view(np.int64)]
            fixed = [np.full(len(start), batch.column(c)[i].as_py()) for c in names[:3]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*fixed, start, *labels)], names)


def cut_contexts(length: int, kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes or codes of the wanted contexts of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            text, wanted = symbols(batch.column("text")[i].as_buffer(), kind), batch.column("wanted")[i].as_py()
            columns = [[w[c] for w in wanted] for c in ("key", "content", "lead", "copies")]
            data = [text[w["first"] : w["last"] + length].tobytes() for w in wanted]
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip([*columns, data], types, strict=True)], ["key", "content", "lead", "copies", "data"]
            )


def resolve(texts: DataFrame, mixed: DataFrame, length: int, kind: str) -> DataFrame:
    """Repeated stretches of the contexts in groups that hold several different ones.

    One copy of each context is read from its text.  Groups of up to
    ``SORTED_CONTEXTS`` contexts are sorted in one task each; larger ones are
    compared string by string, spread over all tasks.
    """
    one = F.struct("id", "first", "last", (F.col("at") - F.col("first")).cast("int").alias("lead"))
    contexts = mixed.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(one).alias("one"))
    wanted = (
        contexts.select("key", "content", "copies", "one.*")
        .groupBy("id").agg(F.collect_list(F.struct("key", "content", "lead", "copies", "first", "last")).alias("wanted"))
    )
    cut = stored(texts.join(wanted, "id").select("text", "wanted").mapInArrow(partial(cut_contexts, length, kind), CONTEXT), "contexts")
    large = cut.groupBy("key").count().where(F.col("count") > SORTED_CONTEXTS).select("key")
    stretch = "key long, content long, start long, end long"
    # Dealt by a hash of the key: by the key itself, Spark might trust the join to have done it.
    small = cut.join(large, "key", "left_anti").repartition(F.xxhash64("key")).sortWithinPartitions("key", "content")
    strings = cut.join(large, "key").select(*cut.columns).mapInArrow(
        partial(list_strings, length, kind), "key long, content long, copies long, start long, low long, high long"
    )
    often = strings.groupBy("low", "high").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    singly = strings.join(often, ["low", "high"]).select("key", "content", "start", (F.col("start") + length).alias("end"))
    return small.mapInArrow(partial(sort_contexts, length, kind), stretch).unionByName(singly)


def byte_stretches(data: pa.Buffer, stretches: list[dict]) -> list[tuple[int, int]]:
    """Sorted (start, end) in bytes; stretches of codes become those of their words."""
    found = [(s["start"], s["end"]) for s in stretches if not s["coded"]]
    if len(found) < len(stretches):
        starts, ends, _ = find_words(data)
        found += [(int(starts[s["start"]]), int(ends[s["end"] - 1])) for s in stretches if s["coded"]]
    return sorted(found)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the union of its stretches from each text."""
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, stretches in zip(batch.column("text"), batch.column("stretches"), strict=True):
            data, pieces, at, gone, n = text.as_buffer(), [], 0, 0, 0
            for start, end in byte_stretches(data, stretches.as_py() or []):
                if start > at or n == 0:
                    pieces.append(data[at:start])
                    n, at = n + 1, start
                gone += max(0, end - at)
                at = max(at, end)
            pieces.append(data[at:])
            removed.append(gone)
            runs.append(n)
            kept.append(b"".join(pieces))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pc.binary_length(batch.column("text")).cast(pa.int64()),
                pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()),
            ],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
        )


def cut_to_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, without characters that a cut went through."""
    for batch in cut_out(batches):
        texts = [data.as_buffer().to_pybytes().decode(errors="ignore") for data in batch.column("kept_bytes")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", words: int | None = None) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and ``n_chars``, if there is one, counted anew.

    As in ``remove_repeats``, ids are unique integers, and rows without one are left out.
    """
    left = with_stretches(docs, id_column, "text", LENGTH, words).mapInArrow(cut_to_text, "id long, text string")
    joined = docs.drop("text").join(left.withColumnRenamed("id", id_column), id_column)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def repeated_stretches(texts: DataFrame, length: int, kind: str = "u1") -> DataFrame:
    """``id``, ``start`` and ``end`` of stretches that cover every repeated string of ``length``.

    ``kind`` is what they are measured in, as in ``symbols``.
    """
    anchors = stored(
        texts.where(F.octet_length("text") >= length)
        .mapInArrow(partial(anchor_rows, length, kind), "id long, first long, last long, at long, key long, content long"),
        "anchors",
    )
    seeds = (
        anchors.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("n > 1").drop("n")
    )
    repeated = stored(anchors.join(seeds, "key"), "repeated")
    mixed = repeated.where("mixed")
    shift = lambda c: (F.col("first") + F.col(c)).alias(c)
    stretches: list[Column] = ["id", shift("start"), shift("end")]
    return (
        repeated.where("not mixed").select("id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
        .unionByName(mixed.join(stored(resolve(texts, mixed, length, kind), "stretches"), ["key", "content"]).select(*stretches))
    )


def with_stretches(docs: DataFrame, id_column: str, text_column: str, length: int, words: int | None) -> DataFrame:
    """``id``, ``text`` as bytes and the repeated ``stretches`` of every document."""
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).cast("binary").alias("text")
    )
    found = repeated_stretches(texts, length).withColumn("coded", F.lit(False))
    if words:
        found = found.unionByName(repeated_stretches(texts, words, "<u4").withColumn("coded", F.lit(True)))
    found = found.groupBy("id").agg(F.collect_list(F.struct("start", "end", "coded")).alias("stretches"))
    return texts.join(found, "id", "left")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, words: int | None = None
) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start anywhere else.

    With ``words``, runs of that many words that occur again go too, however
    short they are in bytes.  Words stand between ASCII white space, of which
    the amount and kind don't count, and A-Z equal a-z.

    All copies of a repeated string go, also those in the same document, and
    matches never cross documents.  Returns the id column, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_bytes``; a cut may fall
    inside a character.  A null text counts as empty, shorter texts stay whole.
    Ids are unique integers; rows without one are left out, and other columns
    are ignored.
    """
    stretches = with_stretches(docs, id_column, text_column, length, words)
    return stretches.mapInArrow(
        cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    ).withColumnRenamed("id", id_column)
