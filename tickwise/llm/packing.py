"""Pack documents into training sequences by cutting-stock column generation.

Only a histogram of piece lengths reaches the driver: at most ``CLASSES``
numbers, however large the corpus is.  A linear program over patterns (how many
pieces of each length class share a sequence) is solved by column generation:
its dual prices go into a knapsack, whose best filling is the next pattern.
Rounded patterns say which ranks of each class go to which sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.ranking import ranked
from tickwise.llm.scratch import stored
from tickwise.llm.tokenizers_io import built, shipped, tokenizer_path
from tickwise.llm.word_ids import WordIds

SEQUENCE_TOKENS = 4096
CLASSES = 256
END_ID = 2

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, close it with ``end_id`` and cut it every ``capacity`` ids.

    One row per piece: ``piece_key``, unique once the rows are stored, the id
    column, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and ``ids``.
    A null or empty text is one piece that holds ``end_id`` alone.
    """
    shared = shipped(docs.sparkSession, tokenizer_file or tokenizer_path("word_bpe_49k.json"))
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = built(shared, WordIds)
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py()) + closing
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    rows.append((row, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
                    parts.append(part)
            table = np.array(rows, "int64").reshape(-1, 5)
            ends = np.concatenate([[0], np.cumsum(table[:, 2])]).astype("int32")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), *(pa.array(table[:, i]) for i in range(1, 5)), ids],
                [id_column, "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(text_column, F.lit("")).cast("binary").alias("_text")
    pieces = docs.select(id_column, text).mapInArrow(cut, f"`{id_column}` {id_type}, {PIECES}, ids array<int>")
    return pieces.select(F.monotonically_increasing_id().alias("piece_key"), "*")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the filling of ``capacity`` with the highest total price."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if n:
            totals = worth[room - sizes[:n]] + prices[:n]
            k = int(totals.argmax())
            if totals[k] > worth[room] + 1e-12:
                worth[room], choice[room] = totals[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(worth[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """The patterns (as columns) and how often each is used, within ``gap`` of the fewest sequences.

    Revised simplex: the basis starts with one pattern per size; a knapsack over
    the dual prices finds the column to enter.  Its value, and the total length,
    bound how far the current solution is from the optimum.
    """
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    least = float(sizes @ demand) / capacity
    for turn in range(1, 50 * len(sizes) + 100):
        used, prices = inverse @ demand, inverse.sum(axis=0)
        if used.sum() <= least * (1 + gap):
            break
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaving = int(ratios.argmin())
        basis[:, leaving] = pattern
        if turn % 100:
            row = inverse[leaving] / step[leaving]
            inverse -= np.outer(step, row)
            inverse[leaving] = row
        else:
            inverse = np.linalg.inv(basis)  # rounding errors add up
    return basis, np.maximum(np.linalg.solve(basis, demand), 0)


def fill_first_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns for the few pieces that whole patterns leave over, largest pieces first."""
    patterns = []
    left = left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), "int64"), capacity
        for k in range(len(sizes) - 1, -1, -1):
            n = min(int(left[k]), room // int(sizes[k]))
            pattern[k] += n
            left[k] -= n
            room -= n * int(sizes[k])
        patterns.append(pattern)
    return patterns


def plan_sequences(histogram: dict[int, int], capacity: int = CLASSES) -> list[tuple[int, int, int, int]]:
    """Which ranks of each length class go to which sequences.

    Returns (class, first rank, first sequence, pieces per sequence), sorted;
    from the first rank on, that many pieces go to each following sequence.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes], "int64")
    patterns, used = solve_patterns(sizes, demand.astype(float), capacity)
    whole = [(patterns[:, j].round().astype("int64"), int(np.floor(used[j] + 1e-6))) for j in range(len(sizes))]
    left, given = demand.copy(), np.zeros(len(sizes), "int64")
    chosen = []
    for pattern, times in whole:
        fits = [left[k] // pattern[k] for k in np.flatnonzero(pattern)]
        times = min(times, *fits)
        if times:
            chosen.append((pattern, int(times)))
            left -= pattern * times
    chosen += [(pattern, 1) for pattern in fill_first_fit(sizes, left, capacity)]
    plan, sequence = [], 0
    for pattern, times in chosen:
        for k in np.flatnonzero(pattern):
            plan.append((int(sizes[k]), int(given[k]), sequence, int(pattern[k])))
            given[k] += pattern[k] * times
        sequence += times
    return sorted(plan)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``piece_key``, ``sequence_id`` and ``offset`` of every piece.

    ``pieces`` has a unique ``piece_key`` and ``length`` (1 to ``capacity``);
    it is read several times and should come from files.  Lengths are grouped
    into ``CLASSES`` classes, rounded up.  Offsets in a sequence are gapless
    from 0; no sequence exceeds ``capacity``.
    """
    unit = -(-capacity // CLASSES)
    keyed = pieces.select(
        "piece_key", "length", F.ceil(F.col("length") / unit).cast("int").alias("_class"), F.xxhash64("piece_key").alias("_key")
    )
    histogram = {r["_class"]: r["count"] for r in keyed.groupBy("_class").count().collect()}
    table = np.array(plan_sequences(histogram, capacity // unit), "int64").reshape(-1, 4)
    # A class and a rank make one sortable number; ranks stay below 2**48.
    firsts = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, rank = (batch.column(n).to_numpy(zero_copy_only=False).astype("int64") for n in ("_class", "_rank"))
            row = np.searchsorted(firsts, (kind << 48) + rank, "right") - 1
            sequence = table[row, 2] + (rank - table[row, 1]) // table[row, 3]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece_key"), batch.column("length"), pa.array(sequence)], ["piece_key", "length", "sequence_id"]
            )

    places = ranked(keyed, "_class", "_key", "_rank", sum(histogram.values())).select("piece_key", "length", "_class", "_rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece_key").rowsBetween(Window.unboundedPreceding, 0)
    return places.mapInArrow(place, "piece_key long, length long, sequence_id long").select(
        "piece_key", "sequence_id", (F.sum("length").over(before) - F.col("length")).alias("offset")
    )


def with_ids_of(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The stored pieces with their places, which were planned without the ids: these move once."""
    return pieces.join(places, "piece_key").drop("piece_key")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every document into pieces and give each piece, with its ``ids``, its place in a sequence.

    Every id of every document, closing id included, is in exactly one piece.
    Repeated rows are packed one by one, null texts as empty ones; other columns
    are ignored, and an empty table gives an empty result.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, id_column=id_column, text_column=text_column), "packing")
    return with_ids_of(pieces, pack(pieces))


def fingerprint(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32`` computed from the ``ids`` of every piece, and without these."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b].astype("<i4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            at = batch.schema.get_field_index("ids_crc32")
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64())).drop_columns(["ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in packed.schema if f.name != "ids")
    return packed.mapInArrow(digest, schema)
