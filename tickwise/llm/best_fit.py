"""Pack documents into sequences by best fit over counts of lengths.

Best fit puts each piece into the fullest sequence that still has room for it,
longest pieces first.  Pieces of one length are alike, and so are sequences
with the same room, so the driver plans with counts alone: at most one number
per length, however many documents there are.  A document then takes its slot
by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.packing import cut_documents, with_ids_of
from tickwise.llm.ranking import ranked
from tickwise.llm.scratch import stored

SEQUENCE_TOKENS = 2048
END_ID = 0


def plan_best_fit(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Slots for all pieces: (length, first rank, pieces per sequence, first sequence, offset), sorted.

    From the first rank on, that many pieces of the length go side by side into
    each following sequence, from the offset on.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    open_runs: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), fullest first
    begun = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(open_runs, (length,))
            if at < len(open_runs):
                room, first, n = open_runs.pop(at)
            else:
                room, first, n = capacity, begun, -(-left // (capacity // length))
                begun += n
            # The sequence just served is the fullest, so it takes pieces until it has no room for another.
            each = min(room // length, left)
            served = min(n, left // each)
            plan.append((length, rank, each, first, capacity - room))
            rank, left = rank + each * served, left - each * served
            if room > each * length:
                insort(open_runs, (room - each * length, first, served))
            if served < n:
                insort(open_runs, (room, first + served, n - served))
    return sorted(plan)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``piece_key``, ``sequence_id`` and ``offset`` of every piece.

    ``pieces`` has a unique ``piece_key`` and ``length`` (1 to ``capacity``);
    it is read several times and should come from files.
    """
    keyed = pieces.select("piece_key", "length", F.xxhash64("piece_key").alias("_key"))
    histogram = {r["length"]: r["count"] for r in keyed.groupBy("length").count().collect()}
    table = np.array(plan_best_fit(histogram, capacity), "int64").reshape(-1, 5)
    # A length and a rank make one sortable number; ranks stay below 2**48.
    firsts = (table[:, 0] << 48) + table[:, 1]

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, length, rank = (batch.column(n) for n in ("piece_key", "length", "rank"))
            length, rank = length.to_numpy(), rank.to_numpy()
            _, first_rank, each, sequence, offset = table[np.searchsorted(firsts, (length << 48) + rank, "right") - 1].T
            turn = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [key, pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                ["piece_key", "sequence_id", "offset"],
            )

    placed = ranked(keyed, "length", "_key", "rank", sum(histogram.values())).select("piece_key", "length", "rank")
    return placed.mapInArrow(take_slots, "piece_key long, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The token ids of every document and their place in as few sequences as best fit needs.

    Documents end with ``end_id``.  Only those longer than ``capacity`` are cut,
    every ``capacity`` ids.  One row per piece: the id column, ``piece`` (from
    0), ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``ids``,
    ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    A null text counts as empty and becomes a piece of one id.  Repeated rows
    are packed one by one, other columns are ignored, and an empty table gives
    an empty result.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, end_id, id_column, text_column), "best-fit")
    return with_ids_of(pieces, pack(pieces, capacity)).withColumn("piece", (F.col("start") / capacity).cast("int"))
