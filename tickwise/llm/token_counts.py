"""Token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tokenizers_io import built, shipped, tokenizer_path
from tickwise.llm.word_ids import WordIds

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 512

# No token, special string or composed character reaches across ASCII white
# space, and digits are always tokens of their own.
STABLE = re.compile(r"[ \t\n\r]|(?=[0-9])(?<![\d'])")


def spans(tokenizer, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
    """(id, first, past) of the tokens of ``text[start:end]``, with offsets into ``text``."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(i, a + start, b + start) for i, (a, b) in zip(found.ids, found.offsets, strict=True)]


def splice_point(text: str, low: int, high: int, left: list, right: list) -> int | None:
    """A place in ``text[low:high]`` from which ``right`` may take over from ``left``.

    It lies between two stable boundaries where both encodings hold the same
    tokens, so that neither chunk's end can have changed what is next to it.
    """
    places = [m.start() for m in STABLE.finditer(text, low + 1, high - 1)]
    if len(places) < 2:
        return None
    first, last = places[0], places[-1]
    inside = lambda tokens: [t for t in tokens if t[1] >= first and t[2] <= last]
    return first if inside(left) == inside(right) and inside(left) else None


def encode_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[list[int]]:
    """The ids of ``text`` in order, a chunk at a time.

    Each chunk starts ``overlap`` characters before the end of the one before.
    If their tokens don't meet at a stable boundary, the overlap is doubled by
    lengthening the earlier chunk.  A text without any such boundary ends up as
    one chunk.
    """
    start, end = 0, min(chunk, len(text))
    left = spans(tokenizer, text, start, end)
    begin, width = 0, overlap
    while end < len(text):
        low = end - width
        next_end = min(len(text), low + max(chunk, 2 * width))
        right = spans(tokenizer, text, low, next_end)
        cut = splice_point(text, low, end, left, right)
        if cut is None:
            end = min(len(text), end + width)
            width *= 2
            left = spans(tokenizer, text, start, end)
            continue
        yield [i for i, a, b in left if a >= begin and b <= cut]
        start, end, begin, width = low, next_end, cut, overlap
        left = right
    yield [i for i, a, b in left if a >= begin]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokens per document: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts are those of the tokenizers library without added special tokens;
    special strings in a text are handled as the library does by default.  A
    null text counts as empty and gives 0; repeated rows are counted one by one,
    other columns are ignored.  Short texts are looked up word by word, those
    of more than ``chunk_chars`` bytes are encoded in overlapping chunks, so a
    worker holds the tokens of one chunk at most.
    """
    shared = shipped(docs.sparkSession, tokenizer_file or tokenizer_path("word_bpe_49k.json"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = built(shared, WordIds)

        def tokens(text: pa.StringScalar) -> int:
            data = text.as_buffer()
            if len(data) <= chunk_chars:
                return len(words.encode(data.to_pybytes())) // 4
            return sum(map(len, encode_long(words.tokenizer, text.as_py(), chunk_chars)))

        for batch in batches:
            counts = [tokens(text) for text in batch.column(1)]
            n_bytes = pc.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, pa.array(counts, pa.int64())], [id_column, "n_bytes", "n_tokens"]
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("_text")).mapInArrow(
        count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long"
    )
