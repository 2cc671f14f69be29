"""Byte-level BPE: texts to ids and back, from a file of ranked byte strings."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tokenizers_io import built, shipped, small_slices, tokenizer_path

# Splits a text before merging: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class ByteBpe:
    """The tokenizers library set up from ranks, with the table to turn ids back into bytes."""

    def __init__(self, file: bytes):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        letters = byte_characters()
        written = {token: "".join(letters[b] for b in token) for token in ranks}
        merges = []
        for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
            # Any two known pieces that make up a token may merge into it.
            pairs = [(token[:i], token[i:]) for i in range(1, len(token))]
            merges += [(written[a], written[b]) for a, b in pairs if a in ranks and b in ranks]
        model = models.BPE({written[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.pieces = {r: bytes(byte_of[c] for c in written[t]) for t, r in ranks.items()}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_with_offsets(self, text: str) -> list[tuple[int, int, int]]:
        """(id, first, past) per token, in characters; tokens that split a character share its place."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, a, b) for i, (a, b) in zip(found.ids, found.offsets, strict=True)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``.  Join them before reading them as UTF-8: a character may span tokens."""
        return b"".join(map(self.pieces.__getitem__, ids))


def encode(
    docs: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column and ``ids``, the tokens of each whole text.

    A null text counts as empty and has no tokens; repeated rows are encoded
    one by one, and other columns are ignored.
    """
    shared = shipped(docs.sparkSession, ranks_file or tokenizer_path("byte_bpe_multi_50k.tiktoken"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = built(shared, ByteBpe)
        for batch in batches:
            for part in small_slices(batch, 1):
                lists = bpe.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(lists), np.int32, ends[-1]))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_column, "ids"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("_text")).mapInArrow(
        run, f"`{id_column}` {id_type}, ids array<int>"
    )


def decode(encoded: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``ids`` and ``decoded``, the bytes that the ids stand for (null ids: none)."""
    shared = shipped(encoded.sparkSession, ranks_file or tokenizer_path("byte_bpe_multi_50k.tiktoken"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = built(shared, ByteBpe)
        for batch in batches:
            ends, values = batch.column(1).offsets.to_pylist(), batch.column(1).values.to_numpy()
            decoded = [bpe.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(decoded, pa.binary())], [id_column, "ids", "decoded"]
            )

    id_type = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {id_type}, ids array<int>, decoded binary")


def digests(decoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``n_tokens`` and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, values = batch.column(1).offsets.to_pylist(), batch.column(1).values.to_numpy().astype("<u4")
            lists = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, lists), pa.int64()),
                    pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in lists]),
                    pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in batch.column(2)]),
                ],
                [id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    id_type = decoded.schema[id_column].dataType.simpleString()
    return decoded.select(id_column, "ids", "decoded").mapInArrow(
        run, f"`{id_column}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
