"""Tokenizer files, read once by the driver and built once in each Python worker."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BUILT: dict[tuple, Any] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str):
    """Broadcast a vocabulary file (a megabyte or two), so that executors need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def built(shared, build: Callable[[bytes], Any]) -> Any:
    """What ``build`` makes of the broadcast file, kept for the life of the worker."""
    key = (build.__module__, build.__qualname__, len(shared.value), hash(shared.value))
    if key not in _BUILT:
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _BUILT[key] = build(shared.value)
    return _BUILT[key]


def small_slices(batch: pa.RecordBatch, text: int, rows: int = 64, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds ``max_bytes`` of text at most, or one row."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > max_bytes or i - start >= rows):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)
