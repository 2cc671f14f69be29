"""The whole way from documents to packed sequences, on made-up texts."""

import random
import zlib

import numpy as np

import corpus_pipeline


def prose(seed, n=150):
    """Made-up words between function words, so that the quality rules let them pass."""
    random.seed(seed)
    return [random.choice(["the", "of", "and"]) if i % 4 == 0 else f"w{random.randint(0, 99999)}" for i in range(n)]


def test_repeated_rows_and_missing_ids_lose_nothing(spark, make_docs, tmp_path):
    """One copy of every text comes through whole, whatever the ids are."""
    a, b, c, d, e, f, g = (prose(seed) for seed in range(7))
    near = [*d[:-2], "other", "end"]
    rows = [(1, a), (1, a), (None, b), (7, b), (None, c), (3, near), (2, d), (5, e), (5, f), (None, g), (None, g)]
    make_docs([(i, " ".join(words)) for i, words in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in packed) == ["1", "2", "5", "5", "7", "None", "None"]
    assert len({r.row_key for r in packed}) == 7
    assert min(r.doc_tokens for r in packed) > 150
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<i4").tobytes()) == r.ids_crc32 for r in packed)
