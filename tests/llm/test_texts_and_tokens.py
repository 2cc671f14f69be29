"""Quality rules, tokens, packing, archives and languages on small, odd rows."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import byte_bpe, language_id, packing, quality, token_counts, warc, word_ids

# Made-up pieces that are hard for tokenizers, special strings included.
PIECES = [
    "a", "the", "́", "e", "ß", "İ", "Σ", " ", "\n", " ", " ", "\x1c", "'s", "'ll", "1", "23",
    "<|endoftext|>", "漢字", "😀", "👨‍👩", "\u0085", "ⅷ", "..", "#", "é", "word", "\t\t  ", "aaaa",
]


def fuzzed(n, most=60):
    random.seed(n)
    return ["".join(random.choices(PIECES, k=random.randint(0, most))) for _ in range(n)]


def test_measures_by_brute_force(make_docs, no_docs):
    random.seed(4)
    texts = ["".join(random.choices(["a ", "b ", "the ", "\n", "#x ", "é\t"], k=random.randint(0, 80))) for _ in range(200)]
    texts.append(None)
    for row in quality.judge(make_docs(list(enumerate(texts)))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality.judge(no_docs).count() == 0


def test_good_prose_stays_and_keeps_its_columns(make_docs):
    prose = " ".join(f"the word{i} of a{i} sentence{i}" for i in range(30))
    docs = make_docs([(1, prose), (2, "# $ % " * 40), (3, None)])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_prose_of_other_languages_stays(make_docs):
    """Made-up sentences; text without any function word still goes."""
    sentences = [
        "Вчера дети{0} долго гуляли{0} возле реки{0} и кормили уток{0}.",
        "Τα παιδιά{0} έπαιζαν χθες{0} κοντά στο ποτάμι{0} με τους φίλους{0}.",
        "لعب الأطفال{0} أمس قرب النهر{0} مع أصدقائهم{0} حتى المساء{0}.",
        "Dzieci{0} nie poszły wczoraj{0} na spacer{0} nad rzekę{0}.",
        "Lapset{0} leikkivät eilen{0} joen rannalla{0} ja söivät eväitä{0}.",
        "login{0} cart{0} menu{0} share{0} print{0} reply{0}",
    ]
    docs = make_docs([(i, " ".join(s.format(k) for k in range(20))) for i, s in enumerate(sentences)])
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [0, 1, 2, 3, 4]


def test_chunked_encoding_equals_whole(odd_docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        tokenizer = word_ids.word_tokenizer(file.read())
    for text in fuzzed(800):
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert [i for part in token_counts.encode_long(tokenizer, text, chunk=50, overlap=8) for i in part] == whole
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs, chunk_chars=100).collect()}
    assert counts[0] == counts[1] == (0, 0) and counts[3] == (7, 2) and counts[6][0] == 3000
    assert token_counts.count_tokens(no_docs).count() == 0


def test_ids_by_word_equal_whole_texts():
    """Also for a file that splits texts in another way."""
    random.seed(8)
    letters = ["".join(chr(random.randrange(1, 0x260)) for _ in range(30)) for _ in range(2000)]
    for name, by_word in [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            words = word_ids.WordIds(file.read())
        assert words.by_word == by_word
        for text in fuzzed(800) + letters:
            assert words.encode(text.encode()) == word_ids.pack_ids(words.tokenizer.encode(text, add_special_tokens=False).ids)


def test_byte_bpe_equals_tiktoken(odd_docs, no_docs):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    # The pattern that the vocabulary was made with.
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(data)
    random.seed(5)
    texts = fuzzed(600) + ["".join(chr(random.choice([*range(32, 0x250), 0x1F600, 0x4E00])) for _ in range(40)) for _ in range(400)]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert ids == known.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    decoded = byte_bpe.decode(byte_bpe.encode(odd_docs)).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == texts
    assert byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(no_docs))).count() == 0


def test_packing_places_every_id_once(make_docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        tokenizer = word_ids.word_tokenizer(file.read())
    random.seed(6)
    texts = ["cat dog " * random.choice([0, 3, 90, 700, 5000]) + t for t in fuzzed(150)] + [None]
    packed = packing.pack_documents(make_docs(list(enumerate(texts))))
    pieces = packing.fingerprint(packed.withColumn("ids_crc32", F.lit(0).cast("long"))).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
            assert row.doc_tokens == len(ids)
    filled = pieces.groupby("sequence_id").length.sum()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    assert filled.max() <= 4096 and len(filled) <= 1.03 * filled.sum() / 4096 + 1
    assert packing.pack_documents(no_docs).count() == 0


def test_plan_uses_every_piece():
    histogram = {3: 1000, 100: 57, 129: 40, 200: 33, 256: 5}
    plan = packing.plan_sequences(histogram)
    assert packing.plan_sequences({}) == []
    for size, n in histogram.items():
        starts = [p[1] for p in plan if p[0] == size]
        assert starts[0] == 0 and starts == sorted(set(starts)) and starts[-1] < n


def test_archives_round_trip(spark):
    # Made-up pages: an empty one, copies, an odd address and one of several chunks.
    html = {1: None, 2: "", 3: "<p>é</p>", 4: "<p>é</p>", 5: "WARC/1.1\r\n\r\n" * 50, 6: "ü" * 5000}
    pages = spark.createDataFrame([(i, "http://a/\r\nX: 1" if i == 3 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/test-warc"
    rows = warc.read_archives(warc.write_archives(pages, folder), chunk_bytes=1000).orderBy("page_id", "chunk").collect()
    data = {i: (h or "").encode() for i, h in html.items()}
    last = {r.page_id: r for r in rows if r["last"]}
    assert {i: (r.record_type, r.refers_to) for i, r in last.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for i, row in last.items():
        assert row.payload_bytes == len(data[i])
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data[i]).digest()).decode()
    assert b"".join(r.data for r in rows if r.page_id == 6) == data[6]
    assert len([r for r in rows if r.page_id == 6]) == 10
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    right = language_id.predict(docs.where(held_out), model).join(docs, "doc_id").where("lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(odd_docs, model).collect()}
    assert found[0] == found[1] == found[5] == ("und", 0.0)
    assert found[3][0] in ("en", "de", "fr", "es") and 0 < found[3][1] <= 1
    signs = spark.createDataFrame([(1, "½ ² ⅷ 12"), (2, "ß")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.predict(signs, model).orderBy("doc_id").collect()] == [True, False]
    assert language_id.predict(odd_docs, language_id.train(no_docs)).where("lang_pred <> 'und'").count() == 0
