"""Sharding, exact and near duplicates, and repeated passages against brute force."""

import collections
import hashlib
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwise.llm import exact_dedup, near_dedup, queries, sharding, suffix_dedup
from tickwise.llm.components import connected_components

WHITE = re.compile("[\x20\x09-\x0d]+")


def test_shards_are_exact_and_gapless(spark):
    rows = spark.range(1000).withColumnRenamed("id", "doc_id")
    placed = sharding.shard(rows, 7, rows_per_block=40).toPandas()
    assert sorted(placed.doc_id) == list(range(1000))
    sizes = placed.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s))) and len(s))
    assert set(sizes) == {142, 143} and len(sizes) == 7
    again = sharding.shard(rows.repartition(5), 7, rows_per_block=40).toPandas()
    assert placed.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()


def test_hypergeometric_draws(spark):
    long = lambda n: F.lit(n).cast("long")
    draws = spark.range(20_000).select(sharding.hypergeometric(long(30), long(100), long(20), F.rand(3)).alias("k"))
    mean, variance = draws.agg(F.mean("k"), F.variance("k")).first()
    assert mean == pytest.approx(6, abs=0.06)
    assert variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)


def test_odd_rows_are_sharded(odd_docs, no_docs):
    assert sharding.shard(odd_docs, 4).count() == odd_docs.count()
    assert sharding.shard(no_docs, 4).count() == 0


def test_documents_are_sharded_with_their_texts(spark, odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    moved, shard = [], sharding.shard
    monkeypatch.setattr(sharding, "shard", lambda rows, n: moved.append(shard(rows, n)) or moved[0])
    found = {r.doc_id: (r.size, r.text_crc32) for r in queries.shard_documents(spark, str(tmp_path)).collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in moved[0].select("doc_id", "text").collect()}
    assert found == {i: (len(text) + 8, zlib.crc32(text)) for i, text in texts.items()}
    assert len(found) == odd_docs.count()


def test_exact_duplicates(make_docs, odd_docs, no_docs):
    random.seed(1)
    texts = ["".join(random.choices("ab \n\t é", k=random.randint(0, 5))) for _ in range(400)] + [None]
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[WHITE.sub("", text or "")].append((-len(text or ""), i))
    found = exact_dedup.exact_duplicates(make_docs(list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    for row in found:
        normal = WHITE.sub("", texts[row.doc_id] or "")
        best = min(groups[normal])[1]
        expected = (best, len(groups[normal]), best == row.doc_id, hashlib.sha256(normal.encode()).hexdigest())
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == expected
    assert exact_dedup.exact_duplicates(odd_docs).count() == odd_docs.count()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates(make_docs, odd_docs, no_docs, percent):
    """A dense family of edited copies, where some pairs are links and some are just not."""
    random.seed(2)
    base = [f"w{random.randint(0, 500)}" for _ in range(200)]
    texts = []
    for _ in range(120):
        words = list(base)
        for _ in range(random.randint(0, 6)):
            words[random.randrange(200)] = f"v{random.randint(0, 9999)}"
        texts.append(" ".join(words))
    # Six words replaced far apart in a text of 300: 266 of 326 shingles are shared, 81.6%.
    words = [f"t{i}" for i in range(300)]
    texts += [" ".join(words), " ".join(f"s{i}" if i % 50 == 25 else w for i, w in enumerate(words))]
    texts += ["a b", "A  B", "a b c", "", None, " ".join(f"u{i}" for i in range(60))]
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_dedup.near_duplicates(make_docs(list(enumerate(texts))), percent=percent).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(odd_docs).where("kept").count() == odd_docs.count() - 1
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, 900), (7, 900), (3, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {5: 5, 7: 5, 900: 5}


def without_repeats(docs):
    length, often = 400, collections.Counter()
    for data in docs.values():
        often.update(data[p : p + length] for p in range(len(data) - length + 1))
    for i, data in docs.items():
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if often[data[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        runs = sum(g and (p == 0 or not gone[p - 1]) for p, g in enumerate(gone))
        yield i, (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g))


@pytest.mark.parametrize("limit", [2_000, 3])
def test_repeated_passages(make_docs, odd_docs, no_docs, monkeypatch, limit):
    """Both ways through the ends of passages: sorted groups, and single strings for larger groups."""
    monkeypatch.setattr(suffix_dedup, "SORTED_CONTEXTS", limit)
    random.seed(3)
    passages = ["".join(random.choices("abcd ", k=random.randint(300, 1200))) for _ in range(8)]
    docs = {0: "a" * 2000, 1: "ab" * 500, 2: "", 3: "é" * 300}
    for i in range(4, 60):
        docs[i] = "".join(
            "".join(random.choices("xyz ", k=random.randint(0, 200))) + passage[random.randint(0, 150) :]
            for passage in random.choices(passages, k=random.randint(0, 4))
        )
    found = suffix_dedup.remove_repeats(make_docs(list(docs.items()))).collect()
    expected = dict(without_repeats({i: t.encode() for i, t in docs.items()}))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found} == expected
    assert suffix_dedup.remove_repeats(no_docs).count() == 0
    assert suffix_dedup.without_repeats(odd_docs).count() == odd_docs.count()


@pytest.mark.parametrize("limit", [2_000, 3])
def test_repeated_runs_of_words(make_docs, monkeypatch, limit):
    """Runs of more than 50 short words go from all documents, runs of 50 stay."""
    monkeypatch.setattr(suffix_dedup, "SORTED_CONTEXTS", limit)
    random.seed(4)
    passages = [[f"p{random.randint(0, 999)}" for _ in range(n)] for n in (50, 51, 52, 60, 75)]
    docs = []
    for i in range(40):
        words = [f"{i}a{k}" for k in range(random.randint(1, 30))]
        for passage in random.choices(passages, k=random.randint(0, 3)):
            words += passage[random.randint(0, 12) :] + [f"{i}b{len(words)}"]
        docs.append(words)
    often = collections.Counter(tuple(d[p : p + 51]) for d in docs for p in range(len(d) - 50))
    expected = []
    for d in docs:
        gone = {p + k for p in range(len(d) - 50) if often[tuple(d[p : p + 51])] > 1 for k in range(51)}
        expected.append([w for p, w in enumerate(d) if p not in gone])
    assert expected != docs
    texts = ["".join(w + random.choice([" ", "\n", "  "]) for w in d) for d in docs]
    found = suffix_dedup.without_repeats(make_docs(list(enumerate(texts))), words=51).collect()
    assert {r.doc_id: r.text.split() for r in found} == dict(enumerate(expected))


def test_crowded_regions_lose_no_link(spark, monkeypatch):
    """A chain of sets, each similar to the next two only, in a region far larger than one block."""
    monkeypatch.setattr(near_dedup, "REGION_SETS", 4)
    forest = near_dedup.Forest(85)
    step = len(forest.multipliers) // 8
    sketches = [bytes(1 + (i - at // step - 1) // 8 for at in range(8 * step)) for i in range(8, 24)]
    table = pa.table({"region": [7] * 16, "id": range(16), "sketch": sketches})
    edges = [pair for batch in near_dedup.tie_families(forest, table.to_batches()) for pair in zip(*batch.to_pydict().values(), strict=True)]
    assert {a for a, _ in edges} | {b for _, b in edges} == set(range(16)) and len(edges) == 15

    sets = spark.createDataFrame([(i, [7], s) for i, s in enumerate(sketches)], "id long, labels array<long>, sketch binary")
    together = near_dedup.regions(sets).groupBy("region").agg(F.collect_list("id").alias("ids")).collect()
    assert {(a, b) for row in together for a in row.ids for b in row.ids} == {(a, b) for a in range(16) for b in range(16)}
    assert len(together) > 1


def test_texts_of_families_are_joined_alike_at_every_size(spark):
    texts = spark.createDataFrame([(1, b"a b"), (2, b"a b c")], "id long, text binary")
    families = spark.createDataFrame([(1, 1), (2, 1)], "node long, root long")
    plan = near_dedup.compare_families(texts, families, 85)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[node#\d+L\], \[id#\d+L\]", plan)
