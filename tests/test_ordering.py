import random

import pandas as pd
from pyspark.sql import functions as F

from tickwise.operators.ordering import Scan, prefix_scan


def _frame(spark, n=3000, seed=7):
    rng = random.Random(seed)
    # Made-up rows: one hot key carries a third of them, ties on time are common.
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < 0.34 else f"K{rng.randint(0, 40)}"
        value = None if rng.random() < 0.05 else rng.randint(-50, 500)
        rows.append((key, rng.randint(0, 400), i, value))
    return spark.createDataFrame(rows, "k string, t long, pos long, v long"), pd.DataFrame(rows, columns=["k", "t", "pos", "v"])


def test_prefix_scan_matches_sequential_scan(spark):
    df, pdf = _frame(spark)
    got = prefix_scan(
        df,
        ["k"],
        ["t", "pos"],
        [Scan("s", "sum", F.col("v")), Scan("hi", "max", F.col("v")), Scan("lo", "min", F.col("v")),
         Scan("last", "last", F.col("v")), Scan("before", "sum", F.col("v"), inclusive=False)],
        buckets=7,
    ).toPandas().sort_values("pos").reset_index(drop=True)
    want = pdf.sort_values(["k", "t", "pos"]).copy()
    g = want.groupby("k")["v"]
    want["s"] = g.transform(lambda s: s.fillna(0).cumsum())
    # A running max or min carries the previous value over a null row.
    want["hi"] = g.cummax().groupby(want["k"]).ffill()
    want["lo"] = g.cummin().groupby(want["k"]).ffill()
    want["last"] = g.ffill()
    want["before"] = want["s"] - want["v"].fillna(0)
    want = want.sort_values("pos").reset_index(drop=True)
    assert got["s"].tolist() == want["s"].tolist()
    assert got["before"].fillna(0).tolist() == want["before"].tolist()
    for col in ["hi", "lo", "last"]:
        a = got[col].astype("float").fillna(-1e18).tolist()
        b = want[col].astype("float").fillna(-1e18).tolist()
        assert a == b, col


def test_descending_scan_finds_next_value(spark):
    df, pdf = _frame(spark, n=1500, seed=3)
    got = prefix_scan(df, ["k"], ["t", "pos"], [Scan("nxt", "last", F.col("v"))], buckets=5, descending=True)
    got = got.toPandas().sort_values("pos").reset_index(drop=True)
    want = pdf.sort_values(["k", "t", "pos"], ascending=False).copy()
    want["nxt"] = want.groupby("k")["v"].ffill()
    want = want.sort_values("pos").reset_index(drop=True)
    assert got["nxt"].astype("float").fillna(-1).tolist() == want["nxt"].astype("float").fillna(-1).tolist()
