import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from tickwise.plans import batch

BASE = dt.datetime(2026, 3, 2, 9, 30)


def sequential_throttle(rows: pd.DataFrame, limit_us: int) -> set:
    """The throttle rule walked row by row, per index, in log order."""
    out = set()
    for index_name, g in rows.groupby("index_name"):
        g = g.sort_values(["timestamp", "topic", "partition", "offset"])
        pending = {}
        for r in g.itertuples():
            now = pd.Timestamp(r.timestamp).value // 1000
            pending.setdefault(r.symbol, now + limit_us)
            for sym, due in list(pending.items()):
                if due <= now:
                    out.add((index_name, r.topic, r.partition, r.offset, sym))
                    del pending[sym]
    return out


def _trades(spark, rows):
    return spark.createDataFrame(
        [("t-raw-trades", p, o, BASE + dt.timedelta(milliseconds=ms), s) for p, o, ms, s in rows],
        "topic string, partition int, offset long, timestamp timestamp, symbol string",
    )


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_matches_sequential_walk(spark, data_root, broadcast):
    """Whichever way Spark plans the joins."""
    folder = os.path.join(data_root, "odd")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast)
    try:
        got = batch.throttle_updates(spark, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    comps = batch.index_components(spark, folder).toPandas()
    want = sequential_throttle(comps, 10_000_000)
    assert set(zip(got.index_name, got.topic, got.partition, got.offset, got.released_symbol)) == want
    assert len(got) == len(want)
