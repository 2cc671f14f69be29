import os

import pandas as pd
from pyspark.sql import functions as F

from tickwise.plans import batch, jobs


def test_symbol_stats_equals_its_parts(spark, small_dir):
    stats = batch.symbol_stats(spark, small_dir)
    parts = batch.worth_by_symbol(spark, small_dir).join(batch.max_price(spark, small_dir), "symbol").join(
        batch.min_price(spark, small_dir), "symbol")
    assert stats.exceptAll(parts.select(*stats.columns)).count() == 0
    assert parts.exceptAll(stats.select(*parts.columns)).count() == 0


def test_running_worth_ends_at_totals(spark, small_dir):
    running = batch.running_worth(spark, small_dir).toPandas()
    running = running.sort_values(["timestamp", "topic", "partition", "offset"])
    last = running.groupby("symbol")["running_worth"].last()
    totals = batch.worth_by_symbol(spark, small_dir).toPandas().set_index("symbol")["total_worth"]
    assert (last.sort_index() - totals.sort_index()).abs().max() < 1e-6


def test_running_grand_total_against_sequential_sums(spark, small_dir):
    worth = batch.trade_worth(spark, small_dir).toPandas().sort_values(["timestamp", "topic", "partition", "offset"])
    worth["running"] = worth.groupby("symbol")["worth"].cumsum()
    got = batch.running_grand_total(spark, small_dir).toPandas().sort_values(["timestamp", "topic", "partition", "offset"])
    assert len(got) == len(worth)
    assert abs(got["total"].iloc[-1] - worth["worth"].sum()) < 1e-3
    assert abs(got["cumulative"].iloc[-1] - worth["running"].sum()) < 1e-2
    final = batch.grand_total_cumulative(spark, small_dir).first()
    assert abs(final.total_worth - got["cumulative"].iloc[-1]) < 1e-6


def test_snapshot_merge_equals_latest_for_any_cutoff(spark, data_root):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    latest = batch.latest_by_key(spark, odd)
    for cutoff in ["2026-03-02 00:00:00", "2026-03-03 12:00:00", "2026-03-05 10:00:00", "2026-03-09 00:00:00"]:
        merged = jobs.feed_snapshot_upsert(spark, odd, cutoff)
        assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0


def test_match_replies_is_first_reply_within_timeout(spark, small_dir):
    got = batch.match_replies(spark, small_dir).toPandas()
    trade_log = spark.read.parquet(os.path.join(small_dir, "trade_log.parquet")).dropDuplicates(["topic", "partition", "offset"])
    reply_log = spark.read.parquet(os.path.join(small_dir, "reply_log.parquet")).dropDuplicates(["topic", "partition", "offset"])

    def cid(df):
        return df.select("partition", "offset", "timestamp", "value",
                         F.get(F.filter("headers", lambda h: h["key"] == "CorrelationID"), 0)["value"].cast("string").alias("cid")
                         ).where("cid is not null").toPandas()

    req, rep = cid(trade_log), cid(reply_log)
    pairs = req.merge(rep, on="cid", suffixes=("", "_r"))
    pairs = pairs[(pairs.timestamp_r >= pairs.timestamp) & (pairs.timestamp_r <= pairs.timestamp + pd.Timedelta(seconds=60))]
    first = pairs.sort_values(["timestamp_r", "partition_r", "offset_r"]).groupby(["partition", "offset"]).first()
    answered = got[got.status == "answered"].set_index(["partition", "offset"])
    assert len(got) == len(req)
    assert set(answered.index) == set(first.index)
    assert (answered.loc[first.index, "reply_offset"].to_numpy() == first["offset_r"].to_numpy()).all()
