"""What jobs write, read back from their folders."""

import struct

from pyspark.sql import functions as F

from tickwise.plans import batch, jobs
from tickwise.session import materialize


def same(a, b):
    a = a.select(b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_aggregator_publishes_every_update(spark, small_dir, tmp_path):
    out = str(tmp_path / "aggregator")
    updates = jobs.aggregator_job(spark, small_dir, out)
    feeds = spark.read.parquet(f"{out}/feeds")
    counts = {r.feed: r["count"] for r in updates.groupBy("feed").count().collect()}
    assert counts == {r.topic: r["count"] for r in feeds.groupBy("topic").count().collect()} and len(counts) == 5
    worth = updates.where("feed = 't-sum-trade-worth'").orderBy("timestamp", "partition", "offset").first()
    record = feeds.where((F.col("topic") == worth.feed) & (F.col("src_partition") == worth.partition) & (F.col("src_offset") == worth.offset)).first()
    assert bytes(record.key).decode() == worth.key
    assert struct.unpack(">d", record.value)[0] == worth.value


def test_receiver_forwards_answers_and_quarantines(spark, small_dir, tmp_path):
    out = str(tmp_path / "receiver")
    replies = jobs.receiver_job(spark, small_dir, out)
    assert replies.count() == spark.read.parquet(f"{out}/replies").count() > 0
    assert same(spark.read.parquet(f"{out}/forwarded").drop("key"), batch.route_trades(spark, small_dir).drop("key"))
    assert "reject_reason" in spark.read.parquet(f"{out}/request_quarantine").columns


def test_stored_rows_are_files(spark):
    """A table that is used again is read from compressed files and keeps its values."""
    rows = spark.createDataFrame([(1, None), (2, (None,)), (3, (4,))], "id int, state struct<shares:int>")
    stored = materialize(rows)
    assert stored.inputFiles() and all(path.endswith(".parquet") for path in stored.inputFiles())
    assert stored.orderBy("id").collect() == rows.orderBy("id").collect()
