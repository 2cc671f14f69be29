"""Copies that reach a log stream in a later batch."""

import datetime

from tickwise.plans import batch
from tickwise.schemas import LOG
from tickwise.streaming import jobs


def test_copy_in_a_later_batch_counts_once(spark, tmp_path):
    at = datetime.datetime(2026, 3, 2, 10)
    log = str(tmp_path / "share_log.parquet")

    def arrive(*offsets):
        # Share counts made up for the test; the one at offset 9 is one byte short.
        rows = [(b"A", bytes(3 if o == 9 else 4), "s", 0, o, at, 0, None) for o in offsets]
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(log)

    arrive(1, 2, 2, 9)
    assert jobs.share_landing_stream(spark, str(tmp_path)).count() == 2
    arrive(2, 3, 9)
    out = jobs.land_shares(spark, str(tmp_path))
    assert sorted(r.offset for r in spark.read.parquet(f"{out}/shares").collect()) == [1, 2, 3]
    assert [r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()] == [9]
    records = jobs.land_raw(spark, str(tmp_path), "share_log")
    assert sorted(r.offset for r in records.collect()) == [1, 2, 3, 9]


def test_stats_and_answers_over_overlapping_batches(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/trade_log.parquet")
    spark.read.parquet(f"{small_dir}/instruments.parquet").write.parquet(str(tmp_path / "instruments.parquet"))
    for part in ("offset % 3 < 2", "offset % 3 > 0"):
        log.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "trade_log.parquet"))
        stats = jobs.run_symbol_stats(spark, str(tmp_path), "overlapping")
        replies = jobs.receiver_stream_job(spark, str(tmp_path))
    expected = batch.symbol_stats(spark, small_dir)
    assert sorted(stats.collect()) == sorted(expected.select(stats.columns).collect())
    answered = [tuple(r) for r in replies.select("src_partition", "src_offset").collect()]
    assert sorted(answered) == sorted(tuple(r) for r in batch.acknowledge_trades(spark, small_dir).select("src_partition", "src_offset").collect())
