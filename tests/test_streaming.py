from pyspark.sql import functions as F
from tickwise.plans import batch, jobs
from tickwise.schemas import MARKET_CAP_FEED, MAX_PRICE_FEED
from tickwise.streaming import jobs as streams


def _same(a, b):
    cols = a.columns
    b = b.select(*cols)
    return a.count() == b.count() and a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_trade_landing_stream_equals_batch_landing(spark, small_dir):
    assert _same(streams.trade_landing_stream(spark, small_dir), batch.clean_trades(spark, small_dir))


def test_feed_streams_equal_batch_results(spark, small_dir):
    assert _same(streams.stream_latest_by_key(spark, small_dir), batch.latest_by_key(spark, small_dir))
    assert _same(streams.index_board_stream(spark, small_dir), batch.index_board(spark, small_dir))
    assert _same(streams.board_stream_job(spark, small_dir), batch.symbol_board(spark, small_dir))
    tap = batch.feed_tap(spark, small_dir).select("feed", "partition", "offset", "line")
    assert _same(streams.worth_tap_stream(spark, small_dir), tap)


def test_stream_symbol_stats_and_resume_equal_batch(spark, small_dir):
    expected = batch.symbol_stats(spark, small_dir)
    assert _same(streams.stream_symbol_stats(spark, small_dir), expected)
    assert _same(streams.stream_resume(spark, small_dir), expected)


def test_stream_grand_total_both_readings(spark, small_dir):
    got = streams.stream_grand_total(spark, small_dir).first()
    assert got.total == batch.grand_total(spark, small_dir).first().total_worth
    assert got.cumulative == batch.grand_total_cumulative(spark, small_dir).first().total_worth


def test_receiver_stream_answers_each_request_once(spark, small_dir):
    got = streams.receiver_stream_job(spark, small_dir)
    assert got.groupBy("src_partition", "src_offset").count().where(F.col("count") > 1).count() == 0
    assert _same(got, batch.acknowledge_trades(spark, small_dir))


def test_streamed_index_levels_equal_batch(spark, small_dir):
    assert _same(streams.stream_index_level(spark, small_dir), jobs.index_job(spark, small_dir))


def test_fanout_holds_the_last_value_of_each_feed(spark, small_dir):
    got = {(r.feed, r.key): r.value for r in streams.stream_fanout(spark, small_dir).collect()}
    stats = batch.symbol_snapshot(spark, small_dir).collect()
    assert {k: v for (feed, k), v in got.items() if feed == MAX_PRICE_FEED} == {r.symbol: float(r.max_price) for r in stats}
    caps = {r.symbol: r.market_cap for r in batch.market_cap(spark, small_dir).collect()}
    assert {k: v for (feed, k), v in got.items() if feed == MARKET_CAP_FEED} == caps
