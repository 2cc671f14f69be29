"""Streaming jobs: landing, live metrics and boards from logs read as streams.

Each job reads its log folder as a stream from the beginning (or from its
committed progress, when a run under the same name exists), processes all
available input and returns its final result as a DataFrame read back from
its sinks.  Job names include a digest of the data folder, so runs over
different folders never share a checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import boards, feeds, shares, submissions, trades
from tickwise.plans import inputs
from tickwise.schemas import LOG, RECORD_ID
from tickwise.sources.logs import distinct_records, read_log_stream
from tickwise.sources.tables import table_path
from tickwise.sources.upserts import LatestValues
from tickwise.streaming import market, replies
from tickwise.streaming.runner import (
    BATCH,
    job_dir,
    last_per_key,
    read_sink,
    run_available,
    unseen,
    without_landed,
    write_batch,
)

CLEAN_TRADES = (
    "topic string, partition int, offset bigint, timestamp timestamp, symbol string, code string, "
    "price decimal(18,2), volume int, correlation_id string, reply_topic string"
)
SHARES = "topic string, partition int, offset bigint, timestamp timestamp, symbol string, shares int"
FEED = "feed string, partition int, offset bigint, timestamp timestamp, key string, value double"
BOARD = "symbol string, listing_order bigint, worth string, max_price string, min_price string, market_cap string"
TAP = "feed string, partition int, offset bigint, line string"
TOTALS = "symbol string, worth decimal(38,2), high decimal(18,2), low decimal(18,2)"
LOG_DDL = LOG.simpleString()[len("struct<"):-1].replace(":", " ")
REPLIES = (
    "src_partition int, src_offset bigint, topic string, key binary, body string, "
    "headers array<struct<key:string,value:binary>>"
)


def _name(job: str, data_dir: str) -> str:
    return f"{job}-{hashlib.md5(data_dir.encode()).hexdigest()[:10]}"


def _drop_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH)


def land_trade_batch(
    batch: DataFrame, batch_id: int, instruments: DataFrame, out: str, keep: tuple[str, ...] = ()
) -> None:
    """Add a micro-batch's new records to the clean trades and the quarantine in ``out``."""
    sinks = [f"{out}/clean", f"{out}/quarantine"]
    new = without_landed(batch, sinks, batch_id)
    classified = trades.classify_trades(new, instruments, keep).persist()
    write_batch(trades.clean_trades(classified, keep), sinks[0], batch_id)
    write_batch(trades.quarantine(classified, keep), sinks[1], batch_id)
    classified.unpersist()


def land_trades(spark: SparkSession, data_dir: str, name: str | None = None) -> str:
    """Land the trade log as clean trades and a quarantine; return the job folder."""
    job = name or _name("trade_landing", data_dir)
    out = job_dir(spark, job)
    instruments = inputs.instruments(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_trade_batch(batch, batch_id, instruments, out)

    run_available(read_log_stream(spark, table_path(data_dir, "trade_log")), job, handle)
    return out


def trade_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trades landed from the trade log read as a stream, each record once."""
    out = land_trades(spark, data_dir)
    return _drop_batch(read_sink(spark, f"{out}/clean", CLEAN_TRADES))


def land_shares(spark: SparkSession, data_dir: str) -> str:
    """Land the share log as a typed shares table and a quarantine; return the job folder."""
    job = _name("share_landing", data_dir)
    out = job_dir(spark, job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = without_landed(batch, [f"{out}/shares", f"{out}/quarantine"], batch_id)
        ingested = shares.ingest_shares(new).persist()
        write_batch(shares.shares_table(ingested), f"{out}/shares", batch_id)
        write_batch(shares.shares_quarantine(ingested), f"{out}/quarantine", batch_id)
        ingested.unpersist()

    run_available(read_log_stream(spark, table_path(data_dir, "share_log")), job, handle)
    return out


def share_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shares table landed from the share log read as a stream, with quarantine."""
    return _drop_batch(read_sink(spark, f"{land_shares(spark, data_dir)}/shares", SHARES))


def land_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A log landed as it is, each record position once, read back as a table."""
    job = _name(f"{table}_raw", data_dir)
    out = job_dir(spark, job)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = without_landed(batch, [f"{out}/records"], batch_id)
        write_batch(distinct_records(new), f"{out}/records", batch_id)

    run_available(read_log_stream(spark, table_path(data_dir, table)), job, handle)
    return _drop_batch(read_sink(spark, f"{out}/records", LOG_DDL))


def stream_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-cap updates over the trade and share logs, read together as one stream."""
    return market.market_caps(spark, market.follow_market(spark, data_dir, _name("market", data_dir)))


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five aggregation feeds from one run over the streamed trade and share logs:
    the last value published per feed and key (a trailing market-cap delete removes it)."""
    return market.last_published(spark, market.follow_market(spark, data_dir, _name("market", data_dir)))


def stream_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TOTAL feed in both readings, kept current as trades stream in."""
    return market.grand_totals(spark, market.follow_market(spark, data_dir, _name("market", data_dir)))


def stream_index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttled index levels for every index over the streamed trade log."""
    return market.follow_indexes(spark, data_dir, _name("index_levels", data_dir))


def stream_match_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests matched to their first reply within the timeout, as both logs stream in."""
    return replies.follow_replies(spark, data_dir, _name("match_replies", data_dir))


def land_feed(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> str:
    """Follow the metric logs; return the job folder.

    ``feed`` is the typed table, with a folder per feed, and ``quarantine`` its
    rejected records.  ``latest`` is a table of latest values into which each
    batch is merged, ``boards`` has the per-instrument board after each batch and
    ``unlisted`` the keys left out of it.  The worth feeds' printed lines go to
    ``tap`` with their positions and to text files in ``lines``.
    """
    job = _name("feed_landing", data_dir)
    out = job_dir(spark, job)
    latest = LatestValues(spark, f"{out}/latest")
    instruments = inputs.instruments(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingested = feeds.ingest_feed(unseen(batch, out, batch_id)).persist()
        table = feeds.feed_table(ingested)
        write_batch(table, f"{out}/feed", batch_id, by=("feed",))
        write_batch(feeds.feed_quarantine(ingested), f"{out}/quarantine", batch_id)
        latest.merge(table, batch_id)
        board, unlisted = boards.symbol_board(latest.current(), instruments)
        write_batch(board, f"{out}/boards", batch_id)
        write_batch(unlisted, f"{out}/unlisted", batch_id)
        tap = boards.feed_tap(table).select("feed", "partition", "offset", "line")
        write_batch(tap, f"{out}/tap", batch_id)
        tap.select("line").write.mode("overwrite").text(f"{out}/lines/{BATCH}={batch_id}")
        ingested.unpersist()

    run_available(read_log_stream(spark, table_path(data_dir, "feed_log"), files_per_batch), job, handle)
    return out


def feed_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed table landed from the metric logs read as a stream."""
    out = land_feed(spark, data_dir)
    return read_sink(spark, f"{out}/feed", FEED).select("feed", "partition", "offset", "timestamp", "key", "value")


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value per feed and key after the metric stream, deletes applied."""
    return LatestValues(spark, f"{land_feed(spark, data_dir)}/latest").current()


def worth_tap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed lines of the worth feeds, one per distinct record across batches."""
    out = land_feed(spark, data_dir)
    return _drop_batch(read_sink(spark, f"{out}/tap", TAP))


def index_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index board kept from the streamed index feed."""
    return boards.index_board(stream_latest_by_key(spark, data_dir))


def board_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-instrument board as the last batch of the metric logs left it."""
    return market.latest_table(spark, f"{land_feed(spark, data_dir)}/boards", BOARD)


def totals_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Worth, high and low per ticker after the previous batch."""
    if batch_id == 0:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{out}/totals/{BATCH}={batch_id - 1}")


def add_to_totals(valid: DataFrame, out: str, batch_id: int) -> None:
    """Store the tickers' totals after a batch: one row per ticker, however long the log is."""
    price = F.col("price")
    traded = valid.select("symbol", trades.worth_decimal().alias("worth"), price.alias("high"), price.alias("low"))
    totals = traded.unionByName(totals_before(valid.sparkSession, out, batch_id)).groupBy("symbol").agg(
        F.sum("worth").cast("decimal(38,2)").alias("worth"), F.max("high").alias("high"), F.min("low").alias("low")
    )
    write_batch(totals, f"{out}/totals", batch_id)


def run_symbol_stats(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Worth, high and low per ticker; each micro-batch adds its new trades to the stored totals."""
    out = job_dir(spark, name)
    instruments = inputs.instruments(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = trades.classify_trades(unseen(batch, out, batch_id), instruments)
        add_to_totals(trades.valid_trades(classified), out, batch_id)

    run_available(read_log_stream(spark, table_path(data_dir, "trade_log")), name, handle)
    return last_per_key(read_sink(spark, f"{out}/totals", TOTALS), ["symbol"]).select(
        "symbol",
        F.col("worth").cast("double").alias("total_worth"),
        F.col("high").alias("max_price"),
        F.col("low").alias("min_price"),
    )


def stream_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worth, high and low per ticker kept current as trades stream in."""
    return run_symbol_stats(spark, data_dir, _name("symbol_stats", data_dir))


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streamed symbol stats under a name, then resume it under the same
    name: the second run continues after the committed batches and the final
    rows are unchanged."""
    name = _name("symbol_stats_resumed", data_dir)
    run_symbol_stats(spark, data_dir, name)
    return run_symbol_stats(spark, data_dir, name)


def receiver_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade receiver run continuously: forward and acknowledge each distinct
    request once, quarantining invalid ones."""
    job = _name("receiver", data_dir)
    out = job_dir(spark, job)
    instruments = inputs.instruments(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = trades.classify_trades(unseen(batch, out, batch_id), instruments).persist()
        write_batch(submissions.acknowledge_trades(classified), f"{out}/replies", batch_id)
        write_batch(submissions.route_trades(classified), f"{out}/forwarded", batch_id)
        write_batch(submissions.invalid_requests(classified), f"{out}/quarantine", batch_id)
        classified.unpersist()

    run_available(read_log_stream(spark, table_path(data_dir, "trade_log")), job, handle)
    return _drop_batch(read_sink(spark, f"{out}/replies", REPLIES))


__all__ = [
    "RECORD_ID",
    "board_stream_job",
    "feed_landing_stream",
    "index_board_stream",
    "receiver_stream_job",
    "share_landing_stream",
    "stream_fanout",
    "stream_grand_total",
    "stream_index_level",
    "stream_market_cap",
    "stream_match_replies",
    "stream_latest_by_key",
    "stream_resume",
    "stream_symbol_stats",
    "trade_landing_stream",
    "worth_tap_stream",
]
