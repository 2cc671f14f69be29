"""Scheduled reports over one data folder."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import dimensions, feeds, indexes, metrics, reports, series, shares, throttle, trades
from tickwise.plans import batch, inputs, jobs
from tickwise.schemas import (
    INDEX_FEED,
    MARKET_CAP_FEED,
    MAX_PRICE_FEED,
    MIN_PRICE_FEED,
    TOTAL_FEED,
    WORTH_FEED,
)


def _utc(day: int) -> datetime.datetime:
    """16:00 UTC on a day of March 2026, the market's close."""
    return datetime.datetime(2026, 3, day, 16, tzinfo=datetime.UTC)


def _valid_until(spark: SparkSession, data_dir: str, end: datetime.datetime) -> DataFrame:
    """Valid trades up to ``end``; later records are skipped by the scan itself."""
    log = inputs.trade_log(spark, data_dir).where(F.col("timestamp") <= F.lit(end))
    return trades.valid_trades(trades.classify_trades(log, inputs.instruments(spark, data_dir)))


def price_bars(spark: SparkSession, data_dir: str, width: str = "1 minute") -> DataFrame:
    """Intraday price bars per ticker."""
    return reports.price_bars(inputs.valid(spark, data_dir), width)


def market_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-of-day report of every ticker and day with trades."""
    return reports.market_close(inputs.valid(spark, data_dir), inputs.shares(spark, data_dir))


def index_level_at(spark: SparkSession, data_dir: str, as_of: datetime.datetime = _utc(4)) -> DataFrame:
    """Index levels from the trades up to and including ``as_of``."""
    constituents = batch.index_constituents(spark, data_dir)
    levels = indexes.index_level(
        _valid_until(spark, data_dir, as_of), constituents, dimensions.index_divisor(constituents)
    )
    return levels.select("index_name", F.lit(as_of).alias("as_of"), "total", "level", "n_priced", "n_constituents")


def index_attribution(
    spark: SparkSession, data_dir: str, start: datetime.datetime = _utc(2), end: datetime.datetime = _utc(6)
) -> DataFrame:
    """What each constituent contributed to its index's move over a period."""
    constituents = batch.index_constituents(spark, data_dir)
    valid = _valid_until(spark, data_dir, max(start, end))
    return reports.index_attribution(valid, constituents, dimensions.index_divisor(constituents), start, end)


def reply_service(spark: SparkSession, data_dir: str, timeout_seconds: float = 60.0) -> DataFrame:
    """Hourly service report of the request path."""
    return reports.reply_service(batch.match_replies(spark, data_dir, timeout_seconds))


def return_correlation(spark: SparkSession, data_dir: str, width: str = "1 hour") -> DataFrame:
    """How the price returns of every two traded tickers move together."""
    return series.return_correlation(inputs.valid(spark, data_dir), width)


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history of every index, weighted by market cap and rebalanced each night."""
    return series.cap_weighted_index(
        inputs.valid(spark, data_dir), inputs.shares(spark, data_dir), batch.index_constituents(spark, data_dir)
    )


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the four landed logs."""
    return reports.log_audit(
        {
            "trade_log": inputs.trade_log(spark, data_dir),
            "reply_log": inputs.reply_log(spark, data_dir),
            "share_log": inputs.share_log(spark, data_dir),
            "feed_log": inputs.feed_log(spark, data_dir),
        }
    )


def current_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value every metric feed should show now, from the trade and share logs.

    The last update of a feed and key equals a snapshot over the whole log, so
    only the TOTAL feed and the throttled index levels need an ordered scan.
    """
    valid = inputs.valid_once(spark, data_dir)
    stats = metrics.symbol_stats(valid).select(
        F.col("symbol").alias("key"),
        F.explode(
            F.create_map(
                F.lit(WORTH_FEED), F.col("total_worth"),
                F.lit(MAX_PRICE_FEED), F.col("max_price").cast("double"),
                F.lit(MIN_PRICE_FEED), F.col("min_price").cast("double"),
            )
        ).alias("feed", "value"),
    )
    caps = metrics.market_cap(valid, shares.latest_shares(inputs.shares(spark, data_dir))).select(
        F.lit(MARKET_CAP_FEED).alias("feed"), F.col("symbol").alias("key"), F.col("market_cap").alias("value")
    )
    total = metrics.grand_total_cumulative(valid).select(
        F.lit(TOTAL_FEED).alias("feed"), "key", F.col("total_worth").alias("value")
    )
    levels = throttle.live_index_board(jobs.index_updates(spark, data_dir, valid)).select(
        F.lit(INDEX_FEED).alias("feed"), F.col("index_name").alias("key"), F.col("level").alias("value")
    )
    return stats.unionByName(caps).unionByName(total).unionByName(levels)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed's published value compared with the recomputed one."""
    published = feeds.latest_by_key(inputs.feed(spark, data_dir))
    return reports.feed_reconciliation(published, current_feed_values(spark, data_dir))
