"""Batch queries over one data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from the
folder by name (``trade_log``, ``share_log``, ``feed_log``, ``reply_log``,
``instruments``, ``index_defs``) and returns the result as a DataFrame.  They
are thin compositions of the operators; jobs that also write outputs live in
``tickwise.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import boards, changelogs, dimensions, feeds, indexes, metrics, publish, shares, submissions
from tickwise.operators import throttle, trades
from tickwise.plans import inputs
from tickwise.schemas import INDEX_FEED, WORTH_FEED


# Landing and validation -------------------------------------------------------------------------


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.ingest_trades(inputs.trade_log(spark, data_dir))


def split_invalid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.split_invalid_trades(inputs.classified(spark, data_dir))


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.resolve_symbols(inputs.trade_log(spark, data_dir), inputs.instruments(spark, data_dir))


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.clean_trades(inputs.classified(spark, data_dir))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.trade_quality_report(inputs.trade_log(spark, data_dir), inputs.classified(spark, data_dir))


def ingest_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.ingest_shares(inputs.share_log(spark, data_dir)).drop("key", "value")


def shares_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.shares(spark, data_dir)


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.ingest_feed(inputs.feed_log(spark, data_dir)).drop("raw_key", "raw_value")


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.feed(spark, data_dir)


def symbol_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.symbol_dimension(inputs.instruments(spark, data_dir))


def index_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.index_constituents(inputs.index_defs(spark, data_dir), inputs.instruments(spark, data_dir))


def index_definition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.index_definition_report(inputs.index_defs(spark, data_dir), inputs.instruments(spark, data_dir))


def _constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_constituents(spark, data_dir)


def index_divisor(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.index_divisor(_constituents(spark, data_dir))


# Snapshots ---------------------------------------------------------------------------------------


def trade_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.trade_worth(inputs.valid(spark, data_dir))


def trade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.trade_price(inputs.valid(spark, data_dir))


def symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.symbol_stats(inputs.valid(spark, data_dir))


def worth_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.worth_by_symbol(inputs.valid(spark, data_dir))


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.grand_total(inputs.valid(spark, data_dir))


def grand_total_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.grand_total_cumulative(inputs.valid_once(spark, data_dir))


def max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.max_price(inputs.valid(spark, data_dir))


def min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.min_price(inputs.valid(spark, data_dir))


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latest_price(inputs.valid(spark, data_dir))


def latest_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.latest_shares(inputs.shares(spark, data_dir))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.latest_by_key(inputs.feed(spark, data_dir))


def market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.market_cap(inputs.valid(spark, data_dir), shares.latest_shares(inputs.shares(spark, data_dir)))


def symbol_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.symbol_snapshot(
        inputs.valid(spark, data_dir),
        shares.latest_shares(inputs.shares(spark, data_dir)),
        inputs.instruments(spark, data_dir),
    )


# Changelogs --------------------------------------------------------------------------------------


def running_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelogs.running_worth(inputs.valid_once(spark, data_dir))


def running_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelogs.running_price_range(inputs.valid_once(spark, data_dir))


def running_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelogs.running_grand_total(inputs.valid_once(spark, data_dir))


def market_cap_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelogs.market_cap_updates(inputs.valid_once(spark, data_dir), inputs.shares(spark, data_dir))


# Indexes -----------------------------------------------------------------------------------------


def index_member_trades(spark: SparkSession, data_dir: str, index_name: str | None = None) -> DataFrame:
    """Trades of one index's constituents; by default the first valid index by name."""
    constituents = _constituents(spark, data_dir)
    if index_name is None:
        first = constituents.agg(F.min("index_name").alias("_first"))
        members = constituents.join(first, F.col("index_name") == F.col("_first"), "left_semi").select("symbol")
        valid = inputs.valid(spark, data_dir)
        return valid.join(members, "symbol", "left_semi").select(
            "topic", "partition", "offset", "timestamp", "symbol", "price", "volume"
        )
    return indexes.index_member_trades(inputs.valid(spark, data_dir), constituents, index_name)


def index_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexes.index_components(inputs.valid(spark, data_dir), _constituents(spark, data_dir))


def index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    constituents = _constituents(spark, data_dir)
    return indexes.index_level(inputs.valid(spark, data_dir), constituents, dimensions.index_divisor(constituents))


def index_level_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    constituents = inputs.constituents_once(spark, data_dir)
    updates = indexes.index_level_updates(
        inputs.valid_once(spark, data_dir), constituents, dimensions.index_divisor(constituents)
    )
    return updates.drop("_bucket")


def throttle_updates(spark: SparkSession, data_dir: str, limit_seconds: float = throttle.DEFAULT_LIMIT_SECONDS) -> DataFrame:
    return throttle.throttle_updates(inputs.valid_once(spark, data_dir), inputs.constituents_once(spark, data_dir), limit_seconds)


def index_publications(spark: SparkSession, data_dir: str, limit_seconds: float = throttle.DEFAULT_LIMIT_SECONDS) -> DataFrame:
    valid = inputs.valid_once(spark, data_dir)
    constituents = inputs.constituents_once(spark, data_dir)
    releases = throttle.throttle_releases(valid, constituents, limit_seconds)
    levels = indexes.index_level_updates(valid, constituents, dimensions.index_divisor(constituents))
    return throttle.index_publications(releases, levels, INDEX_FEED)


def live_index_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return throttle.live_index_board(index_publications(spark, data_dir))


# Publishing --------------------------------------------------------------------------------------


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_trades(inputs.valid(spark, data_dir))


def publish_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_shares(inputs.shares(spark, data_dir))


def publish_worth_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    changelog = changelogs.running_worth(inputs.valid_once(spark, data_dir))
    return publish.publish_feed(changelog, WORTH_FEED, "symbol", "running_worth")


# Boards ------------------------------------------------------------------------------------------


def feed_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.feed_tap(inputs.feed(spark, data_dir))


def metric_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.metric_board(inputs.feed(spark, data_dir), inputs.instruments(spark, data_dir))


def symbol_board(spark: SparkSession, data_dir: str) -> DataFrame:
    board, _ = boards.symbol_board(inputs.feed(spark, data_dir), inputs.instruments(spark, data_dir))
    return board


def index_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.index_board(inputs.feed(spark, data_dir))


def live_symbol_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.live_symbol_board(symbol_snapshot(spark, data_dir))


# Submitted trades --------------------------------------------------------------------------------


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.extract_headers(inputs.trade_log(spark, data_dir), inputs.reply_log(spark, data_dir))


def stamp_requests(spark: SparkSession, data_dir: str, client_id: str = "client-1") -> DataFrame:
    return submissions.stamp_requests(inputs.valid(spark, data_dir), client_id)


def route_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.route_trades(inputs.classified(spark, data_dir))


def acknowledge_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.acknowledge_trades(inputs.classified(spark, data_dir))


def match_replies(spark: SparkSession, data_dir: str, timeout_seconds: float = 60.0) -> DataFrame:
    return submissions.match_replies(inputs.trade_log(spark, data_dir), inputs.reply_log(spark, data_dir), timeout_seconds)
