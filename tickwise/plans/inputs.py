"""Shared inputs of the query plans, read from one data folder by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.dimensions import index_constituents
from tickwise.operators.feeds import feed_table, ingest_feed
from tickwise.operators.shares import ingest_shares, shares_table
from tickwise.operators.trades import classify_trades, valid_trades
from tickwise.session import materialize
from tickwise.sources.logs import read_log
from tickwise.sources.tables import read_index_defs, read_instruments, table_path


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "trade_log"))


def reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "reply_log"))


def share_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "share_log"))


def feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "feed_log"))


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_instruments(spark, table_path(data_dir, "instruments"))


def index_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_index_defs(spark, table_path(data_dir, "index_defs"))


def constituents_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index constituents, resolved once, for plans that join them repeatedly."""
    return materialize(index_constituents(index_defs(spark, data_dir), instruments(spark, data_dir)))


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_trades(trade_log(spark, data_dir), instruments(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trades(classified(spark, data_dir))


def valid_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades, decoded once and materialized, for plans that scan them repeatedly."""
    return materialize(valid(spark, data_dir).drop("key", "headers"))


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares_table(ingest_shares(share_log(spark, data_dir)))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_table(ingest_feed(feed_log(spark, data_dir)))
