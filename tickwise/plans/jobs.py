"""End-to-end batch jobs: the aggregation and index topologies, the trade
receiver, the request round trip and the latest-value table merge.

Each job function takes ``(spark, data_dir)`` and returns its main output as
a DataFrame, so it can be inspected, tested or chained.  Jobs that publish
write their logs (one sub-folder per topic or destination, Kafka's column
layout) and quarantines into ``out_dir``, a new folder that is by default one
under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import encode_float64_be, utf8
from tickwise.operators import boards, changelogs, dimensions, indexes, recovery, submissions, throttle, trades
from tickwise.plans import inputs, landing
from tickwise.schemas import (
    INDEX_FEED,
)
from tickwise.session import materialize, new_run_dir
from tickwise.sources.logs import write_kafka
from tickwise.sources.upserts import LatestValues

FEED_COLUMNS = ["feed", "key", "topic", "partition", "offset", "timestamp", "value"]


def aggregator_updates(valid: DataFrame, shares: DataFrame) -> DataFrame:
    """Every update of the five aggregation feeds, keyed by its triggering record."""
    nothing = valid.sparkSession.createDataFrame([], changelogs.TICKER_STATE)
    return changelogs.feed_updates(changelogs.running_values(valid, shares, nothing))


def feed_records(updates: DataFrame) -> DataFrame:
    """Feed updates in the log layout: UTF-8 key, 8-byte big-endian double, null for deletes."""
    return updates.select(
        F.col("feed").alias("topic"),
        utf8("key").alias("key"),
        encode_float64_be("value").alias("value"),
        "timestamp",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def write_log(
    records: DataFrame, path: str, by: str = "topic", sort_cols: list[str] | None = None, mode: str = "error"
) -> None:
    """Write records as one sub-folder per topic (or destination), sorted within files.

    Each output file is sorted by ``sort_cols`` (default: timestamp and source
    position), and files hold consecutive ranges, so a reader replays a key's
    updates in log order while no task writes a whole busy topic.
    """
    order = sort_cols or ["timestamp", "src_partition", "src_offset"]
    records.repartitionByRange(by, *order).sortWithinPartitions(by, *order).write.mode(mode).partitionBy(by).parquet(path)


def publish(updates: DataFrame, out_dir: str, value: str = "value") -> DataFrame:
    """Write updates as the table ``updates`` and, per feed, as a log under ``feeds``; return the table."""
    updates.write.parquet(f"{out_dir}/updates")
    written = updates.sparkSession.read.schema(updates.schema).parquet(f"{out_dir}/updates")
    write_log(feed_records(written.withColumn("value", F.col(value))), f"{out_dir}/feeds")
    return written


def aggregator_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The aggregation topology: land trades and shares, publish the five feeds, return every update."""
    out = out_dir or new_run_dir(spark, "aggregator")
    updates = aggregator_updates(landing.land_trades(spark, data_dir, out), landing.land_shares(spark, data_dir, out))
    return publish(updates.select(*FEED_COLUMNS), out)


def index_updates(
    spark: SparkSession, data_dir: str, valid: DataFrame, limit_seconds: float = throttle.DEFAULT_LIMIT_SECONDS
) -> DataFrame:
    """The current level of an index at each throttle release."""
    constituents = inputs.constituents_once(spark, data_dir)
    releases = throttle.throttle_releases(valid, constituents, limit_seconds)
    levels = indexes.index_level_updates(valid, constituents, dimensions.index_divisor(constituents))
    return throttle.index_publications(releases, levels, INDEX_FEED)


def index_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit_seconds: float = throttle.DEFAULT_LIMIT_SECONDS,
) -> DataFrame:
    """The index topology: judge the definitions, publish levels as the index log, return every update."""
    out = out_dir or new_run_dir(spark, "index")
    report = dimensions.index_definition_report(inputs.index_defs(spark, data_dir), inputs.instruments(spark, data_dir))
    report.write.parquet(f"{out}/index_definitions")
    valid = inputs.valid_once(spark, data_dir)
    return publish(index_updates(spark, data_dir, valid, limit_seconds), out, value="level")


def broker_publish_job(
    spark: SparkSession, data_dir: str, servers: str | None = None, out_dir: str | None = None,
    limit_seconds: float = throttle.DEFAULT_LIMIT_SECONDS,
) -> DataFrame:
    """Compute all six metric feeds and publish them to the broker at ``servers``, or else as logs under ``feeds``.

    Invalid trades and share records go to quarantines and rejected index
    definitions to a report, all in ``out_dir``.  Returns the published records.
    """
    out = out_dir or new_run_dir(spark, "broker-publish")
    valid, counts = landing.land_trades(spark, data_dir, out), landing.land_shares(spark, data_dir, out)
    report = dimensions.index_definition_report(inputs.index_defs(spark, data_dir), inputs.instruments(spark, data_dir))
    report.write.parquet(f"{out}/index_definitions")
    levels = index_updates(spark, data_dir, valid, limit_seconds).withColumnRenamed("level", "value")
    updates = aggregator_updates(valid, counts).unionByName(levels, allowMissingColumns=True)
    records = updates.select(
        F.col("feed").alias("topic"), utf8("key").alias("key"), encode_float64_be("value").alias("value"),
        F.col("value").alias("metric"), "timestamp", F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "released_symbol",
    )
    records.write.parquet(f"{out}/records")
    written = spark.read.schema(records.schema).parquet(f"{out}/records")
    order = ["timestamp", "src_topic", "src_partition", "src_offset"]
    if servers:
        write_kafka(written, servers, order)
    else:
        write_log(written, f"{out}/feeds", sort_cols=order)
    return written


def quarantine_recovery_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read rejected trades again by looser rules: write the ``recovered`` ones, and the rest with their reasons."""
    out = out_dir or new_run_dir(spark, "quarantine-recovery")
    instruments = inputs.instruments(spark, data_dir)
    rejected = trades.quarantine(inputs.classified(spark, data_dir))
    reread = materialize(recovery.read_again(rejected, instruments))
    recovered = recovery.recovered_trades(reread)
    recovered.write.parquet(f"{out}/recovered")
    reread.where("symbol is null").select(rejected.columns).write.parquet(f"{out}/trade_quarantine")
    return recovered


def receiver_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trade receiver: forward each distinct valid request to its company's log and answer it.

    Invalid requests go to ``request_quarantine``.  Returns the answers.
    """
    out = out_dir or new_run_dir(spark, "receiver")
    classified = materialize(inputs.classified(spark, data_dir))
    position = ["src_partition", "src_offset"]
    write_log(submissions.route_trades(classified), f"{out}/forwarded", by="destination", sort_cols=position)
    replies = submissions.acknowledge_trades(classified)
    write_log(replies, f"{out}/replies", sort_cols=position)
    submissions.invalid_requests(classified).write.parquet(f"{out}/request_quarantine")
    return replies


def request_roundtrip_job(
    spark: SparkSession, data_dir: str, client_id: str = "client-1", timeout_seconds: float = 60.0
) -> DataFrame:
    """Stamp valid trades as requests, publish, receive, acknowledge and match each reply.

    The stamped requests form a request log at the trades' own positions and
    times; the receiver lands that log like any trade log and answers each
    distinct request once on its reply topic, at the request's time; the
    matcher then pairs every request with its first reply within the timeout.
    """
    valid = materialize(inputs.valid(spark, data_dir))
    stamped = submissions.stamp_requests(valid, client_id)
    times = valid.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "timestamp")
    requests = stamped.join(times.hint("merge"), ["src_partition", "src_offset"], "inner").select(
        "key",
        "value",
        "topic",
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        "timestamp",
        F.lit(0).alias("timestampType"),
        "headers",
    )
    request_log = materialize(requests)
    classified = trades.classify_trades(request_log, inputs.instruments(spark, data_dir))
    replies = submissions.acknowledge_trades(classified)
    times = request_log.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "timestamp")
    reply_log = replies.join(
        times.hint("merge"),
        ["src_partition", "src_offset"],
        "inner",
    ).select(
        "key",
        F.encode("body", "UTF-8").alias("value"),
        "topic",
        F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        "timestamp",
        F.lit(0).alias("timestampType"),
        "headers",
    )
    return submissions.match_replies(request_log, materialize(reply_log), timeout_seconds)


DEFAULT_CUTOFF = "2026-03-04 12:45:00"


def feed_snapshot_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build the stored latest-value table from records before ``cutoff``, then merge the rest into it."""
    table = LatestValues(spark, out_dir or new_run_dir(spark, "feed-snapshot"))
    feed = inputs.feed(spark, data_dir)
    before = F.col("timestamp") < F.to_timestamp(F.lit(cutoff))
    table.merge(feed.where(before), 0)
    table.merge(feed.where(~before), 1)
    return table.current()


def feed_tap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Print the worth feeds: one line per record to text files in ``lines``, with their number in ``count``."""
    out = out_dir or new_run_dir(spark, "feed-tap")
    passed = Observation("passed")
    tapped = boards.feed_tap(inputs.feed(spark, data_dir))
    tapped.observe(passed, F.count(F.lit(1)).alias("records")).write.parquet(f"{out}/records")
    spark.createDataFrame([(passed.get["records"],)], "records bigint").write.parquet(f"{out}/count")
    written = spark.read.schema(tapped.schema).parquet(f"{out}/records")
    written.select("line").write.text(f"{out}/lines")
    return written


def symbol_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-instrument board from the metric logs; keys that aren't listed tickers are reported in ``unlisted``."""
    board, unlisted = boards.symbol_board(inputs.feed(spark, data_dir), inputs.instruments(spark, data_dir))
    unlisted.write.parquet(f"{out_dir or new_run_dir(spark, 'symbol-board')}/unlisted")
    return board
