"""Reports on a few trades worked out by hand, and their laws on the small tables."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tickwise.plans import batch
from tickwise.plans import reports as plans

VALID = "topic string, partition int, offset bigint, timestamp timestamp, symbol string, price decimal(18,2), volume int"


def at(day, hour, minute=0, second=0, ms=0):
    return datetime.datetime(2026, 3, day, hour, minute, second, ms * 1000, tzinfo=datetime.UTC)


def trade(offset, time, symbol, price, volume):
    return ("t", 0, offset, time, symbol, Decimal(price), volume)


@pytest.fixture(scope="module")
def valid(spark):
    rows = [
        trade(0, at(2, 10, 0, 1), "A", "10.00", 2),
        trade(1, at(2, 10, 0, 59), "A", "12.00", 1),
        trade(2, at(2, 10, 0, 30), "A", "9.00", 0),
        trade(3, at(2, 10, 1), "A", "11.00", 0),
        trade(4, at(4, 0), "A", "5.50", 4),
        trade(5, at(3, 23, 59, 59), "B", "0.00", 1),
        trade(6, at(4, 9), "B", "3.00", 1),
    ]
    return spark.createDataFrame(rows, VALID)


def test_contributions_add_up_to_the_move(spark, small_dir):
    def levels(day):
        return {r.index_name: r.level for r in plans.index_level_at(spark, small_dir, at(day, 16)).collect()}

    start, end = levels(2), levels(6)
    moves = plans.index_attribution(spark, small_dir).groupBy("index_name").agg(F.sum("contribution").alias("move"))
    assert end
    for row in moves.where("move is not null").collect():
        assert row.move == pytest.approx(end[row.index_name] - start.get(row.index_name, 0.0))


def test_expected_feed_values_equal_the_last_updates(spark, small_dir):
    from tickwise.plans.jobs import aggregator_job

    last = aggregator_job(spark, small_dir).groupBy("feed", "key").agg(
        F.max_by(F.struct("value"), F.struct("timestamp", "topic", "partition", "offset"))["value"].alias("value")
    )
    updates = {(r.feed, r.key): r.value for r in last.where("value is not null").collect()}
    values = {(r.feed, r.key): r.value for r in plans.current_feed_values(spark, small_dir).collect()}
    assert {k: v for k, v in values.items() if k[0] != "t-indexes"} == pytest.approx(updates)


def test_last_index_level_is_the_current_one(spark, small_dir):
    late = plans.index_level_at(spark, small_dir, at(30, 0)).drop("as_of")
    now = batch.index_level(spark, small_dir).select(*late.columns)
    assert sorted(late.collect()) == sorted(now.collect())
