"""Streams over files that arrive one after another, against one batch over all of them."""

from functools import reduce

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.trades import classify_trades, clean_trades
from tickwise.plans import batch, inputs
from tickwise.sources.logs import read_log
from tickwise.sources.tables import table_path
from tickwise.streaming import arrivals


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """Every record from its first landing, then classified at once."""
    logs = [
        read_log(spark, table_path(small_dir, name)).withColumn("landing", F.lit(n))
        for n, name in enumerate(arrivals.LANDINGS)
    ]
    first = Window.partitionBy("topic", "partition", "offset").orderBy("landing")
    rows = reduce(lambda a, b: a.unionByName(b), logs).withColumn("_n", F.row_number().over(first)).where("_n = 1")
    return clean_trades(classify_trades(rows, inputs.instruments(spark, small_dir), ("landing",)), ("landing",)).cache()


def test_no_empty_text_is_cast_to_a_landing(spark, small_dir):
    plan = arrivals.arrived(spark, small_dir, arrivals.LANDINGS)._jdf.queryExecution().analyzed().toString()
    assert "nullif(regexp_extract(" in plan


def test_landing_equals_one_batch(spark, small_dir, landed):
    got = arrivals.trade_landing(spark, small_dir)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, landed.select(*got.columns).collect()))
    first = got.where("landing = 0").drop("landing")
    assert sorted(map(repr, first.collect())) == sorted(
        map(repr, batch.clean_trades(spark, small_dir).select(*first.columns).collect())
    )


def test_updates_equal_a_walk(spark, small_dir, landed):
    worth, high, low, expected = {}, {}, {}, {}
    for t in landed.orderBy("landing", "timestamp", "topic", "partition", "offset").collect():
        worth[t.symbol] = worth.get(t.symbol, 0) + t.price * t.volume
        high[t.symbol] = max(high.get(t.symbol, t.price), t.price)
        low[t.symbol] = min(low.get(t.symbol, t.price), t.price)
        expected[t.topic, t.partition, t.offset] = (t.landing, float(worth[t.symbol]), high[t.symbol], low[t.symbol])
    rows = arrivals.symbol_updates(spark, small_dir).collect()
    assert len(rows) == len(expected)
    got = {(r.topic, r.partition, r.offset): (r.landing, r.running_worth, r.high, r.low) for r in rows}
    assert got == expected


def test_restated_bars_equal_a_walk(spark, small_dir, landed):
    bars, published, expected = {}, {}, {}
    rows = landed.orderBy("landing", "timestamp", "topic", "partition", "offset").collect()
    for t in rows:
        bar = (t.symbol, t.timestamp.replace(minute=0, second=0, microsecond=0))
        bars.setdefault(bar, []).append(t)
    for bar, trades in bars.items():
        for n in sorted({t.landing for t in trades}):
            seen = sorted((t for t in trades if t.landing <= n), key=lambda t: (t.timestamp, t.topic, t.partition, t.offset))
            prices, volume = [t.price for t in seen], sum(t.volume for t in seen)
            worth = float(sum(t.price * t.volume for t in seen))
            measures = (prices[0], max(prices), min(prices), prices[-1], len(seen), volume, worth / volume if volume else None)
            expected[n, *bar] = (*measures, published.get(bar))
            published[bar] = n
    got = {tuple(r)[:3]: tuple(r)[3:] for r in arrivals.bar_restatement(spark, small_dir).collect()}
    assert any(row[-1] is not None for row in expected.values())
    assert got == expected


def test_replay_repeats_the_total(spark, small_dir):
    runs = arrivals.replay(spark, small_dir).orderBy("run").collect()
    assert [r.mode for r in runs] == ["start", *["resume"] * 4, "replay"]
    assert runs[0].total_worth == batch.grand_total(spark, small_dir).first().total_worth
    assert runs[5].total_worth == runs[4].total_worth
    assert runs[5].records == sum(r.records for r in runs[:5])
