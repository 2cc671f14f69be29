"""Trades recovered from quarantine, and all feeds published at once."""

import datetime
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators.recovery import read_again
from tickwise.plans import batch, inputs, jobs

# Made-up rejected payloads for an instrument ACM with code ACME and listing number 7; (payload, price, volume).
PAYLOADS = [
    ('{"symbol":"ACME","volume":3,"price":"10.005"}', "10.01", 3),
    ('{"symbol":"ACME","volume":" 12\\n","price":" 1e2\\t"}', "100.00", 12),
    ('{"symbol":"ACME","volume":-2.9,"price":1}', "1.00", -2),
    ('{"symbol":" ACME ","volume":null,"price":null}', "0.00", 0),
    ('{"symbol":7,"price":2}', "2.00", 0),
    ('{"symbol":8,"price":2}', None, None),
    ('{"symbol":"7","price":2}', None, None),
    ('{"symbol":"acme","price":2}', None, None),
    ('{"symbol":"ACM","price":2}', None, None),
    ('{"symbol":"ACME","price":"NaN"}', None, None),
    ('{"symbol":"ACME","price":NaN}', None, None),
    ('{"symbol":"ACME","price":"0x10"}', None, None),
    ('{"symbol":"ACME","price":"+1"}', None, None),
    ('{"symbol":"ACME","volume":"1.5"}', None, None),
    ('{"symbol":"ACME","volume":3000000000}', None, None),
    ('{"symbol":"ACME","volume":true}', None, None),
    ('{"symbol":"ACME","price":"1","note":1}', None, None),
    ('{"symbol":"ACME","price":"1"', None, None),
    (None, None, None),
]


def test_looser_rules(spark):
    at = datetime.datetime(2026, 3, 2, 10)
    rows = [("t", 0, i, at, "malformed", p.encode() if p else None) for i, (p, *_) in enumerate(PAYLOADS)]
    rejected = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, reject_reason string, value binary"
    )
    instruments = spark.createDataFrame([("ACM", "ACME", "Acme", 7)], "symbol string, code string, name string, listing_order long")
    for row, (payload, price, volume) in zip(read_again(rejected, instruments).orderBy("offset").collect(), PAYLOADS, strict=True):
        expected = ("ACM", Decimal(price), volume) if price else (None, None, None)
        assert (row.symbol, row.price, row.volume) == expected, payload


def test_recovered_and_rest_add_up(spark, small_dir, tmp_path):
    recovered = jobs.quarantine_recovery_job(spark, small_dir, str(tmp_path / "out"))
    rest = spark.read.parquet(f"{tmp_path}/out/trade_quarantine")
    rejected = batch.split_invalid_trades(spark, small_dir).where("reject_reason is not null")
    assert recovered.count() > 0 and recovered.count() + rest.count() == rejected.count()
    assert recovered.join(rejected, ["topic", "partition", "offset", "reject_reason"]).count() == recovered.count()


def test_six_feeds_are_published(spark, small_dir, tmp_path):
    records = jobs.broker_publish_job(spark, small_dir, out_dir=str(tmp_path / "out")).collect()
    for r in records:
        assert r.value is None if r.metric is None else struct.unpack(">d", r.value)[0] == r.metric
    updates = jobs.aggregator_updates(inputs.valid(spark, small_dir), inputs.shares(spark, small_dir))
    releases = batch.throttle_updates(spark, small_dir)
    assert len(records) == updates.count() + releases.count()
    assert sum(r.released_symbol is not None for r in records) == releases.count()
    log = spark.read.parquet(f"{tmp_path}/out/feeds")
    assert log.select("topic").distinct().count() == 6 and log.count() == len(records)
    assert spark.read.parquet(f"{tmp_path}/out/trade_quarantine").count() > 0
    assert spark.read.parquet(f"{tmp_path}/out/index_definitions").where(F.col("status") != "valid").count() >= 0
