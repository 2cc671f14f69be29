"""Trade payloads by hand: what is accepted, and the reason for each rejection."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwise.functions.text import two_decimals
from tickwise.operators.ordering import count_at_most
from tickwise.operators.trades import classify_trades, ingest_trades
from tickwise.plans import batch
from tickwise.plans.jobs import write_log

# Made-up payloads for one instrument with code ACME; (payload, reason, price, volume).
PAYLOADS = [
    ('{"symbol":"ACME","volume":3,"price":10.005}', None, "10.01", 3),
    ('  {"price": 2, "symbol": "ACME"}\n', None, "2.00", 0),
    ('{"symbol":"ACME"}', None, "0.00", 0),
    (None, "null_payload", None, None),
    ("null", "malformed", None, None),
    ('{"symbol":"ACME","volume":3', "malformed", None, None),
    ('{"symbol":"ACME","volume":3,"price":1} junk', "malformed", None, None),
    ('{"symbol":"ACME","price":1}{"symbol":"ACME"}', "malformed", None, None),
    ('{"symbol":"ACME","price":1}] junk', "malformed", None, None),
    ('{"symbol":"ACME","price":1}} junk', "malformed", None, None),
    ('{"symbol":"ACME","price":1},{"symbol":"ACME"}', "malformed", None, None),
    ('{"symbol":"ACME","volume":1.5,"price":1}', "malformed", None, None),
    ('{"symbol":"ACME","volume":3000000000,"price":1}', "malformed", None, None),
    ('{"symbol":"ACME","volume":3,"price":"1"}', "malformed", None, None),
    ('{"symbol":"ACME","price":1,"note":"a, NaN, b"}', "unknown_field", None, None),
    ('{"symbol":"acme","price":1}', "unknown_symbol", None, None),
    ('{"symbol":7,"price":1}', "unknown_symbol", None, None),
    ('{"symbol":"ACME","price":NaN}', "bad_price", None, None),
    ('{"symbol":"ACME","price": -Infinity ,"volume":1}', "bad_price", None, None),
    ('{"symbol":"ACME","price":"NaN"}', "bad_price", None, None),
    ('{"symbol":"ACME","price":1e17}', "bad_price", None, None),
]


@pytest.fixture(scope="module")
def log(spark):
    at = datetime.datetime(2026, 3, 2, 10)
    rows = [
        (None, p.encode() if p else None, "trades", 0, i, at, 0, None) for i, (p, *_) in enumerate(PAYLOADS)
    ]
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>"
    )
    return spark.createDataFrame(rows + rows[:3], schema)


def test_every_reason(spark, log):
    instruments = spark.createDataFrame([("ACM", "ACME", "Acme", 0)], "symbol string, code string, name string, listing_order long")
    rows = classify_trades(log, instruments).orderBy("offset").collect()
    assert len(rows) == len(PAYLOADS)
    for row, (payload, reason, price, volume) in zip(rows, PAYLOADS, strict=True):
        expected = (reason, Decimal(price) if price else None, volume, None if reason else "ACM")
        assert (row.reject_reason, row.price, row.volume, row.symbol) == expected, payload


def test_copies_are_dropped_before_payloads_are_decoded(spark, log):
    instruments = spark.createDataFrame([("ACM", "ACME", "Acme", 0)], "symbol string, code string, name string, listing_order long")
    plan = classify_trades(log, instruments)._jdf.queryExecution().analyzed().toString()
    assert plan.rindex("parse_json") < plan.index("Aggregate [offset")


def test_parsed_flag(log):
    parsed = {r.offset: r.parsed for r in ingest_trades(log).collect()}
    assert len(parsed) == len(PAYLOADS)
    assert parsed[0] and parsed[17] and not parsed[6] and not parsed[7]


def test_two_decimals_of_any_size(spark):
    values = [(0.125,), (1.005,), (1e15,), (1e36,), (-1.5e300,), (None,)]
    texts = [r[0] for r in spark.createDataFrame(values, "x double").select(two_decimals("x")).collect()]
    assert texts[:3] == ["0.13", "1.01", "1000000000000000.00"]
    assert texts[3] == "1" + "0" * 36 + ".00"
    assert texts[4] == "-15" + "0" * 299 + ".00"
    assert texts[5] is None


def test_count_at_most(spark):
    for size in (0, 1, 7, 8, 5_000):
        bounds = [2.0 * i for i in range(size)]
        found = count_at_most(F.col("id").cast("double"), bounds).alias("n")
        for row in spark.range(-1, 20).select("id", found).collect():
            assert row.n == sum(b <= row.id for b in bounds)


def test_busy_topic_is_written_by_several_tasks(spark, tmp_path):
    # Small partitions would be joined into one otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = spark.range(20_000).selectExpr("'busy' as topic", "id as timestamp", "0 as src_partition", "id as src_offset")
    write_log(rows, str(tmp_path / "log"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    files = list((tmp_path / "log" / "topic=busy").glob("*.parquet"))
    assert len(files) > 1
    ranges = sorted(tuple(spark.read.parquet(str(f)).selectExpr("min(src_offset)", "max(src_offset)").first()) for f in files)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(str(tmp_path / "log")).count() == 20_000


def test_payloads_are_parsed_once(spark, small_dir):
    """However many fields a plan uses, and also where it keeps valid trades only."""
    for query in batch.symbol_stats, batch.split_invalid_trades, batch.clean_trades:
        plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
