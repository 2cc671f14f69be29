import math
import struct
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.codecs import decode_float64_be, decode_int32_be, encode_float64_be, encode_int32_be
from tickwise.functions.payloads import with_fields, with_payload
from tickwise.functions.text import destination_name, two_decimals

DOUBLES = [0.0, -0.0, 1.0, -1.5, 230.0, 106.97, 0.1, 1e-310, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308,
           float("inf"), float("-inf"), 123456789.123, -9.87654321e-12, 2.0 ** 52, 2.0 ** 53 + 2]
INTS = [0, 1, -1, 2147483647, -2147483648, 1000, -123456]


def test_float64_round_trip_matches_ieee(spark):
    df = spark.createDataFrame([(x,) for x in DOUBLES] + [(None,)], "x double")
    rows = df.select("x", encode_float64_be("x").alias("b")).select("x", "b", decode_float64_be("b").alias("y")).collect()
    for r in rows:
        if r.x is None:
            assert r.b is None and r.y is None
            continue
        assert bytes(r.b) == struct.pack(">d", r.x)
        assert r.y == r.x and math.copysign(1, r.y) == math.copysign(1, r.x)


def test_float64_encoder_is_small_enough_for_the_jvm_to_compile(spark):
    encoded = spark.range(3).select((F.col("id") * 0.5).alias("x")).select(encode_float64_be("x").alias("b"))
    code = encoded._jdf.queryExecution().debug().codegenToSeq()
    assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) < 8000


def test_float64_decode_nan_and_wrong_width(spark):
    raw = [struct.pack(">d", float("nan")), b"\x00\x00\x00\x01", b"", None]
    rows = spark.createDataFrame([(b,) for b in raw], "b binary").select(decode_float64_be("b").alias("y")).collect()
    assert math.isnan(rows[0].y)
    assert rows[1].y is None and rows[2].y is None and rows[3].y is None
    nan_bytes = spark.range(1).select(encode_float64_be(F.lit(float("nan"))).alias("b")).first().b
    assert bytes(nan_bytes) == bytes.fromhex("7ff8000000000000")


def test_int32_round_trip_and_widths(spark):
    df = spark.createDataFrame([(x,) for x in INTS], "x int")
    for r in df.select("x", encode_int32_be("x").alias("b")).select("x", "b", decode_int32_be("b").alias("y")).collect():
        assert bytes(r.b) == struct.pack(">i", r.x) and r.y == r.x
    odd = spark.createDataFrame([(b"\x00\x01\x02",), (b"\x00" * 8,), (None,)], "b binary")
    assert [r.y for r in odd.select(decode_int32_be("b").alias("y")).collect()] == [None, None, None]


def test_two_decimals_rounds_half_up_on_shortest_text(spark):
    values = [0.125, 1.005, 2.5, -0.125, 12.34, 1e20, float("nan"), None]
    schema = T.StructType([T.StructField("x", T.DoubleType())])
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], schema).select(two_decimals("x").alias("t")).collect()]
    assert got == ["0.13", "1.01", "2.50", "-0.13", "12.34", "100000000000000000000.00", "NaN", None]


def test_destination_name_replaces_each_character(spark):
    names = ["Acme Corp.", "Müller & Söhne", "a_b-c.d"]
    got = [r.d for r in spark.createDataFrame([(n,) for n in names], "n string").select(destination_name("n").alias("d")).collect()]
    assert got == ["Acme_Corp.", "M_ller___S_hne", "a_b-c.d"]


def test_plain_payloads_are_described_like_other_json_without_being_parsed(spark):
    trades = [("SUE", "90", "853.56"), ("", "0", "0"), ("A b", "999999999", "1.005"), ("X", "7", "999999999999.999999999")]
    plain = [f'{{"symbol":"{code}","volume":{volume},"price":{price}}}' for code, volume, price in trades]
    turned = [f'{{"price":{price},"volume":{volume},"symbol":"{code}"}}' for code, volume, price in trades]
    log = spark.createDataFrame([(i, a.encode(), b.encode()) for i, (a, b) in enumerate(zip(plain, turned))], "id int, value binary, other binary")
    described = {r.id: r._p for r in with_payload(log).collect()}
    assert described == {r.id: r._p for r in with_payload(log.withColumn("value", F.col("other"))).collect()}
    assert described[2].price_decimal == Decimal("1.01") and described[2].code == "A b"
    assert with_fields(log, F.lit(None).cast("binary")).where("_fields is not null").count() == 0


def test_nearly_plain_payloads_keep_their_verdict(spark):
    # Made up for the test: payloads that differ from the plain form in one place.
    texts = ['{"symbol":"A","volume":01,"price":1}', '{"symbol":"A","volume":1,"price":1}x', '{"symbol":"A","volume":1,"price":"1"}',
             '{"symbol":"A","volume":1.5,"price":1}', '{"symbol":"\\u0041","volume":1,"price":1}\n']
    log = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "id int, value binary")
    p = {r.id: r._p for r in with_payload(log).collect()}
    assert p[0] is None and p[1] is None
    assert not p[2].price_ok and not p[3].volume_ok
    assert p[4].code == "A" and p[4].volume_ok and p[4].price_ok
