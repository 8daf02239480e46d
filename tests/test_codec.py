"""Message bytes agree with struct packing, both ways."""

import math
import struct

from pyspark.sql import functions as F

from rentgauge.functions.codec import bytes_to_double, bytes_to_long, double_to_bytes, long_to_bytes

VALUES = [0.0, -0.0, 1.5, -2.25, 1e-300, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308,
          float("inf"), float("-inf"), float("nan"), 123456.789, None]


def test_double_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v double")
    rows = df.select("v", double_to_bytes(F.col("v")).alias("b")).select(
        "v", "b", bytes_to_double(F.col("b")).alias("back")).collect()
    for r in rows:
        if r.v is None:
            assert r.b is None and r.back is None
            continue
        assert bytes(r.b) == struct.pack(">d", r.v)
        if math.isnan(r.v):
            assert math.isnan(r.back)
        else:
            assert struct.pack(">d", r.back) == struct.pack(">d", r.v)


def test_little_endian_decode(spark):
    raw = [(struct.pack("<d", v),) for v in VALUES if v is not None]
    df = spark.createDataFrame(raw, "b binary")
    for r in df.select("b", bytes_to_double(F.col("b"), "little").alias("v")).collect():
        want = struct.unpack("<d", bytes(r.b))[0]
        assert (math.isnan(want) and math.isnan(r.v)) or struct.pack("<d", r.v) == bytes(r.b)


def test_long_round_trip(spark):
    ids = [0, 1, -1, 100000000, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for r in df.select("id", long_to_bytes(F.col("id")).alias("k")).select(
            "id", "k", bytes_to_long(F.col("k")).alias("back")).collect():
        assert bytes(r.k) == struct.pack(">q", r.id) and r.back == r.id
    short = spark.createDataFrame([(b"\x00\x00\x00\x01",)], "k binary")
    assert short.select(bytes_to_long(F.col("k"))).first()[0] is None
