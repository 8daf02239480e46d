"""Strict cost ranges, loose price ranges and the priced rule on edge texts."""

import pytest
from pyspark.sql import functions as F

from rentgauge.functions.ranges import price_bounds, priced, range_bounds

CASES = [
    # text, priced, strict (lo, hi) or None, loose (lo, hi) or None
    ("10-20", True, (10, 20), (10.0, 20.0)),
    ("10-20-", True, (10, 20), (10.0, 20.0)),
    ("+5-10", True, (5, 10), (5.0, 10.0)),
    ("20-10", True, (20, 10), (20.0, 10.0)),
    ("0-900", True, (0, 900), (0.0, 900.0)),
    ("0-0", False, (0, 0), (0.0, 0.0)),
    ("0-050", False, (0, 50), (0.0, 50.0)),
    ("1-2-3", True, None, (1.0, 2.0)),
    ("9.5-12", True, None, (9.5, 12.0)),
    (" 10-20", True, None, (10.0, 20.0)),
    ("1-99999999999", True, None, (1.0, 99999999999.0)),
    ("900", True, None, None),
    ("-5-10", True, None, None),
    ("$1,200-$1,500", True, None, None),
    ("", True, None, None),
    (None, False, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    valid, lo, hi = range_bounds(F.col("raw"))
    plo, phi = price_bounds(F.col("raw"))
    rows = df.select("raw", priced(F.col("raw")).alias("p"), valid.alias("v"), lo.alias("lo"),
                     hi.alias("hi"), plo.alias("plo"), phi.alias("phi")).collect()
    return {r.raw: r for r in rows}


@pytest.mark.parametrize("text,is_priced,strict,loose", CASES)
def test_range(parsed, text, is_priced, strict, loose):
    r = parsed[text]
    assert bool(r.p) == is_priced
    assert r.v == (strict is not None)
    assert (None if strict is None else (r.lo, r.hi)) == strict
    if loose is None:
        assert r.plo is None or r.phi is None
    else:
        assert (r.plo, r.phi) == loose
