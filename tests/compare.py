"""Row-set comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LISTING = ("property", "amenity", "property_amenity_map", "expenses", "review", "school",
           "property_school", "lexicon", "score_messages")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LISTING:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = normalise(tuple(r) for r in spark_df.select(*cols).collect())
    want = normalise(con.execute(sql).fetchall())
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} extra\n"
            f"missing sample: {missing}\nextra sample: {extra}")
