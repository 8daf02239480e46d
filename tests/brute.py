"""Plain-Python statements of record jobs, for comparison on small tables."""

from __future__ import annotations

import math
import os
import struct

import pandas as pd

DOUBLE = {"amenity", "expense", "reviewscore", "schoolscore", "schoolrating", "minprice", "maxprice"}
TEXT = {"name", "address", "zip", "schoolname"}


def records(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "score_messages.parquet"))


def decode(df: pd.DataFrame) -> pd.DataFrame:
    out = []
    seen = set()
    for r in df.itertuples(index=False):
        rid = (r.topic, r.topic_partition, r.msg_offset)
        if rid in seen:
            continue
        key, value = r.key, r.value
        if r.topic not in DOUBLE | TEXT or len(key) != 8:
            continue
        num = text = None
        if value is not None:
            if r.topic in DOUBLE:
                if len(value) != 8:
                    continue
                num = struct.unpack("<d", value)[0]
            else:
                try:
                    text = value.decode("utf-8")
                except UnicodeDecodeError:
                    continue
        seen.add(rid)
        out.append((r.topic, struct.unpack(">q", key)[0], r.topic_partition, r.msg_offset,
                    r.msg_ts, num, text, value is None))
    return pd.DataFrame(out, columns=["topic", "property", "topic_partition", "msg_offset", "msg_ts",
                                      "num_value", "text_value", "is_tombstone"])


def profile(dec: pd.DataFrame) -> dict:
    prof = {}
    for (p, t), g in dec.sort_values(["msg_ts", "msg_offset"]).groupby(["property", "topic"]):
        last = g.iloc[-1]
        v = last.num_value if t in DOUBLE else last.text_value
        prof.setdefault(p, {})[t] = None if last.is_tombstone else v
    for p, g in dec.groupby("property"):
        prof[p]["updated_at"] = g.msg_ts.max()
    return prof


def same_value(a, b) -> bool:
    if a is None or (isinstance(a, float) and pd.isna(a) and not isinstance(b, float)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
