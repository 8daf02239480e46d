"""Record decoding, profiles and record audits against plain-Python statements."""

import math
import struct

import pytest

from rentgauge.plans import messages, profile_store
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_decode(spark, root):
    want = brute.decode(brute.records(root))
    got = messages.message_decode(spark, root).toPandas()
    assert len(got) == len(want)
    key = ["topic", "topic_partition", "msg_offset"]
    m = want.merge(got, on=key, suffixes=("_w", "_g"))
    assert len(m) == len(want)
    assert (m.property_w == m.property_g).all()
    for a, b in zip(m.num_value_w, m.num_value_g):
        assert (pd_isnan(a) and pd_isnan(b)) or a == b


def pd_isnan(x):
    return x is None or (isinstance(x, float) and math.isnan(x))


def test_profile(spark, root):
    want = brute.profile(brute.decode(brute.records(root)))
    got = {r.property: r.asDict() for r in messages.property_profile(spark, root).collect()}
    assert set(got) == set(want)
    for p, cols in want.items():
        for t, v in cols.items():
            g = got[p][t]
            if t == "updated_at":
                assert g == v.to_pydatetime()
            else:
                assert brute.same_value(v, g) or (pd_isnan(v) and pd_isnan(g)), (p, t, v, g)


def test_profile_as_of_latest_equals_profile(spark, root):
    from datetime import datetime

    a = messages.profile_as_of(spark, root, datetime(2100, 1, 1))
    b = messages.property_profile(spark, root)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_upsert_equals_profile(spark, root, tmp_path):
    a = profile_store.profile_upsert(spark, root, store=str(tmp_path / "store"))
    b = messages.property_profile(spark, root)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_compaction(spark, root):
    df = brute.records(root).drop_duplicates(["topic", "topic_partition", "msg_offset"])
    want = set()
    for (t, k), g in df.groupby(["topic", df.key.map(bytes)]):
        last = g.sort_values("msg_offset").iloc[-1]
        if last.value is not None:
            want.add((t, last.topic_partition, last.msg_offset))
    got = {(r.topic, r.topic_partition, r.msg_offset)
           for r in messages.topic_compaction(spark, root).collect()}
    assert got == want


def test_late_records(spark, root):
    df = brute.records(root).drop_duplicates(["topic", "topic_partition", "msg_offset"])
    want = {}
    for _, g in df.groupby(["topic", "topic_partition"]):
        g = g.sort_values("msg_offset")
        prior = g.msg_ts.cummax().shift(1)
        for r, pm in zip(g.itertuples(), prior):
            if pm is not None and not (isinstance(pm, float)) and (pm - r.msg_ts).total_seconds() > 3600:
                want[(r.topic, r.topic_partition, r.msg_offset)] = (pm - r.msg_ts).total_seconds()
    got = {(r.topic, r.topic_partition, r.msg_offset): r.lateness_seconds
           for r in messages.late_record_audit(spark, root).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_price_changes(spark, root):
    dec = brute.decode(brute.records(root))
    dec = dec[dec.topic.isin(["minprice", "maxprice"]) & ~dec.is_tombstone]
    want = set()
    for _, g in dec.sort_values(["msg_ts", "msg_offset"]).groupby(["property", "topic"]):
        vals = list(g.num_value)
        for i in range(1, len(vals)):
            a, b = vals[i - 1], vals[i]
            if not ((math.isnan(a) and math.isnan(b)) or a == b):
                want.add((g.iloc[i].topic, int(g.iloc[i].msg_offset)))
    got = {(r.topic, r.msg_offset) for r in messages.price_change_log(spark, root).collect()}
    assert got == want


def test_history_versions_chain(spark, root):
    hist = messages.profile_history(spark, root).toPandas()
    for _, g in hist.sort_values("valid_from").groupby(["property", "topic"]):
        assert g.valid_to.iloc[-1] is None or str(g.valid_to.iloc[-1]) in ("NaT", "None")
        assert list(g.valid_to.iloc[:-1]) == list(g.valid_from.iloc[1:])


def test_diff_is_empty_for_equal_instants(spark, root):
    from datetime import datetime

    t = datetime(2026, 7, 15)
    assert messages.profile_diff(spark, root, t, t).count() == 0


def test_documents_parse(spark, root):
    import json

    for r in messages.profile_documents(spark, root).limit(200).collect():
        d = json.loads(r.doc)
        assert d["id"] == r.property
        assert set(d) == {"id", "name", "address", "zip", "minprice", "maxprice", "amenity",
                          "expense", "reviewscore", "schoolscore", "schoolname", "schoolrating",
                          "updated_at"}
        assert d["updated_at"].endswith("Z")
