"""Amenity, ranking, quality and sketch jobs against brute-force statements."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from rentgauge.config import DEFAULT_ZIPS
from rentgauge.plans import catchments, quality, rents, reviews, scores
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def scoped_holdings(root):
    p = read(root, "property")
    scope = set(p[p.zip.isin(DEFAULT_ZIPS)].id)
    m = read(root, "property_amenity_map").dropna(subset=["amenity"])
    m = m[m.property.isin(scope)]
    held = defaultdict(set)
    for a, q in zip(m.amenity.astype("int64"), m.property):
        held[q].add(a)
    return held


def test_components(spark, root):
    props = set(read(root, "property").id)
    schools = set(read(root, "school").id)
    ps = read(root, "property_school")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = [(p, s) for p, s in zip(ps.property, ps.school) if p in props and s in schools]
    for p, s in edges:
        parent[find(("p", p))] = find(("s", s))
    comp = defaultdict(set)
    comp_s = defaultdict(set)
    for p, s in edges:
        comp[find(("p", p))].add(p)
        comp_s[find(("p", p))].add(s)
    want = {p: (min(m), len(m), len(comp_s[root_])) for root_, m in comp.items() for p in m}
    got = {r.property: (r.component_id, r.component_properties, r.component_schools)
           for r in catchments.school_catchment_components(spark, root).collect()}
    assert got == want


def test_exact_quantiles(spark, root):
    got = {r.zip: (r.n, r.p25, r.p50, r.p90) for r in rents.rent_quantiles_by_zip(spark, root).collect()}
    approx = {r.zip: r for r in rents.rent_quantiles_approx(spark, root).collect()}
    p = read(root, "property").dropna(subset=["zip", "price_range"])
    vals = defaultdict(list)
    import re

    for z, pr in zip(p.zip, p.price_range):
        m = re.fullmatch(r"\+?([0-9]+)-\+?([0-9]+)-*", pr)
        if pr.startswith("0-0") or not m:
            continue
        lo, hi = int(m.group(1)), int(m.group(2))
        if lo < 2**31 and hi < 2**31:
            vals[int(z)].append(lo)
    want = {}
    for z, v in vals.items():
        v.sort()
        n = len(v)
        want[z] = (n, *[v[math.ceil(q * n) - 1] for q in (0.25, 0.5, 0.9)])
    assert got == want
    for z, (n, *qs) in want.items():
        v = sorted(vals[z])
        a = approx[z]
        assert a.n == n
        for q, est in zip((0.25, 0.5, 0.9), (a.p25, a.p50, a.p90)):
            r = math.ceil(q * n)
            slack = 0.01 * n
            lo_v = v[max(0, math.floor(r - slack) - 1)]
            hi_v = v[min(n - 1, math.ceil(r + slack) - 1)]
            assert lo_v <= est <= hi_v


def test_heavy_hitters(spark, root):
    import regex

    text = read(root, "review").content.dropna()
    counts = Counter(w for t in text for w in regex.findall(r"\p{L}+", t.lower()))
    total = sum(counts.values())
    s = 0.001
    got = {r.word: r.est_count for r in reviews.review_term_heavy_hitters(spark, root, s).collect()}
    for w, c in counts.items():
        if c >= s * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.5 * s * total
        assert counts[w] <= est <= counts[w] + 0.5 * s * total


def test_df_approx(spark, root):
    m = read(root, "property_amenity_map").dropna(subset=["amenity"])
    exact = m.groupby("amenity").property.nunique()
    for r in reviews.amenity_df_approx(spark, root).collect():
        assert abs(r.df_est - exact[r.amenity]) <= 0.05 * exact[r.amenity]


def test_duplicate_reviews(spark, root):
    import re

    r = read(root, "review")
    groups = defaultdict(list)
    for rid, p, c in zip(r.review_id, r.property, r.content):
        if c is None:
            continue
        norm = re.sub(r"\s+", " ", c.strip())
        if norm:
            groups[(p, norm)].append(rid)
    want = {rid: (len(g), min(g)) for g in groups.values() if len(g) > 1 for rid in g}
    got = {x.review_id: (x.group_size, x.keep_id)
           for x in quality.duplicate_reviews(spark, root).collect()}
    assert got == want


def test_quality_report_shape(spark, root):
    rows = quality.data_quality_report(spark, root).collect()
    assert len(rows) == 21
    p = read(root, "property")
    by = {(r.table_name, r.check): r for r in rows}
    assert by[("property", "null_zip")].bad_rows == p.zip.isna().sum()
    m = read(root, "property_amenity_map")
    assert by[("property_amenity_map", "repeated_row")].bad_rows == len(m) - len(m.drop_duplicates())


def test_orphans(spark, root):
    ps = read(root, "property_school")
    schools = set(read(root, "school").id)
    want = Counter(s for s in ps.school if s not in schools)
    got = {r.missing_id: r.row_count for r in quality.orphan_links(spark, root).collect()
           if r.table_name == "property_school" and r.column_name == "school"}
    assert got == dict(want)


def test_rating_model_beats_baseline(spark):
    root = data_dir("sf0.01")
    rep = reviews.rating_model_report(spark, root).first()
    assert rep.model_mae <= 0.8 * rep.baseline_mae
