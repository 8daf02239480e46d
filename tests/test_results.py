"""Listing jobs against plain-Python statements of their results."""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentgauge.config import DEFAULT_ZIPS
from rentgauge.operators.skyline import skyline
from rentgauge.plans import consolidate, messages, quality, rents, reviews, scores
from rentgauge.sources.ingest import load_listing_tables
from tests.compare import normalise
from tests.conftest import data_dir
from tests.fixtures import golden_tables

SCORES = ("amenity", "expense", "review", "school")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet")).astype(object).where(lambda d: d.notna(), None)


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def scope_of(root):
    p = read(root, "property")
    return {i: z for i, z in zip(p.id, p.zip) if z in DEFAULT_ZIPS}


def finite(v):
    return v is not None and math.isfinite(v)


def mean(values):
    return sum(values) / len(values) if values else None


def test_skyline_keeps_equal_points(spark):
    points = [(i, float(i % 50), float(50 - i % 50)) for i in range(200)] + [(900 + i, 1.0, float(i)) for i in range(40)]
    best = [p for p in points if not any(q[1] >= p[1] and q[2] >= p[2] and q[1:] != p[1:] for q in points)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    assert rows(skyline(df, ["x", "y"])) == normalise(best)


def test_fee_types(spark, root):
    scope, kinds = scope_of(root), defaultdict(list)
    e = read(root, "expenses")
    for cost, p, fee in zip(e.cost, e.property, e.fee):
        m = re.fullmatch(r"\+?([0-9]+)-\+?([0-9]+)-*", cost or "")
        if p in scope and m and max(int(m[1]), int(m[2])) < 2**31:
            kind = None if fee is None else " ".join(fee.casefold().split())
            kinds[kind].append((p, int(m[1]), int(m[2])))
    want = [(k, len(v), len({p for p, _, _ in v}), mean([lo for _, lo, _ in v]), mean([hi for _, _, hi in v]),
             max(hi for _, _, hi in v)) for k, v in kinds.items()]
    assert rows(rents.fee_type_summary(spark, root)) == normalise(want)


def test_monthly_sentiment(spark, root):
    posted = dict(zip(*read(root, "review")[["review_id", "posted_at"]].T.values))
    months = defaultdict(list)
    for s in scores.review_sentence_sentiment(spark, root).collect():
        if posted[s.review_id] is not None:
            months[s.property, posted[s.review_id].date().replace(day=1)].append(s)
    want = [(p, month, len({s.review_id for s in v}), len(v), mean([s.sentiment for s in v]),
             mean([s.rating for s in v if s.rating is not None])) for (p, month), v in months.items()]
    assert rows(reviews.review_sentiment_monthly(spark, root)) == normalise(want)


def test_sentiment_words(spark, root):
    import regex

    scope, polarity = scope_of(root), dict(zip(*read(root, "lexicon")[["word", "polarity"]].T.values))
    uses, seen = Counter(), defaultdict(set)
    for s in scores.review_sentence_sentiment(spark, root).collect():
        for word in regex.findall(r"\p{L}+", s.sentence.lower()):
            if polarity.get(word):
                key = scope[s.property], "positive" if polarity[word] > 0 else "negative", word
                uses[key] += 1
                seen[key].add(s.review_id)
    want = []
    for group in {k[:2] for k in uses}:
        top = sorted((k for k in uses if k[:2] == group), key=lambda k: (-uses[k], k[2]))[:10]
        want += [(*group, i, k[2], uses[k], len(seen[k])) for i, k in enumerate(top, 1)]
    assert rows(reviews.sentiment_word_counts_by_zip(spark, root)) == normalise(want)


def test_orphans_of_every_link(spark, root):
    want = Counter()
    for name, column, target in (("property_amenity_map", "property", "property"),
                                 ("property_amenity_map", "amenity", "amenity"),
                                 ("property_school", "property", "property"), ("property_school", "school", "school")):
        known = set(read(root, target).id)
        want.update((name, column, int(v)) for v in read(root, name)[column] if v is not None and v not in known)
    assert rows(quality.orphan_links(spark, root)) == normalise((*k, n) for k, n in want.items())


def test_listings_scraped_twice(spark, root):
    def form(text):
        return None if text is None else " ".join(unicodedata.normalize("NFKC", text).casefold().split())

    groups = defaultdict(list)
    for r in read(root, "property").itertuples():
        key = r.zip, form(r.name), form(r.address)
        if None not in key:
            groups[key].append((r.scraped_at, r.id))
    want = [(i, len(g), max(g)[1]) for g in groups.values() if len(g) > 1 for _, i in g]
    assert rows(quality.property_duplicates(spark, root)) == normalise(want)


def test_each_profile_criterion(spark):
    # Made-up profiles.
    nan, inf = math.nan, math.inf
    profiles = spark.createDataFrame(
        [(1, " 75080 ", 100.0, 200.0, 1.0), (2, "75081", nan, inf, nan), (3, None, None, None, None),
         (4, "75080", inf, nan, inf)], "property long, zip string, minprice double, maxprice double, amenity double")

    def kept(**criteria):
        return {r.property for r in messages.profile_filter(profiles, **criteria).collect()}

    assert kept() == {1, 2, 3, 4}
    assert kept(zips=["75080"]) == {1, 4}
    assert kept(pmin=100) == {1, 4}
    assert kept(pmax=200) == {1}
    assert kept(min_scores={"amenity": 1.0}) == {1, 4}


def test_rejected_rows_keep_their_values(spark, work_dir):
    source = Path(work_dir) / "in"
    for name in ("amenity", "property_amenity_map", "expenses", "review", "school", "property_school", "lexicon"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    listings = spark.read.parquet(f"{data_dir('sf0.001')}/property.parquet")
    # A ZIP made up to be unreadable.
    dirty = listings.withColumn("zip", F.when(F.col("id") == listings.agg(F.min("id")).first()[0], "7525x")
                                .otherwise(F.col("zip").cast("string")))
    dirty.write.parquet(f"{source}/property.parquet")
    for _ in range(2):
        counts = {r.table_name: tuple(r)[1:] for r in load_listing_tables(spark, str(source), f"{work_dir}/out").collect()}
        n = listings.count()
        assert counts["property"] == (n, n - 1, 1)
        assert all(read_ == written for name, (read_, written, _) in counts.items() if name != "property")
    bad = spark.read.parquet(f"{work_dir}/out/quarantine/property").first()
    assert (bad.record.zip, bad.reason) == ("7525x", "zip: cannot cast")


def test_custom_sentence_scorer(spark):
    tables = golden_tables(spark)
    found = scores.review_score(spark, tables, scorer=lambda s: s.withColumn("sentiment", F.lit(4)))
    # Listing 1 has three sentences with 5 stars and one with 1, listing 2 one with 3.
    assert {r.property: r.score for r in found.collect()} == {1: 8.0, 2: 7.0}


def test_consolidation_broadcasts_no_growing_table(spark, capsys):
    for table in consolidate.clean_tables(spark, data_dir("sf0.001")).values():
        table.explain()
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan and "BroadcastExchange" not in plan


def test_consolidated_tables(spark, work_dir):
    source = data_dir("sf0.001")
    first = consolidate.consolidate_listings(spark, source, f"{work_dir}/clean")
    listings = read(source, "property")
    twice = {r.property: r.keep_id for r in quality.property_duplicates(spark, source).collect()}
    home = {i: twice.get(i, i) for i in listings.id}
    amenity_rows, fee_rows = read(source, "property_amenity_map"), read(source, "expenses")
    held = {(home[p], a) for a, p in zip(amenity_rows.amenity, amenity_rows.property) if a is not None and p in home}
    fees = {(home[p], c, f) for c, p, f in zip(fee_rows.cost, fee_rows.property, fee_rows.fee) if p in home}
    copies, amenity_n, fee_n = Counter(home.values()), Counter(h[0] for h in held), Counter(f[0] for f in fees)
    assert rows(first.select("property", "copies", "amenities", "fees")) == normalise(
        (p, n, amenity_n[p], fee_n[p]) for p, n in copies.items())
    again = consolidate.consolidate_listings(spark, f"{work_dir}/clean", f"{work_dir}/again")
    assert rows(again) == rows(first.withColumn("copies", F.lit(1)))
