"""The four scores, best schools, blend and messages on hand-checked values."""

import math
import struct

import pytest

from rentgauge.plans import  scores
from tests.fixtures import golden_tables


def as_map(df, key="property", value="score"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def close(got: dict, want: dict):
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-6, abs_tol=1e-6), (k, got[k], v)


def test_amenity_score(spark, tables):
    # N = 7; df = 3, 2, 1; truncated quotients 2, 3, 7
    close(as_map(scores.amenity_score(spark, tables)),
          {1: math.log(12), 2: math.log(14), 3: math.log(6)})


def test_expense_score(spark, tables):
    close(as_map(scores.expense_score(spark, tables)), {1: 3.582888, 2: 7.0, 4: 2.0})


def test_review_score_weighs_sentences(spark, tables):
    # labels 4, 3, 2, 0 and ratings 5, 5, 5, 1 for listing 1
    close(as_map(scores.review_score(spark, tables)), {1: 6.25, 2: 5.0})


def test_school_score(spark, tables):
    close(as_map(scores.school_score(spark, tables)), {1: 5.0, 2: 2.0, 3: 2.25})


def test_top_school_keeps_ties(spark, tables):
    got = sorted((r.property, r.name, r.rating) for r in scores.top_school(spark, tables).collect())
    assert got == [(1, "North", 8), (1, "South", 8), (2, "East", 4), (3, "West", 6)]


def test_details_prices(spark, tables):
    d = {r.property: (r.minprice, r.maxprice, r.zip)
         for r in scores.property_details(spark, tables).collect()}
    assert d[3] == (0.0, 0.0, "75082") and d[4] == (2000.0, 3000.0, "75074") and 5 not in d


def test_fee_kinds_ignore_case_and_spacing(spark):
    from pyspark.sql import functions as F

    from rentgauge import schemas
    from rentgauge.plans import rents
    from rentgauge.sources.tables import ListingTables
    from tests.fixtures import ROWS

    fees = [("10-20", 1, "Straße  fee"), ("30-40", 2, " STRASSE FEE"), ("60-80", 2, "STRAẞE FEE"),
            ("5-5", 3, "ΟΔΟΣ"), ("7-9", 3, "οδος"), ("1-3", 4, None), ("bad", 1, "strasse fee"), ("1-2", 5, "strasse fee")]
    frames = {name: spark.createDataFrame(rows, schemas.nullable(schemas.TABLES[name]))
              for name, rows in (ROWS | {"expenses": fees}).items()}
    found = rents.fee_type_summary(spark, ListingTables.from_frames(spark, frames))
    assert {tuple(r) for r in found.orderBy(F.col("fee_kind")).collect()} == {
        ("strasse fee", 3, 2, 100 / 3, 140 / 3, 80), ("οδοσ", 2, 1, 6.0, 7.0, 9), (None, 1, 1, 1.0, 3.0, 3)}
