"""The dataset manifest against plain hashing of the whole tree. All rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rentgauge.llm import manifest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes`` and, for each of them, the nodes beside it at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            path.append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], paths


def expected(rows):
    trees = defaultdict(list)
    for doc_id, source, lang, n_chars, text, _ in rows:
        trees[lang].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, n_chars, text)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [climb([node for *_, node in sorted(trees[lang])]) for lang in langs]
    root, tops = climb([subroot for subroot, _ in built])
    return Counter((doc_id if known else None, lang, node, subroot, root, tuple(path + top))
                   for lang, (subroot, paths), top in zip(langs, built, tops)
                   for (known, doc_id, node), path in zip(sorted(trees[lang]), paths))


def rows_of(sizes):
    rng, rows = random.Random(1), []
    for n, size in enumerate(sizes):
        lang = None if n == 0 else f"l{n}é"
        rows += [(rng.randrange(10**6), None if i % 7 == 0 else "web", lang, i, f"text {i} ü", "p") for i in range(size)]
    return rows


@pytest.mark.parametrize("sizes", [
    [3, 1, 2, 8, 9, 63, 64, 65, 66, 511, 513, 577], [700], [1], [0, 4100], [0] + [1] * 70])
def test_proofs_match_plain_hashing(spark, sizes):
    rows = rows_of(sizes)
    leaves = spark.createDataFrame(rows, DOCS).select("doc_id", "lang", manifest.leaf_digest().alias("leaf"))
    found = manifest.prove(leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in found)
    assert Counter((r.doc_id, r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path)))
                   for r in found) == expected(rows)


def test_changed_row_fails_its_proof(spark):
    docs = spark.createDataFrame(rows_of([20, 30]), DOCS)
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest().alias("leaf"),
                         manifest.leaf_digest(text=F.upper("text")).alias("changed"))
    folded = manifest.prove(leaves).select("root", manifest.fold(F.col("changed"), F.col("path")).alias("folded"))
    assert folded.where("folded = root").count() == 0


def test_odd_rows_and_no_rows(spark):
    odd = [(None, None, None, None, None, "x"), (None, None, None, None, None, "x"), (1, "", "", 0, "", None),
           (1, "a", "", 5, "y " * 40000, None), (1, "a", "", 5, "y " * 40000, None)]
    for rows in (odd, []):
        leaves = spark.createDataFrame(rows, DOCS).select("doc_id", "lang", manifest.leaf_digest().alias("leaf"), "path")
        found = manifest.prove(leaves.withColumnRenamed("path", "range")).collect()
        assert Counter(r.range for r in found) == Counter(r[-1] for r in rows)
        got = Counter((r.doc_id, r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found)
        assert got == (expected(rows) if rows else Counter())
