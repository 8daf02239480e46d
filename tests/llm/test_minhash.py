"""Near-duplicate texts against a comparison of all pairs. All texts are made up for the tests."""

import random

import pytest

from rentgauge.llm import minhash

DOCS = "doc_id bigint, text string, signature string"


def shingles(text):
    parts = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(parts[i:i + 3]) for i in range(max(len(parts) - 2, 1))} if parts else set()


def components(rows):
    sets = [(i, shingles(text)) for i, text in rows if i is not None]
    names = {i: i for i, _ in sets}

    def top(i):
        return i if names[i] == i else top(names[i])

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and top(i) != top(j):
                names[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in names}


def family(rng, copies, changes, size=120):
    """A text and copies of it with up to so many changed words."""
    words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
    for _ in range(copies):
        copy = list(words)
        for at in rng.sample(range(size), rng.randrange(changes)):
            copy[at] = f"x{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("block", [1024, 40])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    rng = random.Random(8)
    # The first family is large and its copies are often linked only through others.
    texts = [*family(rng, 250, 9), *(t for _ in range(40) for t in family(rng, 3, 5)), "One two", "ONE\ttwo", "one two three"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = minhash.near_duplicates(spark.createDataFrame([(*r, "s") for r in rows], DOCS)).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(text)) for i, text in rows}
    assert {r.doc_id: r.component_id for r in found} == components(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50000))
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a b c"), (5, "a b c"), (6, "A b  c"), (6, "A b  c"), (7, long),
            (8, long + " end"), (9, "one text"), (9, "another text"), (10, "another text"), (11, "one text")]
    found = minhash.near_duplicates(spark.createDataFrame([(*r, "s") for r in rows], DOCS)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(
        [(1, 1), (2, 2), (3, 3), (None, None), (5, 5), (6, 5), (6, 5), (7, 7), (8, 7), (9, 9), (9, 9), (10, 9), (11, 9)],
        key=str)
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
