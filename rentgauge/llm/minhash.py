"""Near-duplicate documents by the exact similarity of their shingle sets, found with MinHash.

Every text gets a signature: the minima of many universal hash functions over its word shingles, two
bytes each. Texts that agree on a band of the signature are candidates. Each one is compared with the
first text of its bands, by signature and then by the full sets, and linked texts are gathered into
components. Bands that this leaves in several components are compared completely, in blocks that
multiply the sets as matrices and report only links that join components. So copies cost a few
comparisons each, no group is written out pair by pair, and no candidate is dropped.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.llm import spans
from rentgauge.llm.common import stage
from rentgauge.llm.components import connected_components

SHINGLE = 3
SIMILARITY = 0.85
# Two texts that are just similar enough share a band with a probability of 99.99 %.
BANDS, ROWS = 20, 6
_rng = random.Random(29)
_FACTORS = np.array([_rng.getrandbits(64) | 1 for _ in range(BANDS * ROWS)], dtype=np.uint64)
_OFFSETS = np.array([_rng.getrandbits(64) for _ in range(BANDS * ROWS)], dtype=np.uint64)
# Minima that agree, less four standard deviations.
AGREEING = int(BANDS * ROWS * SIMILARITY - 4 * (BANDS * ROWS * SIMILARITY * (1 - SIMILARITY)) ** 0.5)
# A block of a crowded band holds about so many texts and so many shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, bounds)`` for blocks of texts: the sorted distinct shingles of each text."""
    for block in spans.blocks(texts):
        block = spans.Block(block.first, _LOWER[block.data], block.bounds)
        starts, ends = block.words()
        words = spans.byte_hashes(block, starts, ends)
        edges = np.searchsorted(starts, block.bounds)
        held = []
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            at = np.arange(max(b - a - SHINGLE + 1, min(b - a, 1)))
            held.append(np.unique(spans.hashes(words[a:b], at, np.minimum(at + SHINGLE, b - a))))
        yield block.first, np.concatenate(held), np.cumsum([0, *map(len, held)])


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, content, signature)`` of every row.

    ``content`` is equal for equal sets of shingles; it and ``signature`` are null without a word.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingles(batch.column(1)):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                minima = np.zeros((len(sizes), BANDS * ROWS), dtype=">u2")
                content = np.zeros((len(sizes), 2), dtype=np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
                        low = np.minimum.reduceat(hashes * factor + offset, starts)
                        minima[full, i] = spans.mix(low) & np.uint64(0xFFFF)
                    for i in range(2):
                        content[full, i] = np.add.reduceat(spans.mix(hashes + np.uint64(i)), starts)
                empty = sizes == 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes),
                    pa.array([row.tobytes() for row in content], pa.binary(), mask=empty),
                    pa.array([row.tobytes() for row in minima], pa.binary(), mask=empty),
                ], names=["doc_id", "n_shingles", "content", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, n_shingles bigint, content binary, signature binary")


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc_id, shingles)``: the distinct shingles of the documents among ``wanted`` ids."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingles(batch.column(1)):
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), sets],
                                                 names=["doc_id", "shingles"])

    known = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
    return known.mapInArrow(scan, "doc_id bigint, shingles array<bigint>")


def _alike(pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (node, other, a, b) whose signatures a and b agree often enough."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, BANDS * ROWS)
                    for i in (2, 3))
            chosen = pa.array((a == b).sum(axis=1) >= AGREEING)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(chosen) for i in (0, 1)], names=["node", "other"])

    return pairs.select("node", "other", "a", "b").mapInArrow(scan, "node bigint, other bigint")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (node, other) whose full sets have at least this Jaccard similarity."""
    a, b = F.size("a"), F.size("b")
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.toDF("node", "a"), "node").join(sets.toDF("other", "b"), "other")
            .where(F.least(a, b) >= F.lit(similarity) * F.greatest(a, b))
            .where(100 * common >= F.lit(round(100 * similarity)) * (a + b - common)).select("node", "other"))


def similar_in_block(rows: pd.DataFrame, similarity: float) -> list[tuple[int, int]]:
    """Links among ``rows`` (doc_id, component, half, shingles) that join components, each one once.

    Rows of half 1 are compared with those of half 0, or, where there is one half, with each other.
    The sets are multiplied as 0/1 matrices over a slice of the shared shingles at a time.
    """
    first = rows["half"].to_numpy() == rows["half"].min()
    both = not first.all()
    sizes = rows["shingles"].map(len).to_numpy()
    owners = np.repeat(np.arange(len(rows)), sizes)
    _, codes, counts = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    kept = counts[codes] > 1
    order = np.argsort(codes[kept], kind="stable")
    owners, codes = owners[kept][order], shared[codes[kept][order]]
    left = np.flatnonzero(first)
    right = np.flatnonzero(~first) if both else left
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 4096
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, (low, low + width))
        held = np.zeros((len(rows), width), dtype=np.float32)
        held[owners[a:b], codes[a:b] - low] = 1
        common += held[left] @ held[right].T
    total = sizes[left][:, None] + sizes[right][None] - common
    near = 100 * common >= round(100 * similarity) * total
    parent = {c: c for c in rows["component"]}

    def top(component: int) -> int:
        while parent[component] != component:
            parent[component] = component = parent[parent[component]]
        return component

    ids, components, links = rows["doc_id"].to_numpy(), rows["component"].to_numpy(), []
    names = np.unique(components, return_inverse=True)[1]
    near &= names[left][:, None] != names[right][None]
    for i, j in zip(*np.nonzero(near)):
        a, b = top(components[left[i]]), top(components[right[j]])
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((int(ids[left[i]]), int(ids[right[j]])))
    return links


def remaining_links(bands: DataFrame, groups: DataFrame, contents_of: Callable[[DataFrame], DataFrame],
                    similarity: float, shingles: Callable[[pd.Series], Iterable[np.ndarray]] = list) -> DataFrame:
    """Links between texts of a band that ``groups`` (doc_id, component) leaves in several components.

    ``bands`` has ``(key, doc_id, size, first)``, and ``contents_of`` gives ``(doc_id, content)`` for
    the ids in a DataFrame at least. ``shingles`` turns contents into sets inside a task, so short texts
    can travel instead of their sets. Bands of two texts are settled already, and of bands
    with the same texts one is enough. A crowded band is cut into blocks, and each pair of blocks is
    compared in a task of its own.
    """
    placed = bands.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (placed.groupBy("key")
             .agg(F.count("*").alias("texts"), F.sum("size").alias("shingles"), F.min("component").alias("low"),
                  F.max("component").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
             .where("texts > 2 and low < high").groupBy("texts", "members")
             .agg(F.min("key").alias("key"), F.first("shingles").alias("shingles"))
             .select("key", F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
                     .cast("int").alias("blocks")))
    rows = stage(placed.select("key", "doc_id", "component").join(mixed, "key"), "mixed-bands")
    contents = contents_of(rows.select("doc_id").distinct()).dropDuplicates(["doc_id"])
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = (rows.withColumn("block", block)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                   F.col("block").alias("half"), "doc_id", "component"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(shingles=pd.Series(list(shingles(rows["content"])), index=rows.index, dtype=object))
        return pd.DataFrame(similar_in_block(rows, similarity), columns=["node", "other"])

    return (met.join(contents, "doc_id").groupBy("key", "low", "high")
            .applyInPandas(compare, "node bigint, other bigint").distinct())


def _versions(known: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(node, other)`` between an id that has several texts and the first document of each text."""
    several = (known.groupBy("doc_id").agg(F.min("content").alias("low"), F.max("content").alias("high"))
               .where("low != high").select("doc_id"))
    return (known.join(several, "doc_id").select(F.col("doc_id").alias("node"), "content").distinct()
            .join(texts.select("content", F.col("doc_id").alias("other")), "content")
            .where("node != other").select("node", "other"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs`` (doc_id, text).

    Texts are compared as sets of three-word shingles in lower case (A-Z); a shorter text is one
    shingle. Documents of at least this Jaccard ``similarity`` are linked, and linked ones, directly
    or through others, share the smallest id among them.

    Texts without a word, null ones too, are linked with nothing. Rows that share an id are one
    document, linked by any of their texts. A row without an id has no component and links nothing.
    Texts are read whole, in blocks of about a megabyte or one text; an empty table gives no rows.
    """
    signed = stage(signatures(docs), "signatures")
    known = signed.where("doc_id is not null and content is not null")
    texts = stage(known.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
                                               F.first("signature").alias("signature")), "distinct-texts")
    width = 2 * ROWS
    band = F.posexplode(F.array(*(F.substring("signature", 1 + width * b, width) for b in range(BANDS))))
    keys = (texts.select("doc_id", "size", band.alias("band", "part"))
            .select(F.xxhash64("band", "part").alias("key"), "doc_id", "size"))
    firsts = (keys.groupBy("key").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first"))
              .where("texts > 1").select("key", "first"))
    bands = stage(keys.join(firsts, "key"), "shared-bands")
    pairs = bands.where("first < doc_id").select(F.col("doc_id").alias("node"), F.col("first").alias("other")).distinct()
    marks = texts.select("doc_id", "signature")
    pairs = stage(_alike(pairs.join(marks.toDF("node", "a"), "node").join(marks.toDF("other", "b"), "other")),
                  "candidate-pairs")
    wanted = pairs.select(F.explode(F.array("node", "other")).alias("doc_id")).distinct()
    sets = stage(shingle_sets(docs, wanted), "shingle-sets")
    links = stage(similar_pairs(pairs, sets, similarity), "similar-texts")
    groups = connected_components(links.union(_versions(known, texts))).toDF("doc_id", "component")
    rest = stage(remaining_links(bands, groups, lambda wanted: shingle_sets(docs, wanted).toDF("doc_id", "content"),
                                 similarity), "remaining-links")
    if not rest.isEmpty():
        groups = connected_components(groups.toDF("node", "other").union(rest)).toDF("doc_id", "component")
    names = stage(texts.select("content", "doc_id").join(groups, "doc_id", "left")
                  .select("content", F.coalesce("component", "doc_id").alias("component_id")), "components")
    found = signed.join(names, "content", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                        .alias("component_id"))
