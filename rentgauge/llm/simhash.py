"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into so few segments that two fingerprints within the distance differ by at
most one bit in one of them. Each segment is indexed as it is and once with each bit left out, so
such a pair meets in an equality join; the full distance is then checked. Only distinct fingerprints
are compared, and crowded index entries are resolved without forming pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.llm import spans
from rentgauge.llm.common import stage
from rentgauge.llm.components import connected_components

BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text over its word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.translate(_LOWER).split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        hashed = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                              for i in range(at, min(at + (1 << 16), count))), dtype="<u8")
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in spans.blocks(batch.column(1)):
                raw = block.data.tobytes()
                found += [fingerprint(raw[a:b], shingle_words)
                          for a, b in zip(block.bounds.tolist(), block.bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _index(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(key, side, fingerprint)``: each segment whole, and with each of its bits left out.

    ``side`` is the left-out bit, so that only fingerprints which differ there are compared.
    """
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    entries = []
    for start, end in zip(edges, edges[1:]):
        whole = (1 << end) - (1 << start)
        for bit in (None, *range(start, end)):
            kept = whole if bit is None else whole & ~(1 << bit)
            entries.append(F.struct(F.lit(_signed(kept)).alias("mask"),
                                    F.lit(-1 if bit is None else bit).alias("bit")))
    side = F.when(F.col("entry.bit") < 0, F.lit(-1)).otherwise(
        F.expr("shiftright(fingerprint, greatest(entry.bit, 0)) & 1").cast("int"))
    return (prints.withColumn("entry", F.explode(F.array(*entries)))
            .select(F.xxhash64("entry.mask", F.col("fingerprint").bitwiseAND(F.col("entry.mask")))
                    .alias("key"), side.alias("side"), "fingerprint"))


def _shared_entries(prints: DataFrame, max_distance: int) -> DataFrame:
    """The index entries that can hold a link, with the number of fingerprints under their key as ``size``."""
    index = _index(prints, max_distance)
    shared = (index.groupBy("key").agg(F.count("*").alias("size"), F.min("side").alias("least"),
                                       F.max("side").alias("most"))
              .where("size > 1 and (least = -1 or least != most)").select("key", "size"))
    # Spark takes the index for as small as the fingerprints it is made from, and would broadcast it.
    return index.hint("merge").join(shared, "key")


def _crowded_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """All links among ``prints`` without pairs: equal after leaving out some ``max_distance`` bits.

    At most ``2 ** max_distance`` distinct fingerprints agree on the other bits, and any two of
    those are within the distance, so each is linked to the smallest.
    """
    masks = [F.lit(_signed((1 << BITS) - 1 - sum(1 << b for b in bits)))
             for bits in combinations(range(BITS), max_distance)]
    kept = (prints.withColumn("mask", F.explode(F.array(*masks)))
            .withColumn("rest", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    groups = kept.groupBy("mask", "rest").agg(F.collect_set("fingerprint").alias("group"))
    return (groups.where(F.size("group") > 1)
            .select(F.array_min("group").alias("other"), F.explode("group").alias("node"))
            .where("node != other").select("node", "other"))


def fingerprint_links(prints: DataFrame, max_distance: int, crowd: int = 256) -> DataFrame:
    """Links ``(node, other)`` that join all distinct fingerprints within ``max_distance`` bits.

    Index entries of up to ``crowd`` fingerprints are compared pair by pair; the members of larger
    ones are linked exactly by :func:`_crowded_links`.
    """
    met = stage(_shared_entries(prints, max_distance), "fingerprint-index")
    few = met.where(F.col("size") <= crowd).hint("merge")
    left, right = few.alias("l"), few.alias("r")
    distance = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    ordered = F.expr("l.side < r.side or l.side = -1 and l.fingerprint < r.fingerprint")
    pairs = (left.join(right, (F.col("l.key") == F.col("r.key")) & ordered & (distance <= max_distance))
             .select(F.col("l.fingerprint").alias("node"), F.col("r.fingerprint").alias("other")))
    many = met.where(F.col("size") > crowd).select("fingerprint").distinct()
    if many.isEmpty():
        return pairs.distinct()
    return pairs.union(_crowded_links(many, max_distance)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    crowd: int = 256) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    Documents whose fingerprints are linked, directly or through others, share the smallest id
    among them. Texts without words (null ones too) have fingerprint 0 and are linked like any
    other. A row without an id can link others but never names a component; if no member has an id,
    the component's is null.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = fingerprint_links(distinct.select("fingerprint"), max_distance, crowd)
    grouped = connected_components(links).withColumnRenamed("node", "fingerprint")
    lows = (grouped.join(distinct, "fingerprint").groupBy("component")
            .agg(F.min("first").alias("low")))
    # Written out first, so that Spark can split a fingerprint of very many copies in the last join.
    names = stage(distinct.join(grouped.join(lows, "component"), "fingerprint", "left")
                  .select("fingerprint", F.coalesce("low", "first").alias("component_id")), "names")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without all but the first document of each group of near-duplicates.

    Rows without an id stay. Rows that share an id are one document and stay or go together.
    """
    spare = (near_duplicates(docs, shingle_words, max_distance)
             .where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
