"""Fuzzy line de-duplication by MinHash, with DataFrame operations only.

Lines are compared by their character shingles. Each distinct line gets a signature of minima over
the hashes of its shingles; lines that agree on a band of the signature are candidates. Candidates
whose signatures are alike are verified by their exact Jaccard similarity. Connected lines are one
component, of which the first occurrence in the corpus stays. Equal lines share one 64-bit id and are
compared once.

Shingles are exploded and aggregated inside generated code, which costs a small fraction of the same
work on arrays. A shingle takes part in the minima of one bin only, so it updates 4 of the 64.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgauge.llm.common import stage
from rentgauge.llm.components import connected_components

# One changed character in the middle leaves a line of 49 characters or more similar enough.
SHINGLE = 5
SIMILARITY = 0.8
# Minima of a signature: shingles are dealt to bins, and each bin keeps a minimum for every order.
BINS, ORDERS = 16, 4
# Minima that must agree in a band; the 12 bands find 99 % of the pairs that are just similar enough.
ROWS = 5
# The share of minima that may differ in their last two bits; 0.15 do on average at a similarity of 0.8.
MAX_UNLIKE = 0.45
# Copies of the small side of a join on components, so that the lines of one component spread over tasks.
SALTS = 8
_rng = random.Random(11)
# The orders start in different quarters of the range, so that small bins seldom repeat a minimum.
_FLIPS = [(quarter << 62 | _rng.getrandbits(62)) - (1 << 63) for quarter in range(ORDERS)]
# Every order groups the bins in its own way, so bands that share an unlike bin are few.
_BANDS = [([bin_ for bin_ in range(BINS) if bin_ * (2 * order + 1) % BINS // ROWS == part], order)
          for part in range(BINS // ROWS) for order in range(ORDERS)]
_KEYS = [f"key{b}" for b in range(len(_BANDS))]
SKETCH = ["low", "high", "seen"]


def line_id(line: Column) -> Column:
    return F.xxhash64(line)


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, line_no, line)`` of every line that is not blank, numbered from 0.

    ``version`` tells texts of rows that share an id, or have none, apart.
    """
    return (docs.select("doc_id", F.xxhash64("text").alias("version"),
                        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"\S")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, line)``: each distinct line once."""
    return (lines.select(line_id(F.col("line")).alias("line_id"), "line")
            .groupBy("line_id").agg(F.first("line").alias("line")))


def _at_bin(bits: Column) -> Column:
    """``bits`` (one per order) at the place of the row's bin in a sketch."""
    return F.call_function("shiftleft", bits.cast("bigint"), F.col("bin") * ORDERS)


def _shingles(lines: DataFrame, encoding: str, width: int) -> DataFrame:
    """``(line_id, shingle)``: a hash for each shingle of ``lines`` (line_id, line).

    The encoding has ``width`` bytes a unit, so any part can be cut out without reading what comes before it.
    """
    return (lines.select("line_id", F.encode("line", encoding).alias("units"))
            .where(F.octet_length("units") >= width * SHINGLE)
            .withColumn("at", F.explode(F.sequence(
                F.lit(0), (F.octet_length("units") / width).cast("int") - SHINGLE)))
            .select("line_id", F.xxhash64(F.expr(f"substring(units, {width} * at + 1, {width * SHINGLE})"))
                    .alias("shingle")))


def signatures(lines: DataFrame) -> DataFrame:
    """``(line_id, key0, key1, ..., low, high, seen)``: band keys of each distinct line and a sketch of its minima.

    ``low`` and ``high`` hold the last two bits of every minimum, and ``seen`` tells which ones exist: bins can
    be empty. A band of empty bins has no key. Lines shorter than a shingle have no row.
    """
    minima = _shingles(distinct_lines(lines), "UTF-16BE", 2).groupBy("line_id", F.col("shingle").bitwiseAND(F.lit(BINS - 1)).cast("int").alias("bin")).agg(*(
        F.min(F.shiftright(F.col("shingle").bitwiseXOR(F.lit(flip)), 32)).alias(f"m{i}")
        for i, flip in enumerate(_FLIPS)))
    keys = (F.bit_xor(F.when(F.col("bin").isin(bins), F.xxhash64("bin", F.lit(order), f"m{order}")))
            for bins, order in _BANDS)

    def bits(place: int) -> Column:
        four = sum((F.shiftleft(F.shiftright(f"m{i}", place).bitwiseAND(F.lit(1)), i) for i in range(1, ORDERS)),
                   F.shiftright("m0", place).bitwiseAND(F.lit(1)))
        return F.bit_or(_at_bin(four))

    return minima.groupBy("line_id").agg(
        *(key.alias(name) for key, name in zip(keys, _KEYS)),
        bits(0).alias("low"), bits(1).alias("high"), F.bit_or(_at_bin(F.lit((1 << ORDERS) - 1))).alias("seen"))


def shared_bands(signed: DataFrame) -> DataFrame:
    """``(key, line_id, first, low, high, seen)`` of bands that several lines share, with the first line of each."""
    # Counting ids, not rows, and naming the filter that the last join implies keep both uses of the keys equal,
    # so they share one shuffle.
    keys = (signed.where("line_id is not null")
            .select("line_id", F.explode(F.array(*_KEYS)).alias("key")).where("key is not null")
            .repartition("key"))
    firsts = (keys.groupBy("key").agg(F.min("line_id").alias("first"), F.count("line_id").alias("lines"))
              .where("lines > 1").select("key", "first"))
    return keys.join(firsts, "key").join(signed.select("line_id", *SKETCH), "line_id")


def _alike() -> Column:
    """Whether the sketches of a candidate pair leave open that its lines are similar."""
    return F.expr("bit_count((low ^ other_low) | (high ^ other_high) | (seen ^ other_seen))"
                  f" <= {MAX_UNLIKE} * bit_count(seen | other_seen)")


def first_pairs(bands: DataFrame) -> DataFrame:
    """Distinct pairs ``(node, other)`` of a line and the first line of one of its bands."""
    firsts = bands.where("line_id = first").select("key", *(F.col(c).alias(f"other_{c}") for c in SKETCH))
    return (bands.where("first < line_id").join(firsts, "key").where(_alike())
            .select(F.col("line_id").alias("node"), F.col("first").alias("other")).distinct())


def unconnected_pairs(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct pairs ``(node, other)`` of a band that ``groups`` (line_id, component) leaves apart."""
    placed = (bands.join(groups, "line_id", "left")
              .withColumn("component", F.coalesce("component", "line_id")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("key"))
    # The first line of a band has met all others already.
    apart = stage(placed.where("line_id != first").join(mixed, "key"), "unconnected-lines")
    other = apart.select("key", *(F.col(c).alias(f"other_{c}") for c in ("line_id", "component", *SKETCH)))
    return (apart.join(other, "key")
            .where(F.expr("other_line_id < line_id and other_component != component") & _alike())
            .select(F.col("line_id").alias("node"), F.col("other_line_id").alias("other")).distinct())


def _similar(similarity: float) -> Column:
    """Whether the distinct shingles of the lines ``a`` and ``b`` have at least this Jaccard similarity."""
    def shingles(line: str) -> Column:
        # Looks ahead for a shingle, then moves on by one character, however many units it has.
        return F.array_distinct(F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))."), F.lit(1)))

    def compare(pair: Column) -> Column:
        common = F.size(F.array_intersect(pair["a"], pair["b"]))
        return (common > 0) & (common >= similarity * (F.size(pair["a"]) + F.size(pair["b"]) - common))

    # As an argument, the shingles are computed once for their three uses.
    return F.exists(F.array(F.struct(shingles("a").alias("a"), shingles("b").alias("b"))), compare)


def _outlines(texts: DataFrame) -> DataFrame:
    """``(line_id, chars, bits0, bits1, ...)``: the length of each line and a bitmap of its shingles.

    Lines shorter than a shingle have no row.
    """
    # Characters of four bytes, as the exact comparison goes by characters.
    words = (_shingles(texts, "UTF-32", 4)
             .groupBy("line_id", F.col("shingle").bitwiseAND(F.lit(BINS - 1)).cast("int").alias("bin"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(shiftright(shingle, 8) & 63))")).alias("bits"),
                  F.count("*").alias("chars")))
    return words.groupBy("line_id").agg(F.sum("chars").alias("chars"), *(
        F.coalesce(F.max(F.when(F.col("bin") == b, F.col("bits"))), F.lit(0)).alias(f"bits{b}") for b in range(BINS)))


def _near(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` without those whose bitmaps already show too many shingles that only one line has.

    Each bit that differs stands for at least one such shingle, so no similar pair is lost.
    """
    outlines = stage(_outlines(texts), "line-outlines")
    other = outlines.toDF(*(f"other_{c}" for c in outlines.columns))
    apart = " + ".join(f"bit_count(bits{b} ^ other_bits{b})" for b in range(BINS))
    return (pairs.join(outlines.withColumnRenamed("line_id", "node"), "node")
            .join(other.withColumnRenamed("other_line_id", "other"), "other")
            .where(F.expr(f"{apart} <= {(1 - similarity) / (1 + similarity) + 1e-9} * (chars + other_chars)"))
            .select("node", "other"))


def similar_pairs(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (node, other) of line ids whose shingles have at least this Jaccard similarity."""
    pairs = stage(pairs, "line-pairs")
    wanted = pairs.select(F.explode(F.array("node", "other")).alias("line_id")).distinct()
    found = lines.select("line", line_id(F.col("line")).alias("line_id")).join(wanted, "line_id", "left_semi")
    texts = stage(distinct_lines(found), "line-texts")
    return stage(_near(pairs, texts, similarity).join(texts.toDF("node", "a"), "node").join(texts.toDF("other", "b"), "other")
                 .where(_similar(similarity)).select("node", "other"), "similar-lines")


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(line_id, component)`` of distinct lines that chains of similar lines connect.

    Every line is first compared with the first line of each of its bands. Pairs of a band that this
    leaves unconnected are compared next, so a large group of copies costs a few comparisons a line
    and no link between groups is lost.
    """
    bands = stage(shared_bands(stage(signatures(lines), "line-signatures")), "shared-bands")
    groups = connected_components(similar_pairs(first_pairs(bands), lines, similarity))
    rest = similar_pairs(unconnected_pairs(bands, groups.toDF("line_id", "component")), lines, similarity)
    if not rest.isEmpty():
        groups = connected_components(groups.toDF("node", "other").union(rest))
    return groups.toDF("line_id", "component")


def _copies(docs: DataFrame, similarity: float) -> DataFrame:
    """``(doc_id, version, line_no, kept)`` of every line that copies an earlier one, and the place of that one."""
    lines = numbered_lines(docs)
    groups = similar_lines(lines, similarity)
    placed = stage(lines.select("doc_id", "version", "line_no", line_id(F.col("line")).alias("line_id"))
                   .join(groups, "line_id", "left")
                   .select("doc_id", "version", "line_no", F.coalesce("component", "line_id").alias("component")),
                   "placed-lines")
    place = F.struct("doc_id", "version", "line_no")
    firsts = (placed.groupBy("component").agg(F.count("*").alias("lines"), F.min(place).alias("kept"))
              .where("lines > 1")
              .select("component", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = placed.withColumn("salt", F.pmod(F.xxhash64("version", "line_no"), F.lit(SALTS)).cast("int"))
    return (salted.join(firsts, ["component", "salt"]).where(~F.col("kept").eqNullSafe(place))
            .select("doc_id", "version", "line_no", "kept"))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, line_no, kept_doc_id, kept_line_no)`` of every line that copies an earlier one.

    Lines are cut at newlines and numbered from 0; blank ones never count as copies, and those shorter
    than a shingle only where they are equal. The first line of a component, by document id and number,
    stays. Null and empty texts have no such lines. Rows that share an id are told apart by their text,
    rows without an id come first, and rows equal in both are one document. An empty table gives no rows.
    """
    return _copies(docs, similarity).select(
        "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all rows and other columns stay."""
    extra = (_copies(docs, similarity).groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("extra"))
             .select(F.struct("doc_id", "version").alias("place"), "extra"))
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("place"),
                       F.struct(*docs.columns).alias("row"))
    left = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("extra", at))
    text = F.when(F.col("extra").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return (rows.join(extra, "place", "left")
            .select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))
