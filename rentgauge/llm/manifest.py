"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for every row.

Rows are numbered within their language and cut into segments of 64. Each segment hashes its own
subtree. Then segments exchange the roots of their subtrees, round by round: in round r, segments
whose numbers differ only in digit r, written in base 8, meet in one group. Every one of them hashes
the common parent and notes the others' digests. So after the last round each segment holds the
root and the upper part of its rows' proofs, and nothing is passed back down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgauge.llm.common import stage

FANOUT = 8
SEGMENT = FANOUT * FANOUT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts written one after another, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document row: each field as its UTF-8 length, a colon and the value, or ``-``.

    ``changed`` replaces fields by other columns.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                    for v in values))


def numbered(leaves: DataFrame, tree: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``at``, the place of each row in its tree from 0, and the tree's ``size``.

    Rows are sorted into ranges over all trees, so one that holds most rows is spread over many
    tasks; a small table of counts per range supplies what lies before each range.
    """
    ranged = (leaves.repartitionByRange(*tree, *order).sortWithinPartitions(*tree, *order)
              .withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    ranged = stage(ranged, "manifest-leaves")
    counts = ranged.groupBy(*tree, "range").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    whole = Window.partitionBy(*tree)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*(F.col(c).alias(f"of_{c}") for c in tree), F.col("range").alias("of_range"), "first",
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                           F.sum("rows").over(whole).alias("size"))
    same = F.col("range") == F.col("of_range")
    for c in tree:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return (ranged.join(counts, same).withColumn("at", F.col("row") - F.col("first") + F.col("before"))
            .select(*leaves.columns, "at", "size"))


def _parents(nodes: Column) -> Column:
    """The digest of every eight consecutive ``nodes``; the last run may be shorter."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda run: F.sha2(F.array_join(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _beside(nodes: Column, at: Column) -> Column:
    """``(before, after)``: the digests of the other nodes of the run that holds node ``at``."""
    place = F.pmod(at, F.lit(FANOUT)).cast("int")
    start = (at - place).cast("int") + 1
    return F.struct(F.array_join(F.slice(nodes, start, place), "").alias("before"),
                    F.array_join(F.slice(nodes, start + place + 1, FANOUT - 1 - place), "").alias("after"))


def exchange(segments: DataFrame, tree: Sequence[str]) -> DataFrame:
    """``(*tree, segment, node, path)``: the tree's root for every segment, and the way up to it.

    ``segments`` has ``(*tree, segment, segments, node)``: the number of each segment, how many its
    tree has, and its digest. ``path`` lists the digests beside each ancestor, from below. Where the
    last subtree of a tree has fewer segments than the others, they answer for the missing ones too.
    """
    rounds = segments.withColumn("path", F.expr("cast(array() as array<struct<before: string, after: string>>)"))
    most = segments.agg(F.max("segments")).first()[0] or 1
    width = 1
    while width < most:
        subtree = F.floor(F.col("segment") / width)
        own = F.pmod("segment", F.lit(width))
        members = F.least(F.lit(width), F.col("segments") - subtree * width)
        # The last subtree of a finished tree has no partner left and needs no further places.
        last = F.when(F.col("segments") > width, F.lit(width - 1)).otherwise(own)
        sent = rounds.select(
            *tree, "segments", "segment", "node", "path", own.alias("own"),
            F.floor(subtree / FANOUT).alias("run"), F.pmod(subtree, F.lit(FANOUT)).alias("digit"),
            F.explode(F.sequence(own, last, members)).alias("place"))
        home = F.col("place") == F.col("own")
        met = (sent.select(*tree, "segments", "run", "place", F.struct(
                   "digit", "node", F.when(home, F.col("segment")).alias("segment"),
                   F.when(home, F.col("path")).alias("path")).alias("member"))
               .groupBy(*tree, "segments", "run", "place")
               .agg(F.array_sort(F.collect_list("member")).alias("members")))
        nodes = F.col("members.node")
        met = met.select(*tree, "segments", nodes.alias("nodes"), F.sha2(F.array_join(nodes, ""), 256).alias("parent"),
                         F.explode("members").alias("member")).where("member.segment is not null")
        done = F.col("segments") <= width
        rounds = met.select(
            *tree, F.col("member.segment").alias("segment"), "segments",
            F.when(done, F.col("member.node")).otherwise(F.col("parent")).alias("node"),
            F.when(done, F.col("member.path")).otherwise(F.concat(
                "member.path", F.array(_beside(F.col("nodes"), F.col("member.digit"))))).alias("path"))
        width *= FANOUT
    return rounds.select(*tree, "segment", "node", "path")


def _trees(leaves: DataFrame, tree: Sequence[str], order: Sequence[str], leaf: str) -> DataFrame:
    """``leaves`` with the ``root`` of their tree and the ``path`` from each leaf to it."""
    held = [c for c in leaves.columns if c not in tree]
    row = F.struct("at", *held)
    segments = stage(
        numbered(leaves, tree, order)
        .groupBy(*tree, F.floor(F.col("at") / SEGMENT).alias("segment"), "size")
        .agg(F.array_sort(F.collect_list(row)).alias("rows"))
        .withColumn("low", F.col(f"rows.{leaf}")).withColumn("middle", _parents(F.col("low")))
        .withColumn("node", F.when(F.col("size") == 1, F.col("low")[0]).when(F.col("size") <= FANOUT, F.col("middle")[0])
                    .otherwise(F.sha2(F.array_join("middle", ""), 256)))
        .withColumn("segments", F.ceil(F.col("size") / SEGMENT)), "manifest-segments")
    upper = exchange(segments.select(*tree, "segment", "segments", "node"), tree)
    upper = upper.select(*(F.col(c).alias(f"of_{c}") for c in tree), F.col("segment").alias("of_segment"),
                         F.col("node").alias("root"), "path")
    same = F.col("segment") == F.col("of_segment")
    for c in tree:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    rows = (segments.drop("node").join(upper, same)
            .select(*tree, "size", "low", "middle", "root", "path", F.posexplode("rows").alias("place", "row")))
    none = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    inner = (F.when(F.col("size") == 1, none)
             .when(F.col("size") <= FANOUT, F.array(_beside(F.col("low"), F.col("place"))))
             .otherwise(F.array(_beside(F.col("low"), F.col("place")),
                                _beside(F.col("middle"), F.floor(F.col("place") / FANOUT)))))
    return rows.select(*tree, *(F.col(f"row.{c}").alias(c) for c in held), "root", F.concat(inner, "path").alias("path"))


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path`` of each row.

    ``leaves`` has ``doc_id, lang, leaf`` and may have further columns, which stay. Per language the
    leaves ascend by id, and every eight consecutive nodes (the last run may be shorter) are hashed
    to their parent until one is left, the ``subroot``. The subroots, by language, lead to ``root``
    in the same way. ``path`` has for each level up to ``root`` the digests before and after the
    node in its run.

    Rows without a language form the first tree. Rows that share an id are ordered by their digest,
    those without one come first. An empty table gives no rows. Only digests leave the task that
    reads a text, so its length does not matter.
    """
    known = ("doc_id", "lang", "leaf")
    others = [c for c in leaves.columns if c not in known]
    packed = leaves.select(*known, F.struct(F.lit(0), *others).alias("others"))
    trees = _trees(packed, ["lang"], ["doc_id", "leaf"], "leaf").withColumnRenamed("root", "subroot")
    trees = stage(trees, "manifest-trees")
    tops = (trees.groupBy("lang").agg(F.first("subroot").alias("subroot")).withColumn("all", F.lit(0))
            .select("all", F.col("lang").alias("of_lang"), "subroot"))
    tops = _trees(tops, ["all"], ["of_lang"], "subroot").select("of_lang", "root", F.col("path").alias("top"))
    return (trees.join(tops, F.col("lang").eqNullSafe(F.col("of_lang")))
            .select(*(c if c in known else F.col("others")[c].alias(c) for c in leaves.columns),
                    "subroot", "root", F.concat("path", "top").alias("path")))


def proof_digest(path: Column) -> Column:
    """One digest of a whole proof: the neighbours at every level from below, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the true one for an intact row."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))
