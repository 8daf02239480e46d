"""URL filter: block and allow rules by host and path, carried over to the aliases of a page.

The longest rule that fits a URL decides. Pages that no rule fits take the decision of their
aliases: URLs joined by redirects and canonical links, followed to any depth. An explicit allow on
any alias outweighs blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgauge.llm.common import stage
from rentgauge.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """The host in lower case; empty for a null URL or one without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def page_key(url: Column) -> Column:
    """What names a page: its URL without scheme and fragment. Null without a host."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 3)
    return F.when(host(url) != "", F.concat(F.lit("://"), host(url), path(url), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``(node, other)`` from each page to its canonical URL and its redirect target."""
    targets = F.array(*(F.when(F.contains(F.lower("html"), F.lit(word)), F.regexp_extract("html", pattern, 1))
                        for word, pattern in (("canonical", CANONICAL), ("refresh", REFRESH))))
    target = F.col("target")
    whole = (F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(target.startswith("/"), F.concat(F.lit("http://"), host(F.col("url")), target))
             .otherwise(target))
    return (pages.select("url", F.explode(targets).alias("target")).where("target != ''")
            .select(page_key(F.col("url")).alias("node"), page_key(whole).alias("other"))
            .where("node is not null and other is not null"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)``: the longest rule that fits each distinct place, if any.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where
    the path starts with the rule's. Of equal rules with both verdicts, allow wins.
    """
    names = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names)),
                        lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    known = rules.select(F.col("host").alias("parent"), F.col("path").alias("prefix"), "verdict",
                         F.concat("host", "path").alias("rule"))
    rank = F.struct(F.length("rule"), F.col("verdict") == "allow", "rule")
    return (places.select("host", "path").distinct().withColumn("parent", F.explode(above))
            .join(known, "parent").where(F.expr("startswith(path, prefix)"))
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("fit"))
            .select("host", "path", "fit.rule", "fit.verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row of ``pages`` (page_id, url, html).

    ``links`` (node, other) adds redirects known from elsewhere, as URLs. Without a rule and without
    a judged alias, a page is allowed.
    """
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          page_key(F.col("url")).alias("node"))
    edges = page_links(pages)
    if links is not None:
        edges = edges.union(links.select(page_key(F.col("node")), page_key(F.col("other"))))
    groups = connected_components(edges)
    aliases = groups.select("node", "component", host(F.col("node")).alias("host"),
                            path(F.col("node")).alias("path"))
    fits = stage(fitting_rules(placed.select("host", "path").union(aliases.select("host", "path")), rules),
                 "fitting-rules")
    # "allow" sorts before "block", so the smallest verdict is an allow if there is one.
    decided = (aliases.join(fits, ["host", "path"]).groupBy("component")
               .agg(F.min("verdict").alias("carried")))
    carried = groups.join(decided, "component").select("node", "carried")
    return (placed.join(fits, ["host", "path"], "left").join(carried, "node", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "carried", F.lit("allow")).alias("verdict")))
