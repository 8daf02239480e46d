"""Checks on the listing tables before a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.functions.ranges import priced, range_bounds
from rentgauge.functions.text import normal_form, squeeze_space
from rentgauge.sources.tables import as_tables


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(F.col("id").alias(col)).distinct().withColumn(flag, F.lit(True))


def _repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of equal rows (nulls equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
            .select(F.sum(F.col("n") - 1).alias("bad")))


def _checks(table: str, df: DataFrame, checks: dict, extra: dict | None = None) -> DataFrame:
    """One aggregate pass: ``(table_name, check, bad_rows, total_rows)`` rows."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()]
    row = df.agg(*aggs)
    for name, bad in (extra or {}).items():
        row = row.withColumn(name, F.coalesce(bad.select("bad").scalar(), F.lit(0)))
    names = list(checks) + list(extra or {})
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check"),
                 F.col(n).cast("bigint").alias("bad_rows"), F.col("__total").alias("total_rows"))
        for n in names])))


def data_quality_report(spark: SparkSession, source) -> DataFrame:
    """Offending-row counts per table and check (zero counts included).

    Each table is read once: null and format checks are one aggregate; lookup
    checks are left joins to the distinct ids of the referenced table; repeated
    rows are counted by grouping on all columns and read as a scalar.
    """
    t = as_tables(spark, source)
    p, amen, pam = t["property"], t["amenity"], t["property_amenity_map"]
    exp, rev, sch, ps = t["expenses"], t["review"], t["school"], t["property_school"]
    valid_price, _, _ = range_bounds(F.col("price_range"))
    is_priced = priced(F.col("price_range"))
    parts = [_checks("property", p, {
        "null_zip": F.col("zip").isNull(),
        "null_name": F.col("name").isNull(),
        "null_address": F.col("address").isNull(),
        "unpriced": ~is_priced,
        "invalid_price": is_priced & ~valid_price,
    })]
    pam_l = (pam.join(_known(amen, "amenity", "__a"), "amenity", "left")
             .join(_known(p, "property", "__p"), "property", "left"))
    parts.append(_checks("property_amenity_map", pam_l, {
        "null_amenity": F.col("amenity").isNull(),
        "unknown_amenity": F.col("amenity").isNotNull() & F.col("__a").isNull(),
        "unknown_property": F.col("__p").isNull(),
    }, {"repeated_row": _repeats(pam)}))
    valid_cost, _, _ = range_bounds(F.col("cost"))
    exp_l = exp.join(_known(p, "property", "__p"), "property", "left")
    parts.append(_checks("expenses", exp_l, {
        "invalid_cost": ~valid_cost,
        "unknown_property": F.col("__p").isNull(),
    }, {"repeated_row": _repeats(exp)}))
    rev_l = rev.join(_known(p, "property", "__p"), "property", "left")
    parts.append(_checks("review", rev_l, {
        "null_content": F.col("content").isNull(),
        "null_rating": F.col("rating").isNull(),
        "null_posted_at": F.col("posted_at").isNull(),
        "unknown_property": F.col("__p").isNull(),
    }))
    parts.append(_checks("school", sch, {
        "null_students": F.col("no_of_students").isNull(),
        "null_rating": F.col("rating").isNull(),
    }))
    ps_l = (ps.join(_known(sch, "school", "__s"), "school", "left")
            .join(_known(p, "property", "__p"), "property", "left"))
    parts.append(_checks("property_school", ps_l, {
        "unknown_school": F.col("__s").isNull(),
        "unknown_property": F.col("__p").isNull(),
    }, {"repeated_row": _repeats(ps)}))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def orphan_links(spark: SparkSession, source) -> DataFrame:
    """``(table_name, column_name, missing_id, row_count)`` of dangling bridge ids."""
    t = as_tables(spark, source)

    def missing(df, table, col, ref):
        ids = ref.select(F.col("id").alias(col)).distinct()
        return (df.where(F.col(col).isNotNull()).join(ids, col, "left_anti")
                .groupBy(F.col(col).alias("missing_id")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        "missing_id", "row_count"))

    return (missing(t["property_amenity_map"], "property_amenity_map", "property", t["property"])
            .unionByName(missing(t["property_amenity_map"], "property_amenity_map", "amenity",
                                 t["amenity"]))
            .unionByName(missing(t["property_school"], "property_school", "property", t["property"]))
            .unionByName(missing(t["property_school"], "property_school", "school", t["school"])))


def property_duplicates(spark: SparkSession, source) -> DataFrame:
    """``(property, group_size, keep_id)`` for listings scraped more than once.

    Copies share ZIP and normalised name and address (NFKC, case-folded,
    white space squeezed); the copy to keep is the latest scrape (then the
    greatest id). Groups are aggregated, then joined back to their members,
    without a broadcast, as they grow with the table.
    """
    p = as_tables(spark, source)["property"]
    keyed = (p.select("id", "zip", "scraped_at",
                      normal_form(F.col("name")).alias("nname"),
                      normal_form(F.col("address")).alias("naddr"))
             .where(F.col("zip").isNotNull() & F.col("nname").isNotNull()
                    & F.col("naddr").isNotNull()))
    groups = (keyed.groupBy("zip", "nname", "naddr")
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.max(F.struct("scraped_at", "id")).getField("id").alias("keep_id"))
              .where(F.col("group_size") >= 2))
    return (keyed.join(groups.hint("merge"), ["zip", "nname", "naddr"])
            .select(F.col("id").alias("property"), "group_size", "keep_id"))


def duplicate_reviews(spark: SparkSession, source) -> DataFrame:
    """``(review_id, property, group_size, keep_id)`` for reviews scraped more than once.

    Copies have the same listing and the same non-empty text after trimming
    and squeezing white space. Groups are keyed by the text's SHA-256 and
    length, so long texts are not shuffled in full.
    """
    r = as_tables(spark, source)["review"]
    text = squeeze_space(F.col("content"))
    keyed = (r.select("review_id", "property", text.alias("t"))
             .where(F.col("t").isNotNull() & (F.length("t") > 0))
             .select("review_id", "property", F.sha2("t", 256).alias("h"),
                     F.length("t").alias("len")))
    groups = (keyed.groupBy("property", "h", "len")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("review_id").alias("keep_id"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups.hint("merge"), ["property", "h", "len"]).select(
        "review_id", "property", "group_size", "keep_id")
