"""The link table of every page, built stage by stage inside each page row.

Links of a page never need another page, so every stage (collect, resolve, canonicalise,
cap, tag, flag) is an array expression on the page's own row: no shuffle, no Python.  Sorting
and de-duplication use ``array_sort`` followed by a neighbour comparison, which is
``O(n log n)`` per page however many links it has.  The public functions explode one stage
into a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import arrays as A
from bopages.functions import links as L
from bopages.functions import nodes as N
from bopages.functions import urls as U

# jsinfos="url:..." attributes, optionally in braces and quoted; the value runs to the next quote.
JSINFOS_LINK = r"""(?i)jsinfos\s*=\s*["']\{?url:\s*["']?([^"']+)"""

SOURCES = ["anchor", "jsinfos", "data"]


def _first_per_key(arr: Column, key: str) -> Column:
    """Keep the first element of each ``key`` value of an array already sorted by key."""
    return A.first_per_key(arr, key)


def raw_targets(dom: str = "dom", html: str = "html") -> Column:
    """Distinct raw targets of a page with the first source that produced each (anchor, jsinfos, data)."""
    anchors = F.transform(
        N.select(lambda n: (n["tag"] == "a") & (F.coalesce(N.attr(n, "href"), F.lit("")) != ""), dom),
        lambda n: F.struct(N.attr(n, "href").alias("target"), F.lit(0).alias("kind")),
    )
    scripted = F.transform(
        F.regexp_extract_all(F.col(html), F.lit(JSINFOS_LINK), 1),
        lambda t: F.struct(t.alias("target"), F.lit(1).alias("kind")),
    )

    def data_target(n: Column) -> Column:
        return F.coalesce(
            F.nullif(N.attr(n, "data-url"), F.lit("")), F.nullif(N.attr(n, "data-href"), F.lit(""))
        )

    data = F.transform(
        N.select(lambda n: data_target(n).isNotNull(), dom),
        lambda n: F.struct(data_target(n).alias("target"), F.lit(2).alias("kind")),
    )
    merged = F.filter(F.concat(anchors, scripted, data), lambda x: F.coalesce(x["target"], F.lit("")) != "")
    return F.array_sort(merged)


def with_link_stages(pages: DataFrame, cap: int | None = rules.LINK_CAP, base: str = rules.SITE_BASE) -> DataFrame:
    """Add the link stages of each page as array columns.

    ``targets`` (target, kind) -> ``resolved`` (distinct absolute URLs) -> ``deduped`` (canonical,
    first resolved form) -> ``capped`` (first ``cap`` by resolved form, or all for None) -> ``final`` (url, type,
    scope, reason, noted, notes; in ``capped`` order).
    """
    targets = _first_per_key(F.col("_targets"), "target")
    resolved = F.array_distinct(
        F.filter(F.transform(F.col("targets"), lambda x: L.resolve(x["target"], base)), lambda u: u.isNotNull())
    )
    pairs = F.array_sort(
        F.transform(F.col("resolved"), lambda u: F.struct(L.canonical(u).alias("canonical"), u.alias("first")))
    )
    deduped = _first_per_key(F.col("_pairs"), "canonical")
    by_first = F.array_sort(
        F.transform(F.col("deduped"), lambda x: F.struct(x["first"].alias("first"), x["canonical"].alias("canonical")))
    )
    capped = by_first if cap is None else F.slice(by_first, 1, cap)

    def final(x: Column) -> Column:
        url = x["canonical"]

        def flagged(danger: Column) -> Column:
            heavy = ~danger & L.is_heavy(url)
            return F.struct(
                url.alias("url"),
                F.when(danger, F.lit("dangerous")).otherwise(L.link_type(url)).alias("type"),
                L.link_scope(url).alias("scope"),
                F.when(danger, F.lit("dangerous_action")).alias("reason"),
                (danger | heavy).alias("noted"),
                F.when(heavy, F.array(F.lit("heavy_download"))).alias("notes"),
            )

        return A.once(L.is_dangerous(url), flagged)

    return (
        pages.withColumn("_targets", raw_targets())
        .withColumn("targets", targets)
        .withColumn("resolved", resolved)
        .withColumn("_pairs", pairs)
        .withColumn("deduped", deduped)
        .withColumn("capped", capped)
        .withColumn("final", F.transform(F.col("capped"), final))
        .drop("_targets", "_pairs")
    )


def link_edges(staged: DataFrame) -> DataFrame:
    sources = F.array(*[F.lit(x) for x in SOURCES])
    rows = F.transform("targets", lambda t: F.struct(t["target"].alias("target"), F.element_at(sources, t["kind"] + 1).alias("source")))
    return staged.select("nr", F.col("url").alias("page_url"), A.inline_rows(rows, ["target", "source"], pos=None))


def link_resolve(staged: DataFrame) -> DataFrame:
    return staged.select(F.col("url").alias("page_url"), F.explode("resolved").alias("resolved"))


def link_dedupe(staged: DataFrame) -> DataFrame:
    return staged.select(F.col("url").alias("page_url"), A.inline_rows(F.col("deduped"), ["canonical", "first"], pos=None))


def link_cap(staged: DataFrame) -> DataFrame:
    return staged.select(F.col("url").alias("page_url"), A.inline_rows(F.col("capped"), ["canonical"]))


def link_tags(staged: DataFrame) -> DataFrame:
    rows = F.transform(
        "capped",
        lambda c: F.struct(c["canonical"].alias("canonical"), L.link_type(c["canonical"]).alias("type"), L.link_scope(c["canonical"]).alias("scope")),
    )
    return staged.select(F.col("url").alias("page_url"), A.inline_rows(rows, ["canonical", "type", "scope"]))


def link_risk(staged: DataFrame) -> DataFrame:
    """The final link table: one row per capped link, dangerous ones flagged, none dropped."""
    return staged.select(
        "nr",
        U.page_type(F.col("url")).alias("page_type"),
        A.inline_rows(F.col("final"), ["url", "type", "scope", "reason", "noted", "notes"]),
    )


def link_summary(staged: DataFrame) -> DataFrame:
    """Per page: total links and a count per final type, zeros included (no explode, no shuffle)."""
    types = F.col("final.type")

    def count_of(name: str) -> Column:
        return F.size(F.filter(types, lambda t: t == name)).alias(name)

    counts = [count_of(name) for name in rules.LINK_TYPE_NAMES]
    return staged.select("nr", U.page_type(F.col("url")).alias("page_type"), F.size("final").alias("total"), *counts)


def sale_links(staged: DataFrame) -> DataFrame:
    """Sorted distinct union of a sale's final links over its pages (at most five pages per sale)."""
    per_sale = staged.groupBy("nr").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("final.url")))).alias("links"))
    return per_sale.filter(F.size("links") > 0).select("nr", "links", F.size("links").alias("n_links"))
