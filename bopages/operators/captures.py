"""Operators over the capture table: latest capture per URL, page selection, gating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bopages.functions import gate, urls

CAPTURE_COLUMNS = ["nr", "url", "final_url", "status_code", "html", "fetched_at", "run_id", "attempt", "error"]
# Order in which a capture replaces another one of the same URL; the remaining columns only make
# the choice total, so exact copies collapse and the result never depends on arrival order.
_WINNER_ORDER = ["fetched_at", "attempt", "status_code", "html", "nr", "final_url", "run_id", "error"]


def latest_capture(captures: DataFrame) -> DataFrame:
    """One capture per URL: greatest fetched_at, then attempt, then status code, then body.

    Written as a ``max`` over a struct so that the aggregation is partial: copies and older
    attempts of a URL collapse inside each map task before anything is shuffled, which matters
    because bodies are wide and one sale may be re-captured by every run.
    """
    winner = F.max(F.struct(*[F.col(c) for c in _WINNER_ORDER])).alias("w")
    return captures.groupBy("url").agg(winner).select(
        *[(F.col("url") if c == "url" else F.col("w")[c]).alias(c) for c in CAPTURE_COLUMNS]
    )


def latest_facts(captures: DataFrame, key: str = "url", **facts: Column) -> DataFrame:
    """The latest capture per URL (or per ``key``) with ``facts`` about its body in place of the body.

    The facts are computed where a capture is read, so no body is sorted or shuffled.  They also
    break ties that are left after time, attempt and status.
    """
    small = [c for c in CAPTURE_COLUMNS if c not in ("html", key)]
    order = ["fetched_at", "attempt", "status_code", *facts]
    order += [c for c in small if c not in order]
    rows = captures.select(key, *small, *[fact.alias(name) for name, fact in facts.items()])
    latest = rows.groupBy(key).agg(F.max(F.struct(*order)).alias("w"))
    return latest.select(key, *[F.col("w")[c].alias(c) for c in small + list(facts)])


def with_page_type(df: DataFrame) -> DataFrame:
    return df.withColumn("page_type", urls.page_type(F.col("url")))


def latest_pages(captures: DataFrame) -> DataFrame:
    """Latest capture of every view or tab URL (detail modals excluded), with its page type."""
    return with_page_type(latest_capture(captures.filter(urls.is_page(F.col("url")))))


def latest_modals(captures: DataFrame) -> DataFrame:
    """Latest capture of every detail-modal URL, with its page type."""
    return with_page_type(latest_capture(captures.filter(urls.is_modal(F.col("url")))))


def latest_of_sales(captures: DataFrame) -> DataFrame:
    """The latest capture of each page type and of each detail modal that a sale has, whatever number its URL names.

    Further columns, such as facts about the body, stay with their capture.
    """
    more = [c for c in captures.columns if c not in CAPTURE_COLUMNS]
    url = F.col("url")
    rows = captures.filter(urls.is_page(url) | urls.is_modal(url)).withColumn("kind", F.when(urls.is_modal(url), url).otherwise(urls.page_type(url)))
    latest = rows.groupBy("nr", "kind").agg(F.max(F.struct(*[c for c in _WINNER_ORDER if c != "nr"], "url", *more)).alias("w"))
    return latest.select(*[F.col("nr") if c == "nr" else F.col("w")[c].alias(c) for c in CAPTURE_COLUMNS + more])


def by_sale(captures: DataFrame) -> DataFrame:
    """The captures, dealt out by sale before anything is done with their bodies.

    A file is read by few tasks, often by one.  Dealt out, its bodies keep all cores busy, and ``latest_of_sales`` needs no
    further shuffle.
    """
    return captures.repartition("nr")


def usable(df: DataFrame) -> DataFrame:
    """Pages with status 200 and a non-empty body."""
    return df.filter((F.col("status_code") == 200) & (F.length("html") > 0))


def latest_views(captures: DataFrame) -> DataFrame:
    """The latest main-page capture of each sale (one row per nr).

    Captures of any main-page URL carrying the sale's number compete; the order is the one of
    ``latest_capture`` with the URL as last tie-break.  One partial aggregation per sale.
    """
    views = captures.filter(urls.is_view(F.col("url")))
    w = F.max(F.struct(*[F.col(c) for c in _WINNER_ORDER] + [F.col("url")])).alias("w")
    return views.groupBy("nr").agg(w).select(*[(F.col("nr") if c == "nr" else F.col("w")[c]).alias(c) for c in CAPTURE_COLUMNS])


def gated_sales(captures: DataFrame) -> DataFrame:
    """Sale numbers whose latest main page is status 200 and passes the rental gate."""
    views = latest_facts(captures.filter(urls.is_view(F.col("url"))), "nr", passed=gate.gate_passed(F.col("html")))
    return views.filter((F.col("status_code") == 200) & F.col("passed")).select("nr")
