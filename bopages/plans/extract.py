"""Extraction jobs: one typed table per page kind, read from the latest usable captures.

Every job filters the capture table down to the page kind it needs *before* the DOM pass, so
the Python tokenizer only sees the pages that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import text as T
from bopages.functions import urls as U
from bopages.operators import captures as C
from bopages.operators import payment as P
from bopages.operators import tabs as TB
from bopages.operators import view as V
from bopages.plans import common


# --- main page -------------------------------------------------------------------------------

def rental_details(spark: SparkSession, root: str) -> DataFrame:
    """Rented vehicle, plate, rental week and linked contract sales of each main page."""
    return V.rental_details(common.dom_pages(spark, root, "view"))


def sale_header(spark: SparkSession, root: str) -> DataFrame:
    """Type code, status, creation date, contact and business numbers of each main page."""
    return V.sale_header(common.dom_pages(spark, root, "view"))


def embedded_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Decoded base64 JSON blobs of every view and tab page, masked and named."""
    return V.embedded_blobs(common.dom_pages(spark, root, need_body=False))


def text_snippets(spark: SparkSession, root: str, enabled: bool = False) -> DataFrame:
    """Opt-in body text of each page, capped at 3,000 bytes; no rows unless ``enabled``."""
    snippets = V.text_snippets(common.dom_pages(spark, root, need_body=False))
    return snippets if enabled else snippets.limit(0)


def text_snippets_on(spark: SparkSession, root: str) -> DataFrame:
    """``text_snippets`` with the option switched on."""
    return text_snippets(spark, root, enabled=True)


def generic_fields(spark: SparkSession, root: str) -> DataFrame:
    """The generic field set of every usable view and tab page."""
    return V.generic_fields(common.dom_pages(spark, root))


# --- payment tab and modals --------------------------------------------------------------------

def _payment_tables(spark: SparkSession, root: str) -> DataFrame:
    return P.with_tables(common.dom_pages(spark, root, "payment"))


def embedded_tables(spark: SparkSession, root: str) -> DataFrame:
    """Embedded JSON tables of each payment page: spans, parse results, tables, rows."""
    return P.embedded_tables(_payment_tables(spark, root))


def payment_requests(spark: SparkSession, root: str) -> DataFrame:
    """Direct-debit request rows of each sale's payment page."""
    return P.payment_requests(_payment_tables(spark, root))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows of each sale's payment page."""
    return P.transactions(_payment_tables(spark, root))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Printed payment status and totals of each payment page."""
    return P.payment_summary(common.dom_pages(spark, root, "payment"))


def invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines listed on each payment page."""
    return P.invoices(common.dom_pages(spark, root, "payment"))


def _modal_entries(spark: SparkSession, root: str) -> DataFrame:
    return P.with_modal_entries(common.dom_modals(spark, root))


def modal_fields(spark: SparkSession, root: str) -> DataFrame:
    """Label/value pairs of every usable detail modal."""
    return P.modal_fields(_modal_entries(spark, root))


def debit_details(spark: SparkSession, root: str) -> DataFrame:
    """Debit-request modals pivoted to fifteen named fields."""
    return P.debit_details(_modal_entries(spark, root))


def transaction_details(spark: SparkSession, root: str) -> DataFrame:
    """Transaction modals pivoted to method, date, amount, currency, bank account, id and invoice."""
    return P.transaction_details(_modal_entries(spark, root))


def modal_states(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Status and presence of a body of the latest capture of every modal URL of a kind."""
    modals = common.captures(spark, root).filter(U.page_type(F.col("url")) == kind)
    return C.latest_facts(modals, has_body=F.length("html") > 0).select("url", "status_code", "has_body")


def enrich_requests(spark: SparkSession, root: str, base: str = rules.SITE_BASE) -> DataFrame:
    """Debit requests with the outcome of their detail modal; failed modals keep the row."""
    requests = payment_requests(spark, root).select("nr", "pos", "detail_nr")
    modals = modal_states(spark, root, "payment_request_modal")
    # One modal row per URL: its field count is the size of its entry array (no grouping).
    counts = _modal_entries(spark, root).select("url", F.size("entries").cast("int").alias("_n_fields"))
    joined = P.enrich(requests, "request", modals.join(counts, "url", "left"), base)
    return joined.select(
        "nr",
        "pos",
        "detail_nr",
        "modal_status",
        "fetch_error",
        F.when(F.col("fetch_error").isNull(), F.coalesce(F.col("_n_fields"), F.lit(0))).alias("n_fields"),
    )


def enrich_transactions(spark: SparkSession, root: str, base: str = rules.SITE_BASE) -> DataFrame:
    """Transactions with their modal's details; modal values override the row's own date and amount."""
    rows = transactions(spark, root)
    modals = modal_states(spark, root, "transaction_modal")
    details = transaction_details(spark, root).drop("detail_nr")
    details = details.select("url", *[F.col(c).alias(f"m_{c}") for c in details.columns if c != "url"])
    joined = P.enrich(rows, "transaction", modals.join(details, "url", "left"), base)
    good = F.col("fetch_error").isNull()

    def modal(name: str, fallback: str | None = None):
        value = F.when(good, F.col(f"m_{name}"))
        return (F.coalesce(value, F.col(fallback)) if fallback else value).alias(name)

    return joined.select(
        "nr",
        "pos",
        "detail_nr",
        "ordernr",
        "billnr",
        "paymentmethodnr",
        "num",
        modal("type"),
        modal("method"),
        modal("date", "date"),
        modal("amount", "amount"),
        modal("currency"),
        modal("bank_account_label"),
        modal("bank_account_href"),
        modal("transaction_id"),
        modal("invoice_ref"),
        "extras",
        "modal_status",
        "fetch_error",
    )


def detail_manifest(spark: SparkSession, root: str, first_n: int | None = None, base: str = rules.SITE_BASE) -> DataFrame:
    """Detail-modal URLs to fetch, one per request and transaction with a usable id."""
    def kind_rows(df: DataFrame, kind: str) -> DataFrame:
        if first_n is not None:
            df = df.filter(F.col("pos") < first_n)
        df = df.filter(F.coalesce(F.col("detail_nr") != 0, F.lit(False)))
        return df.select(
            U.modal_url(kind, F.col("detail_nr"), base).alias("url"), F.lit(kind).alias("kind"), "detail_nr", "nr"
        )

    return kind_rows(payment_requests(spark, root), "request").unionByName(
        kind_rows(transactions(spark, root), "transaction")
    ).distinct()


# --- logistics, infos, orders -------------------------------------------------------------------

def logistic_summary(spark: SparkSession, root: str) -> DataFrame:
    return TB.logistic_summary(common.dom_pages(spark, root, "logistic"))


def logistic_documents(spark: SparkSession, root: str) -> DataFrame:
    return TB.logistic_documents(common.dom_pages(spark, root, "logistic"))


def info_fields(spark: SparkSession, root: str) -> DataFrame:
    return TB.info_fields(common.dom_pages(spark, root, "infos"))


def script_totals(spark: SparkSession, root: str) -> DataFrame:
    return TB.script_totals(common.usable_pages(spark, root, "infos"))


def template_variables(spark: SparkSession, root: str) -> DataFrame:
    return TB.template_variables(common.usable_pages(spark, root, "infos"))


def resolve_templates(spark: SparkSession, root: str) -> DataFrame:
    return TB.resolve_templates(info_fields(spark, root))


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return TB.purchase_lines(common.dom_pages(spark, root, "orders"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return TB.order_totals(common.dom_pages(spark, root, "orders"))


def modal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sale and kind (request, transaction): rows, rows with a usable detail id, modals
    parsed, modals never captured and modals that failed (no response, auth, HTTP error or empty body)."""

    def kind_rows(rows: DataFrame, kind: str, page_type: str) -> DataFrame:
        states = modal_states(spark, root, page_type)
        return P.enrich(rows.select("nr", "detail_nr"), kind, states).select("nr", F.lit(kind).alias("kind"), "detail_nr", "captured", "fetch_error")

    rows = kind_rows(payment_requests(spark, root), "request", "payment_request_modal").unionByName(
        kind_rows(transactions(spark, root), "transaction", "transaction_modal")
    )
    usable_id = F.coalesce(F.col("detail_nr") != 0, F.lit(False))
    return rows.groupBy("nr", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(usable_id).alias("n_with_id"),
        F.count_if(F.col("fetch_error").isNull()).alias("n_parsed"),
        F.count_if(usable_id & ~F.col("captured")).alias("n_never_captured"),
        F.count_if(F.col("captured") & F.col("fetch_error").isNotNull()).alias("n_failed"),
    )


def select_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The named selectors of the extractors applied to every usable page: per page and name, the
    first match's text and every non-empty match's text, in document order."""
    from bopages.functions import nodes as N

    named = {
        "total_ht": N.any_of(N.class_contains("total-ht"), N.class_contains("total_ht")),
        "total_ttc": N.any_of(N.class_contains("total-ttc"), N.class_contains("total_ttc")),
        "status": N.any_of(N.has_attr("data-status"), N.class_contains("status")),
        "type_code": N.any_of(N.has_attr("data-type-code"), N.class_contains("type-code")),
        "delivery_method": N.any_of(N.class_contains("delivery-method"), N.has_attr("data-delivery")),
        "tracking": N.any_of(N.class_contains("tracking"), N.has_attr("data-tracking")),
        "total_due": N.any_of(N.class_contains("total-due"), N.has_attr("data-total-due")),
        "jsinfos": N.all_of(N.tag("span"), N.class_contains("JSinfos")),
        "anchor": N.all_of(N.tag("a"), N.has_attr("href")),
    }
    pages = common.dom_pages(spark, root)

    def entry(name: str, pred) -> Column:
        texts = F.transform(N.select(pred), lambda n: T.strip(N.text(n)))
        return F.struct(
            F.lit(name).alias("name"),
            F.get(texts, 0).alias("first_text"),
            F.filter(texts, lambda t: t != "").alias("texts"),
        )

    rows = F.filter(F.array(*[entry(n, p) for n, p in named.items()]), lambda e: F.size(e["texts"]) > 0)
    return pages.select("nr", "url", "page_type", F.inline(rows))
