"""URL classification: page types, modal detail numbers, expected URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bopages import rules


def page_type(url: Column) -> Column:
    """Page type by the first case-sensitive substring test (modals first), else ``view``."""
    out = F.lit(rules.DEFAULT_PAGE_TYPE)
    for needle, kind in reversed(rules.PAGE_ROUTES):
        out = F.when(url.contains(needle), F.lit(kind)).otherwise(out)
    return out


def is_modal(url: Column) -> Column:
    return url.contains("viewPaymentRequestInfos") | url.contains("viewTransaction")


def is_view(url: Column) -> Column:
    """The main page of a sale (path ending in /cto/view, before the query)."""
    return F.regexp_extract(url, r"^[^?#]*", 0).endswith("/cto/view")


def is_tab(url: Column) -> Column:
    """One of the four tab pages (modals excluded)."""
    return (~is_modal(url)) & (
        url.contains("viewLogistic") | url.contains("viewPayment") | url.contains("viewInfos") | url.contains("viewOrders")
    )


def is_page(url: Column) -> Column:
    """A view or tab page, i.e. any capture that is not a detail modal."""
    return ~is_modal(url)


def detail_nr(url: Column) -> Column:
    """Digits after the last ``nr=`` of a URL, as a number."""
    return F.regexp_extract(url, r".*nr=([0-9]+)", 1).try_cast("bigint")


def modal_url(kind: str, nr: Column, base: str = rules.SITE_BASE) -> Column:
    path = rules.REQUEST_MODAL_PATH if kind == "request" else rules.TRANSACTION_MODAL_PATH
    return F.concat(F.lit(base + path.replace("{nr}", "")), nr.cast("string"))
