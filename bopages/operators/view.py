"""Extractors of a sale's main page: rental, header, embedded blobs, snippets and generic fields.

Each takes pages that carry the ``dom`` struct of ``bopages.operators.dom`` and returns one row
per page (or per blob); every rule is a Spark expression over the page's own row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import arrays as A
from bopages.functions import blobs as B
from bopages.functions import nodes as N
from bopages.functions import text as T

_NR_DIGITS = r"nr=([0-9]+)"


def _nr_of(href: Column) -> Column:
    return F.regexp_extract(href, _NR_DIGITS, 1).try_cast("bigint")


def _has_nr(href: Column) -> Column:
    return F.coalesce(href.rlike(_NR_DIGITS), F.lit(False))


def _trimmed(c: Column) -> Column:
    return T.blank_to_null(T.strip(c))


def _first_link_nr(pred) -> Column:
    """nr= digits of the first ``a`` matching ``pred`` whose href has them."""
    a = N.first(lambda n: (n["tag"] == "a") & pred(n) & _has_nr(N.attr(n, "href")))
    return _nr_of(N.attr(a, "href"))


def _any_contains(c: Column, words: list[str]) -> Column:
    out = c.contains(words[0])
    for w in words[1:]:
        out = out | c.contains(w)
    return out


def body_text() -> Column:
    """Raw text of the body (text nodes joined without separator, scripts included)."""
    return F.coalesce(F.col("dom.body_text"), F.lit(""))


def rental_columns() -> dict[str, Column]:
    """Rental columns of a view page, as expressions over its ``dom``."""
    h5 = N.first(N.tag("h5"))
    h5_text = F.lower(N.text(h5))
    rental_h5 = F.coalesce(h5_text.contains("location") & h5_text.contains("véhicule"), F.lit(False))
    parent_text = N.text(N.parent(h5), sep=" ")
    from_heading = F.when(
        rental_h5, _trimmed(F.regexp_extract(parent_text, r"(?U)([A-Z\s]+\([A-Z0-9\-]+\))", 1))
    )
    vehicle_link = N.first(lambda n: (n["tag"] == "a") & F.coalesce(N.attr(n, "href").contains("vehicles/view"), F.lit(False)))
    label = F.coalesce(from_heading, _trimmed(N.text(vehicle_link)))
    vehicle_nr = _first_link_nr(lambda n: N.attr(n, "href").contains("vehicles/view"))
    plate = T.blank_to_null(F.regexp_extract(label, r"\(([A-Z0-9\-]+)\)", 1))
    week_el = N.first(N.any_of(N.class_contains("semaine"), N.class_contains("week"), N.has_attr("data-semaine")))
    week_text = _trimmed(N.text(week_el))
    week_regex = T.blank_to_null(
        F.regexp_extract(body_text(), r"(?iU)(?:semaine|week)[\s:]+([0-9]{4}-[0-9]{1,2})", 1)
    )

    def button(groups: list[list[str]]) -> Column:
        """nr= of the first link whose lower-cased text has a word of every group."""

        def pred(n: Column) -> Column:
            named = A.once(F.lower(N.text(n)), lambda low: reduce(lambda a, b: a & b, [_any_contains(low, words) for words in groups]))
            return N.attr(n, "href").contains("nr=") & F.coalesce(named, F.lit(False))

        return _first_link_nr(pred)

    return {
        "vehicle_label": label,
        "vehicle_nr": vehicle_nr,
        "plate": plate,
        "semaine": F.coalesce(week_text, week_regex),
        "contract_cto_nr": button([["contrat"], ["caution"]]),
        "last_subscription_cto_nr": button([["dernière", "derniere"], ["abonnement"]]),
    }


def rental_details(pages: DataFrame) -> DataFrame:
    """Vehicle label, vehicle number, plate, week and linked contract sales of each view page."""
    return pages.select("nr", *[c.alias(n) for n, c in rental_columns().items()])


def header_columns() -> dict[str, Column]:
    """Header columns of a view page, as expressions over its ``dom``."""
    type_el = N.first(N.any_of(N.has_attr("data-type-code"), N.class_contains("type-code")))
    type_regex = T.blank_to_null(F.regexp_extract(body_text(), r"(?iU)type\s+de\s+vente[:\s]+([A-Z_]+)", 1))
    status_el = N.first(N.any_of(N.has_attr("data-status"), N.class_contains("status")))
    created_el = N.first(
        N.any_of(N.has_attr("data-created-at"), N.class_contains("created-at"), N.class_contains("date-creation"))
    )
    created_text = _trimmed(N.text(created_el))

    def href_has(*subs: str):
        return lambda n: _any_contains(N.attr(n, "href"), list(subs))

    return {
        "type_code": F.coalesce(_trimmed(N.text(type_el)), type_regex),
        "status": _trimmed(N.text(status_el)),
        "created_at": T.parse_date(created_text),
        "created_at_text": created_text,
        "contact_nr": _first_link_nr(href_has("ct/view", "crm/ct")),
        "biz_nr": _first_link_nr(href_has("biz/view", "com/biz")),
    }


def sale_header(pages: DataFrame) -> DataFrame:
    """Type code, status, creation date and linked contact and business numbers of each view page."""
    return pages.select("nr", *[c.alias(n) for n, c in header_columns().items()])


def blob_texts() -> Column:
    """Trimmed, non-empty texts of every ``span.JSinfos.base64``, in document order."""
    spans = N.select(N.all_of(N.tag("span"), N.has_class("JSinfos"), N.has_class("base64")))
    return F.filter(F.transform(spans, lambda s: T.strip(N.text(s))), lambda t: t != "")


def with_blobs(pages: DataFrame) -> DataFrame:
    """Add ``blobs`` (key, is_json, payload) to each page; pages without spans skip the Python call."""
    texts = blob_texts()
    return pages.withColumn("_blob_texts", texts).withColumn(
        "blobs",
        F.when(F.size("_blob_texts") > 0, B.named_blobs(B.span_contents(F.col("_blob_texts")))).otherwise(
            F.array().cast(B.BLOB_DDL)
        ),
    ).drop("_blob_texts")


def embedded_blobs(pages: DataFrame) -> DataFrame:
    """One row per decoded blob: page, position among kept blobs, key, JSON flag and payload."""
    return with_blobs(pages).select("nr", "page_type", A.inline_rows(F.col("blobs"), ["key", "is_json", "payload"]))


def snippet() -> Column:
    """Body text nodes (no script or style), trimmed, joined by spaces, capped at 3,000 bytes.

    Without a body tag, the body is what follows the head, or the title.
    """
    body = N.first(N.tag("body"))
    pieces = F.col("dom.pieces")
    start = F.coalesce(body["ps"], N.first(N.tag("head"))["pe"], N.first(N.tag("title"))["pe"], F.lit(0))
    end = F.coalesce(body["pe"], F.size(pieces))
    # Slices first, so the per-piece test reads only lambda variables.
    in_body = F.zip_with(
        F.slice(pieces, start + 1, end - start),
        F.slice(F.col("dom.visible"), start + 1, end - start),
        lambda p, v: F.when(v, p),
    )
    kept = F.filter(in_body, lambda p: p.isNotNull())
    text = F.array_join(kept, " ")
    cap = rules.SNIPPET_MAX_BYTES
    capped = F.when(F.octet_length(text) > cap, F.concat(F.substring(text, 1, cap), F.lit("..."))).otherwise(text)
    return F.when(F.col("html").isNotNull() & (F.col("html") != "") & (text != ""), capped)


def text_snippets(pages: DataFrame) -> DataFrame:
    return pages.select("nr", "url", snippet().alias("snippet"))


def generic_fields(pages: DataFrame) -> DataFrame:
    """The generic field set of any page (reference, dates, amounts, parties), plus view-only fields."""

    def sel_text(*preds) -> Column:
        return _trimmed(N.text(N.first(N.any_of(*preds))))

    def date_of(name: str) -> Column:
        return T.iso_date_text(sel_text(N.tag(f"date-{name}"), N.has_class(f"date-{name}")))

    def amount_of(cls: str, token: str) -> Column:
        return T.amount(sel_text(N.tag(f"montant-{cls}"), N.has_class(token), N.class_contains(token)))

    is_view = F.col("page_type") == "view"
    buttons = F.transform(
        N.select(
            lambda n: (n["tag"] == "a")
            & F.coalesce(N.attr(n, "href").contains("nr="), F.lit(False))
            & (F.coalesce(N.attr(n, "href"), F.lit("")) != "")
            & F.coalesce(
                F.lower(N.text(n)).contains("contrat")
                | F.lower(N.text(n)).contains("caution")
                | F.lower(N.text(n)).contains("abonnement"),
                F.lit(False),
            )
        ),
        lambda n: F.struct(N.text(n).alias("text"), N.attr(n, "href").alias("href")),
    )
    vehicle_href = N.attr(
        N.first(lambda n: (n["tag"] == "a") & (F.coalesce(N.attr(n, "href"), F.lit("")) != "")
                & F.coalesce(N.attr(n, "href").contains("vehicles/view"), F.lit(False))),
        "href",
    )
    return pages.select(
        "nr",
        "url",
        "page_type",
        sel_text(N.class_contains("ref")).alias("ref"),
        date_of("commande").alias("date_commande"),
        date_of("facturation").alias("date_facturation"),
        date_of("livraison").alias("date_livraison"),
        amount_of("ttc", "ttc").alias("ttc"),
        amount_of("tva", "tva").alias("tva"),
        amount_of("ht", "ht").alias("ht"),
        T.amount(sel_text(N.tag("port"), N.has_class("port"), N.class_contains("port"))).alias("port"),
        sel_text(N.has_class("client-name"), N.class_contains("client")).alias("client_name"),
        sel_text(N.class_contains("entity")).alias("entity"),
        sel_text(N.class_contains("vehicule")).alias("vehicule"),
        F.when(is_view, sel_text(N.class_contains("semaine"), N.class_contains("week"))).alias("semaine"),
        F.when(is_view, vehicle_href).alias("vehicule_link"),
        F.when(is_view & (F.size(buttons) > 0), buttons).alias("button_links"),
    )
