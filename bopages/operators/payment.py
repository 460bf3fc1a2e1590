"""Payment jobs: embedded JSON tables, request and transaction rows, printed summary,
invoices, detail-modal fields and their pivots, and the enrichment joins.

Embedded tables are parsed with ``from_json`` in strict mode (no single quotes, no trailing
garbage), so no row leaves the JVM.  Modal label/value pairs keep dictionary
rules (last value, first position) through sorted-array neighbour tests inside each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import arrays as A
from bopages.functions import jsonvalues as J
from bopages.functions import nodes as N
from bopages.functions import text as T
from bopages.functions import urls as U

# The numbers of a payment row by type: NULL where the row holds text instead.
_NUMBERS = "struct<nr:bigint,ordernr:bigint,transactionnr:bigint,billnr:bigint,paymentmethodnr:bigint,amount:double>"
_ENTRIES = "array<struct<label:string,phase:int,seq:int,value:string>>"


def _is_single_object(text: Column) -> Column:
    """Exactly one strict JSON object and nothing after it."""
    alone = J.elements(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(A.once(alone, lambda found: (F.size(found) == 1) & F.get(found, 0)["is_object"]), F.lit(False))


def span_documents() -> Column:
    """Trimmed texts of every span whose class contains JSinfos, in document order."""
    spans = N.select(N.all_of(N.tag("span"), N.class_contains("JSinfos")))
    return F.transform(spans, lambda s: T.strip(N.text(s)))


def with_tables(pages: DataFrame) -> DataFrame:
    """Add ``spans`` (texts), ``objects`` (texts of those that are one JSON object, else NULL) and ``tables``.

    A table holds the elements of an object's ``data`` array and the keys of the first one.
    """
    staged = pages.withColumn("spans", span_documents()).withColumn(
        "objects", F.transform("spans", lambda t: F.when((t != "") & _is_single_object(t), t))
    )

    def table_of(rows: Column) -> Column:
        first = F.get(rows, 0)
        first_keys = F.when(first["is_object"], F.map_keys(J.strict(first["text"], J.TEXTS)))

        def table(keys: Column) -> Column:
            is_table = (F.size(rows) > 0) & F.arrays_overlap(keys, F.array(*[F.lit(k) for k in rules.PAYMENT_TABLE_KEYS]))
            return F.when(F.coalesce(is_table, F.lit(False)), F.struct(rows.alias("rows"), keys.alias("keys")))

        return A.once(first_keys, table)

    return staged.withColumn(
        "tables", F.filter(F.transform("objects", lambda obj: A.once(J.field_elements(obj, "data"), table_of)), lambda t: t.isNotNull())
    )


def embedded_tables(staged: DataFrame) -> DataFrame:
    """Per payment page: spans, parse results, tables and table rows."""
    nonempty = F.filter("spans", lambda t: t != "")
    parsed = F.size(F.filter("objects", lambda o: o.isNotNull()))
    return staged.select(
        "nr",
        F.size("spans").alias("spans_total"),
        parsed.alias("parsed_ok"),
        (F.size(nonempty) - parsed).alias("parsed_fail"),
        F.size("tables").alias("tables_found"),
        F.coalesce(F.aggregate("tables", F.lit(0), lambda acc, t: acc + F.size(t["rows"])), F.lit(0)).alias("table_rows"),
    )


def _kind_rows(staged: DataFrame, is_kind) -> DataFrame:
    """Object rows with an ``nr`` key of the tables selected by ``is_kind(keys)``, numbered per page."""
    tables = F.filter("tables", lambda t: is_kind(t["keys"]))
    rows = F.flatten(F.transform(tables, lambda t: t["rows"]))
    objects = F.transform(
        F.filter(rows, lambda e: e["is_object"]),
        lambda e: F.struct(J.strict(e["text"], J.TEXTS).alias("item"), J.strict(e["text"], _NUMBERS).alias("numbers")),
    )
    with_nr = F.filter(objects, lambda o: F.map_contains_key(o["item"], F.lit("nr")))
    return staged.select("nr", A.inline_rows(with_nr, ["item", "numbers"]))


def _has_all(keys: Column, names: list[str]) -> Column:
    return F.coalesce(F.size(F.array_except(F.array(*[F.lit(k) for k in names]), keys)) == 0, F.lit(False))


def _has_any(keys: Column, names: list[str]) -> Column:
    return F.coalesce(F.arrays_overlap(keys, F.array(*[F.lit(k) for k in names])), F.lit(False))


def _get(name: str) -> Column:
    return F.try_element_at(F.col("item"), F.lit(name))


def _integer(name: str) -> Column:
    """JSON integers and texts of digits; NULL for all else."""
    digits = F.when(_get(name).rlike("^[0-9]+$"), _get(name).try_cast("bigint"))
    return F.coalesce(F.col("numbers")[name], digits)


def _amount(name: str, read=T.amount) -> Column:
    """JSON numbers as they are, and texts read as printed amounts."""
    return F.when(F.col("numbers")[name].isNotNull(), _get(name).try_cast(T.AMOUNT)).otherwise(read(_get(name)))


def _extras(chosen: list[str]) -> Column:
    names = F.array(*[F.lit(k) for k in chosen])
    return F.map_filter("item", lambda k, v: ~F.array_contains(names, k))


def payment_requests(staged: DataFrame, read=T.amount) -> DataFrame:
    """Direct-debit request rows: tables whose first row has a request key and is not a transaction table."""
    rows = _kind_rows(
        staged,
        lambda keys: _has_any(keys, rules.REQUEST_KEYS) & ~_has_all(keys, rules.TRANSACTION_KEYS),
    )
    cols = ["nr", "ordernr", "bref", "amount", "state", "paymentid", "transactionnr"]
    return rows.select(
        "nr",
        "pos",
        _integer("nr").alias("detail_nr"),
        _integer("ordernr").alias("ordernr"),
        _get("bref").alias("bref"),
        _amount("amount", read).alias("amount"),
        _get("state").alias("state"),
        _get("paymentid").alias("paymentid"),
        _integer("transactionnr").alias("transactionnr"),
        _extras(cols).alias("extras"),
    )


def transactions(staged: DataFrame, read=T.amount) -> DataFrame:
    """Transaction rows: tables whose first row has all of paymentmethodnr, date, amount and num."""
    rows = _kind_rows(staged, lambda keys: _has_all(keys, rules.TRANSACTION_KEYS))
    cols = ["nr", "ordernr", "billnr", "amount", "date", "num", "paymentmethodnr"]
    return rows.select(
        "nr",
        "pos",
        _integer("nr").alias("detail_nr"),
        _integer("ordernr").alias("ordernr"),
        _integer("billnr").alias("billnr"),
        _amount("amount", read).alias("amount"),
        _get("date").alias("date"),
        _get("num").alias("num"),
        _integer("paymentmethodnr").alias("paymentmethodnr"),
        _extras(cols).alias("extras"),
    )


def payment_summary(pages: DataFrame, read=T.amount) -> DataFrame:
    """Printed status, total due, total paid and balance; one row per page even when all are NULL."""

    def field(name: str) -> Column:
        return N.first_nonempty_text([N.has_class(name), N.class_contains(name), N.has_attr(f"data-{name}")])

    status = N.first_nonempty_text([N.has_class("payment-status"), N.class_contains("payment-status"), N.has_attr("data-status")])
    return pages.select(
        "nr",
        status.alias("status"),
        read(field("total-due")).alias("total_due"),
        read(field("total-paid")).alias("total_paid"),
        read(field("balance")).alias("balance"),
    )


def invoices(pages: DataFrame) -> DataFrame:
    """Rows, list items and ``.item`` elements mentioning an invoice, with label and amount."""
    candidates = N.select(N.any_of(N.tags("tr", "li"), N.has_class("item")))
    keywords = ["invoice", "facture"]

    def row_of(text: Column, cells: Column) -> Column:
        low = F.lower(text)
        mentions = low.contains(keywords[0]) | low.contains(keywords[1])
        has_cells = F.size(cells) > 0
        label = F.when(has_cells, N.text(F.get(cells, 0))).otherwise(text)
        amount = F.when(has_cells, T.amount(N.text(F.get(cells, 1))))
        return F.struct(mentions.alias("keep"), label.alias("label"), amount.alias("amount"))

    def row(x: Column) -> Column:
        cells = N.within(x, N.any_of(N.tag("td"), N.has_class("cell")))
        return A.once(N.text(x), lambda text: A.once(cells, lambda found: row_of(text, found)))

    items = F.filter(F.transform(candidates, row), lambda r: r["keep"] & (F.coalesce(r["label"], F.lit("")) != ""))
    return pages.select("nr", A.inline_rows(items, ["label", "amount"]))


# ---------------------------------------------------------------------------------------------
# Detail modals


def _modal_pairs() -> Column:
    """Label/div pairs of fieldset articles: those under a section first, then those of fieldsets outside sections.

    The walk is section -> fieldset -> article over subtree slices, so its cost follows the
    size of those subtrees rather than the square of the page.
    """

    def articles_of(fieldset: Column) -> Column:
        return N.within(fieldset, N.tag("article"))

    def sectioned(section: Column) -> Column:
        return F.flatten(F.transform(N.within(section, N.tag("fieldset")), articles_of))

    in_sections = F.flatten(F.transform(N.select(N.tag("section")), sectioned))

    def outside(sections: Column) -> Column:
        return N.select(lambda n: (n["tag"] == "fieldset") & ~F.exists(sections, lambda s: (s["i"] < n["i"]) & (n["i"] <= s["e"])))

    in_fieldsets = F.flatten(F.transform(A.once(N.select(N.tag("section")), outside), articles_of))

    def pair(flag: bool):
        def row(label: Column, div: Column) -> Column:
            return F.struct(
                F.lit(flag).alias("sectioned"),
                (label.isNotNull() & div.isNotNull()).alias("ok"),
                N.text(label).alias("label"),
                N.text(div).alias("value"),
                div.alias("div"),
            )

        def build(inner: Column) -> Column:
            return A.once(
                F.get(F.filter(inner, N.tag("label")), 0),
                lambda label: A.once(F.get(F.filter(inner, N.tag("div")), 0), lambda div: row(label, div)),
            )

        return lambda a: A.once(N.descendants(a), build)

    def with_link(p: Column) -> Column:
        link = N.first_within(p["div"], lambda n: (n["tag"] == "a") & N.has_attr("href")(n))

        def target(a: Column) -> Column:
            href = N.attr(a, "href")
            return F.when(F.coalesce(href, F.lit("")) != "", F.struct(href.alias("href"), N.text(a).alias("text")))

        return F.struct(
            p["sectioned"].alias("sectioned"),
            p["label"].alias("label"),
            p["value"].alias("value"),
            F.when(p["sectioned"], A.once(link, target)).alias("link"),
        )

    pairs = F.concat(F.transform(in_sections, pair(True)), F.transform(in_fieldsets, pair(False)))
    return F.transform(F.filter(pairs, lambda p: p["ok"]), with_link)


def with_modal_entries(modals: DataFrame) -> DataFrame:
    """Add ``entries`` (label, value) of each modal with the back office's dictionary rules.

    Articles of fieldsets inside a section come first: a repeated label keeps its last value
    and first position, and a link in the value adds ``{label}_url`` and ``{label}_link``.
    Articles of other fieldsets then add labels not seen yet.  Each stage is its own column so
    that no array expression is evaluated twice.
    """

    def entry(phase: int, seq: Column, label: Column, value: Column) -> Column:
        return F.struct(label.alias("label"), F.lit(phase).alias("phase"), seq.alias("seq"), value.alias("value"))

    def sectioned_entries(p: Column, i: Column) -> Column:
        own = F.array(entry(0, i * 3, p["label"], p["value"]))
        links = F.when(
            p["link"].isNotNull(),
            F.array(
                entry(0, i * 3 + 1, F.concat(p["label"], F.lit("_url")), p["link"]["href"]),
                entry(0, i * 3 + 2, F.concat(p["label"], F.lit("_link")), p["link"]["text"]),
            ),
        ).otherwise(F.array().cast(_ENTRIES))
        return F.when(p["sectioned"], F.concat(own, links)).otherwise(F.array().cast(_ENTRIES))

    pairs = F.col("_pairs")
    # Plain fieldset articles (phase 1) come after all sectioned ones and only add new labels.
    others = F.filter(
        F.transform(pairs, lambda p, i: F.when(~p["sectioned"], entry(1, F.lit(1_000_000_000) + i, p["label"], p["value"]))),
        lambda e: e.isNotNull(),
    )
    entries = F.col("_entries")
    # Position: first appearance.  Value: last sectioned value, else first plain value.
    by_position = F.array_sort(F.transform(entries, lambda e: F.struct(e["label"].alias("label"), e["seq"].alias("seq"))))

    def value_rank(e: Column) -> Column:
        return F.when(e["phase"] == 0, -e["seq"]).otherwise(e["seq"])

    by_value = F.array_sort(
        F.transform(entries, lambda e: F.struct(e["label"].alias("label"), value_rank(e).alias("rank"), e["value"].alias("value")))
    )
    staged = (
        modals.withColumn("_pairs", _modal_pairs())
        .withColumn("_entries", F.concat(F.flatten(F.transform(pairs, sectioned_entries)), others))
        .withColumn("_positions", A.first_per_key(by_position, "label"))
        .withColumn("_values", A.first_per_key(by_value, "label"))
    )
    merged = F.zip_with(
        F.col("_positions"),
        F.col("_values"),
        lambda p, v: F.struct(p["seq"].alias("seq"), p["label"].alias("label"), v["value"].alias("value")),
    )
    entries_out = F.transform(F.array_sort(merged), lambda e: F.struct(e["label"].alias("label"), e["value"].alias("value")))
    return (
        staged.withColumn("entries", entries_out)
        .withColumn("detail_nr", U.detail_nr(F.col("url")))
        .drop("_pairs", "_entries", "_positions", "_values")
    )


def modal_fields(staged: DataFrame) -> DataFrame:
    """One row per modal label: position, label and value (``inline`` of ready-made rows)."""
    rows = F.transform(
        "entries",
        lambda e, i: F.struct(i.alias("pos"), e["label"].alias("label"), e["value"].alias("value")),
    )
    return staged.select("detail_nr", "url", F.inline(rows))


# Debit-request modal: output field -> label aliases (case-insensitive substrings), in priority order.
DEBIT_FIELDS = [
    ("proprietaire", ["proprietaire", "propriétaire", "owner"]),
    ("reference_vente", ["reference vente", "référence vente", "ref vente", "cto_nr"]),
    ("reference_facture", ["reference facture", "référence facture", "ref facture", "invoice"]),
    ("description", ["description", "desc"]),
    ("montant_demande", ["montant demande", "montant", "amount", "demande"]),
    ("montant_rembourse", ["montant remboursé", "remboursé", "refund"]),
    ("date_creation", ["date création", "date creation", "créé", "created"]),
    ("date_envoi", ["date envoi", "envoyé", "sent"]),
    ("date_prevue", ["date prévue", "date prevue", "prévu", "scheduled"]),
    ("date_realisation", ["date réalisation", "date realisation", "réalisé", "executed"]),
    ("etat_mandat_prelevement", ["état mandat", "état prélèvement", "mandat", "state"]),
    ("date_creation_mandat", ["date création mandat", "mandat créé"]),
    ("reference_mandat", ["référence mandat", "ref mandat", "mandate"]),
    ("etat_demande_prelevement", ["état demande", "état", "status"]),
    ("reference_prelevement", ["référence prélèvement", "ref prélèvement", "debit"]),
]

# Transaction modal: output field -> label aliases, in priority order.
TRANSACTION_FIELDS = [
    ("type", ["type de paiement", "type paiement", "type"]),
    ("method", ["méthode de paiement", "methode paiement", "méthode", "methode"]),
    ("date", ["date"]),
    ("amount", ["montant", "amount"]),
    ("bank_account", ["compte bancaire", "compte", "bank"]),
    ("transaction_id", ["numéro transaction", "numero transaction", "transaction id", "id transaction", "identifiant",
                        "référence transaction", "ref transaction"]),
    ("invoice_ref", ["facture liée", "facture liee", "facture", "invoice", "référence facture", "ref facture"]),
]


def _alias_text(entries: Column, aliases: list[str]) -> Column:
    return F.coalesce(*[
        F.get(F.filter(entries, _label_has(a)), 0)["value"] for a in aliases
    ])


def _label_has(alias: str):
    low = alias.lower()
    return lambda e: F.coalesce(F.lower(e["label"]).contains(low), F.lit(False))


def named_texts(fields: list[tuple[str, list[str]]]) -> Column:
    """Texts of the named fields that a modal's ``entries`` have, as a map."""
    texts = F.map_from_arrays(F.array(*[F.lit(name) for name, _ in fields]), F.array(*[_alias_text(F.col("entries"), aliases) for _, aliases in fields]))
    return F.map_filter(texts, lambda _, text: text.isNotNull())


def debit_details(staged: DataFrame) -> DataFrame:
    """Debit-request modals pivoted to fifteen named fields; amounts parsed (text kept beside them)."""
    cols = []
    for name, aliases in DEBIT_FIELDS:
        value = _alias_text(F.col("entries"), aliases)
        if name.startswith("montant"):
            cols.append(T.amount(value, strip_currency=True).alias(name))
            cols.append(value.alias(f"{name}_text"))
        else:
            cols.append(value.alias(name))
    return staged.filter(F.col("url").contains("viewPaymentRequestInfos")).select("detail_nr", "url", *cols)


def transaction_details(staged: DataFrame) -> DataFrame:
    """Transaction modals pivoted to method, date, amount, currency, bank account, transaction id, invoice."""
    e = F.col("entries")
    values = {name: _alias_text(e, aliases) for name, aliases in TRANSACTION_FIELDS}
    invoice = values["invoice_ref"]
    inv_match = r"(?i)(FA|INV|FACT)[\s\-]?([0-9]+)"
    invoice_ref = F.when(
        F.coalesce(invoice.rlike(inv_match), F.lit(False)),
        F.concat_ws("-", F.regexp_extract(invoice, inv_match, 1), F.regexp_extract(invoice, inv_match, 2)),
    ).otherwise(invoice)
    amount_text = values["amount"]
    currency = T.blank_to_null(F.regexp_extract(amount_text, r"([€$£]|EUR|USD|GBP)", 1))
    currency = F.when(currency == "€", F.lit("EUR")).otherwise(F.coalesce(currency, F.lit("EUR")))
    bank = F.get(F.filter(e, lambda x: F.lower(x["label"]).contains("compte") & F.lower(x["label"]).contains("bancaire")), 0)
    bank_href = F.get(F.filter(e, lambda x: x["label"] == F.concat(bank["label"], F.lit("_url"))), 0)["value"]
    date_text = values["date"]
    return staged.filter(F.col("url").contains("viewTransaction")).select(
        "detail_nr",
        "url",
        values["type"].alias("type"),
        values["method"].alias("method"),
        F.coalesce(T.find_date(date_text), date_text).alias("date"),
        T.amount(amount_text, strip_currency=True).alias("amount"),
        amount_text.alias("amount_text"),
        currency.alias("currency"),
        bank["value"].alias("bank_account_label"),
        F.when(bank.isNotNull(), bank_href).alias("bank_account_href"),
        values["transaction_id"].alias("transaction_id"),
        invoice_ref.alias("invoice_ref"),
    )


def modal_fetch_error(status: Column, has_body: Column, captured: Column) -> Column:
    """NULL for a usable modal, else why its details are missing."""
    return (
        F.when(~captured | status.isNull(), F.lit("no_response"))
        .when((status == 200) & F.coalesce(has_body, F.lit(False)), F.lit(None).cast("string"))
        .when(status == 200, F.lit("no_html_content"))
        .when(status.isin(302, 401, 403), F.concat(F.lit("auth_error_"), status.cast("string")))
        .otherwise(F.concat(F.lit("http_error_"), status.cast("string")))
    )


def enrich(rows: DataFrame, kind: str, modal_pages: DataFrame, base: str = rules.SITE_BASE) -> DataFrame:
    """Left-join request or transaction rows to the latest capture of their modal URL.

    Rows without a usable id, or whose modal is missing or failed, are kept with ``fetch_error``; ``captured``
    tells whether there is a capture at all.
    ``modal_pages`` holds the latest capture per modal URL (``url, status_code, has_body``), plus
    any parsed columns to carry along.
    """
    usable_id = F.coalesce(F.col("detail_nr") != 0, F.lit(False))
    keyed = rows.withColumn("_modal_url", F.when(usable_id, U.modal_url(kind, F.col("detail_nr"), base)))
    modals = modal_pages.withColumnRenamed("url", "_modal_url").withColumn("_found", F.lit(True))
    joined = keyed.join(modals, "_modal_url", "left")
    return joined.withColumns({"modal_status": F.col("status_code"), "captured": F.coalesce("_found", F.lit(False))}).withColumn(
        "fetch_error", modal_fetch_error(F.col("status_code"), F.col("has_body"), F.col("captured"))
    )
