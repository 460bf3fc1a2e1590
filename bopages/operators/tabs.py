"""Extractors of the logistics, info and orders tabs.

Selector rules read the page's ``dom`` struct; script totals and template expressions read the
raw HTML with JVM regular expressions.  Every extractor keeps one row per page (or per item),
so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import arrays as A
from bopages.functions import nodes as N
from bopages.functions import text as T


def _any_contains(c: Column, words: list[str]) -> Column:
    out = c.contains(words[0])
    for w in words[1:]:
        out = out | c.contains(w)
    return F.coalesce(out, F.lit(False))


def _first_per_key(arr: Column, key: str) -> Column:
    return A.first_per_key(arr, key)


def _rows(df: DataFrame, arr: Column, fields: list[str], *keep: str) -> DataFrame:
    """One row per element of ``arr`` with its position and the listed fields."""
    return df.select(*keep, A.inline_rows(arr, fields))


# ---------------------------------------------------------------------------------------------
# Logistics


def logistic_summary(pages: DataFrame) -> DataFrame:
    """Delivery method, shipping status and tracking number; the row exists when all are missing."""
    delivery = N.first_nonempty_text([
        N.has_class("delivery-method"), N.class_contains("delivery-method"), N.has_attr("data-delivery"),
        N.has_class("methode-livraison"), N.class_contains("livraison"),
    ])
    shipping = N.first_nonempty_text([
        N.has_class("shipping-status"), N.class_contains("shipping-status"), N.has_attr("data-shipping-status"),
        N.has_class("statut-livraison"), N.class_contains("statut"),
    ])
    tracking = N.first_nonempty_text([
        N.has_class("tracking"), N.class_contains("tracking"), N.has_attr("data-tracking"), N.has_class("numero-suivi"),
    ])
    return pages.select(
        "nr", delivery.alias("delivery_method"), shipping.alias("shipping_status"), tracking.alias("tracking_number")
    )


def logistic_documents(pages: DataFrame) -> DataFrame:
    """Links of the logistics tab that look like documents, labelled and classed."""
    anchors = N.select(lambda n: (n["tag"] == "a") & N.has_attr("href")(n))

    def doc(a: Column) -> Column:
        return A.once(N.text(a), lambda text: labelled(N.attr(a, "href"), text))

    def labelled(href: Column, text: Column) -> Column:
        keep = _any_contains(F.lower(href), rules.LOGISTIC_DOC_WORDS) | _any_contains(F.lower(text), rules.LOGISTIC_DOC_WORDS)
        combined = F.lower(F.concat(href, F.lit(" "), text))
        kind = F.lit("document")
        for name, words in reversed(rules.LOGISTIC_DOC_TYPES):
            kind = F.when(_any_contains(combined, words), F.lit(name)).otherwise(kind)
        return F.struct(
            keep.alias("keep"), href.alias("url"), F.when(text != "", text).otherwise(href).alias("label"), kind.alias("type")
        )

    docs = F.filter(F.transform(anchors, doc), lambda d: d["keep"])
    return _rows(pages, docs, ["url", "label", "type"], "nr")


# ---------------------------------------------------------------------------------------------
# Infos


def _number(run: Column) -> Column:
    return run.try_cast(T.AMOUNT)


def _first_number(html: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` whose captured digits and dots form a number."""
    runs = F.regexp_extract_all(html, F.lit(pattern), group)
    return _number(F.get(F.filter(runs, lambda r: _number(r).isNotNull()), 0))


def script_totals_columns(html: Column) -> dict[str, Column]:
    """totaltax, totalprice and shippingprice from JSON text, then data attributes, then assignments."""
    out = {}
    for name, attr, names in rules.SCRIPT_TOTALS:
        json_text = _first_number(html, rf'(?i)"{name}"\s*:\s*([0-9.]+)')
        attribute = _first_number(html, rf"""(?i){attr}\s*=\s*['"]([0-9.]+)['"]""")
        assigned = _first_number(html, rf"(?i)(?:var|let|const)\s+(?:{'|'.join(names)})\s*=\s*([0-9.]+)")
        out[name] = F.coalesce(json_text, attribute, assigned)
    return out


def script_totals(pages: DataFrame) -> DataFrame:
    cols = script_totals_columns(F.col("html"))
    return pages.select("nr", *[c.alias(n) for n, c in cols.items()])


_TEMPLATE = r"\{\{([^}]+)\}\}"
_TEMPLATE_NAMES = "(?i)(" + "|".join(rules.TEMPLATE_NAMES) + ")"
_TOTAL_NAMES = "(?i)(" + "|".join(name for name, _, _ in rules.SCRIPT_TOTALS) + ")"


def template_variables(pages: DataFrame) -> DataFrame:
    """For each known variable, the first ``{{...}}`` expression of the page that uses it."""
    exprs = F.transform(F.regexp_extract_all(F.col("html"), F.lit(_TEMPLATE), 1), lambda e: T.strip(e))
    found = F.flatten(
        F.transform(
            exprs,
            lambda e, i: F.transform(
                F.regexp_extract_all(e, F.lit(_TEMPLATE_NAMES), 1),
                lambda v, j: F.struct(F.lower(v).alias("variable"), (i * 100000 + j).alias("seq"), e.alias("expr")),
            ),
        )
    )
    staged = pages.withColumn("_found", F.array_sort(found))
    firsts = F.array_sort(
        F.transform(
            _first_per_key(F.col("_found"), "variable"),
            lambda x: F.struct(x["seq"].alias("seq"), x["variable"].alias("variable"), x["expr"].alias("expr")),
        )
    )
    return _rows(staged, firsts, ["variable", "expr"], "nr")


def _raw_info_pairs() -> Column:
    """Every dt with the dd right after it in its dl, then each table row's first two cells, in order."""
    nodes = N.nodes()

    def dl_pairs(dl: Column) -> Column:
        return A.once(N.within(dl, N.tags("dt", "dd")), item_pairs)

    def item_pairs(items: Column) -> Column:
        following = F.slice(F.concat(items, F.slice(items, 1, 1)), 2, F.size(items))
        pairs = F.zip_with(
            items,
            following,
            lambda x, nxt: F.when(
                (x["tag"] == "dt") & (nxt["tag"] == "dd") & (nxt["i"] > x["i"]),
                F.struct(N.text(x).alias("key"), x["i"].alias("seq"), N.text(nxt).alias("value")),
            ),
        )
        return F.filter(pairs, lambda p: p.isNotNull())

    def row_pair(tr: Column) -> Column:
        return A.once(N.within(tr, N.tags("td", "th")), lambda cells: F.when(
            F.size(cells) >= 2,
            F.struct(N.text(F.get(cells, 0)).alias("key"), (tr["i"] + F.size(nodes)).alias("seq"), N.text(F.get(cells, 1)).alias("value")),
        ))

    in_table = F.flatten(F.transform(N.select(N.tag("table")), lambda t: N.within(t, N.tag("tr"))))
    table_rows = F.filter(F.transform(in_table, row_pair), lambda p: p.isNotNull())
    pairs = F.concat(F.flatten(F.transform(N.select(N.tag("dl")), dl_pairs)), table_rows)
    return F.filter(pairs, lambda p: (p["key"] != "") & (p["value"] != ""))


def with_info_pairs(pages: DataFrame) -> DataFrame:
    """Add ``pairs`` (seq, key, value): a repeated key keeps its last value and first position."""
    raw = F.col("_raw")
    by_position = F.array_sort(F.transform(raw, lambda p: F.struct(p["key"].alias("key"), p["seq"].alias("seq"))))
    by_value = F.array_sort(
        F.transform(raw, lambda p: F.struct(p["key"].alias("key"), (-p["seq"]).alias("rank"), p["value"].alias("value")))
    )
    staged = (
        pages.withColumn("_raw", _raw_info_pairs())
        .withColumn("_positions", _first_per_key(by_position, "key"))
        .withColumn("_values", _first_per_key(by_value, "key"))
    )
    merged = F.zip_with(
        F.col("_positions"),
        F.col("_values"),
        lambda p, v: F.struct(p["seq"].alias("seq"), p["key"].alias("key"), v["value"].alias("value")),
    )
    return staged.withColumn("pairs", F.array_sort(merged)).drop("_raw", "_positions", "_values")


def template_total_name(value: Column) -> Column:
    """The first of totaltax, totalprice, shippingprice named inside the value's first ``{{...}}``."""
    expr = F.regexp_extract(value, _TEMPLATE, 1)
    return F.lower(T.blank_to_null(F.regexp_extract(expr, _TOTAL_NAMES, 1)))


def has_template(value: Column) -> Column:
    return F.coalesce(value.rlike(_TEMPLATE), F.lit(False))


def info_fields(pages: DataFrame) -> DataFrame:
    """Info tab pairs with ``value_num``: the script total a template names, else the amount read."""
    totals = script_totals_columns(F.col("html"))
    with_totals = with_info_pairs(pages).withColumn("_t", F.struct(*[c.alias(n) for n, c in totals.items()]))
    staged = _rows(with_totals, F.col("pairs"), ["key", "value"], "nr", "_t")
    value = F.col("value")
    name = template_total_name(value)
    resolved = F.when(name == "totaltax", F.col("_t.totaltax")).when(name == "totalprice", F.col("_t.totalprice")).when(
        name == "shippingprice", F.col("_t.shippingprice")
    )
    return staged.select(
        "nr",
        "pos",
        "key",
        value.alias("value_text"),
        F.when(has_template(value), resolved).otherwise(T.amount(value)).alias("value_num"),
    )


def resolve_templates(fields: DataFrame) -> DataFrame:
    """Templated info pairs with the script total they name (no arithmetic), else NULL."""
    value = F.col("value_text")
    return fields.filter(has_template(value)).select(
        "nr",
        "key",
        "value_text",
        template_total_name(value).alias("variable"),
        F.col("value_num").alias("resolved"),
    )


# ---------------------------------------------------------------------------------------------
# Orders


def purchase_lines(pages: DataFrame) -> DataFrame:
    """Purchase lines from marked table rows, or (only when there are none) from list items."""
    row_pred = N.any_of(
        N.all_of(N.tag("tr"), N.has_attr("data-line")),
        N.all_of(N.tag("tr"), N.has_attr("data-product")),
        N.class_contains("purchase-line"),
        N.class_contains("order-line"),
    )

    def from_row(x: Column) -> Column:
        return A.once(N.within(x, N.tag("td")), from_cells)

    def from_cells(cells: Column) -> Column:
        def cell(k: int) -> Column:
            return N.text(F.get(cells, k))

        return F.struct(
            (F.size(cells) >= 2).alias("ok"),
            cell(0).alias("name"),
            T.amount(cell(1)).alias("amount"),
            T.amount(cell(2)).alias("quantity"),
            cell(3).alias("date"),
        )

    item_pred = N.any_of(
        N.all_of(N.tag("li"), N.has_attr("data-product")), N.has_class("order-item"), N.class_contains("order-item")
    )

    def from_item(x: Column) -> Column:
        def inner(*classes: str) -> Column:
            return N.text(N.first_within(x, N.any_of(*[N.has_class(c) for c in classes])))

        return F.struct(
            F.lit(True).alias("ok"),
            inner("name", "product-name").alias("name"),
            T.amount(inner("amount", "price")).alias("amount"),
            T.amount(inner("quantity", "qty")).alias("quantity"),
            inner("date").alias("date"),
        )

    def useful(r: Column) -> Column:
        return r["ok"] & ((F.coalesce(r["name"], F.lit("")) != "") | (F.coalesce(r["amount"], F.lit(0)) != 0))

    rows = F.filter(F.transform(N.select(row_pred), from_row), useful)
    items = F.filter(F.transform(N.select(item_pred), from_item), useful)
    lines = F.when(F.size(rows) > 0, rows).otherwise(items)
    return _rows(pages, lines, ["name", "amount", "quantity", "date"], "nr")


def order_totals(pages: DataFrame) -> DataFrame:
    """Printed order count, total and margin: the first selector whose first match reads as an amount."""

    def numeric(preds) -> Column:
        return F.coalesce(*[T.amount(N.text(N.first(p))) for p in preds])

    return pages.select(
        "nr",
        numeric([N.has_class("total-orders"), N.class_contains("total-orders"), N.has_attr("data-total-orders")]).alias("total_orders"),
        numeric([N.has_class("total-amount"), N.class_contains("total-amount"), N.has_attr("data-total")]).alias("total"),
        numeric([N.has_class("margin"), N.class_contains("margin"), N.has_attr("data-margin"), N.has_class("marge")]).alias("margin"),
    )
