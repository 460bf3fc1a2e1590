"""Hand-built pages and texts, one per rule; every input here is made up for the test."""

from __future__ import annotations

import base64
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import gate as G
from bopages.functions import text as T
from bopages.operators import links as LK
from bopages.operators import payment as P
from bopages.operators import tabs as TB
from bopages.operators import view as V
from bopages.operators.dom import with_dom
from tests.conftest import pages_df


def _one_col(spark, values, expr, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_gate_rules(spark):
    cases = {
        "h5": "<h5>Location de véhicule</h5>",
        "phrase": "<p>Contrat de location de véhicule</p>",
        "capitals": "<p>LOCATION DE VÉHICULE</p>",
        "type": "<div>Type de vente (code) = Location_Subscription</div>",
        "other": "<h5>Vente normale</h5>",
        "empty": "",
        "null": None,
    }
    df = spark.createDataFrame(list(cases.items()), "case string, html string")
    cols = G.gate_columns(F.col("html"))
    got = {r["case"]: r for r in df.select("case", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert got["h5"]["passed"] and got["h5"]["rules_hit"] == 2
    assert got["h5"]["matched_text"] == "<h5>Location de véhicule</h5>"
    assert got["phrase"]["passed"] and got["phrase"]["rules_hit"] == 1
    assert got["capitals"]["passed"] and got["capitals"]["rules_hit"] == 1
    assert got["type"]["passed"] and got["type"]["rules_hit"] == 1
    assert got["type"]["matched_text"] == "type de vente (code) = location_subscription"
    assert not got["other"]["passed"] and got["other"]["rules_hit"] == 0
    assert got["other"]["reason"] == "missing_location_de_vehicule"
    for case in ("empty", "null"):
        assert got[case]["reason"] == "empty_html" and got[case]["rules_hit"] is None and not got[case]["passed"]


def _basket_page(spark, script):
    return spark.createDataFrame([(1, f"<script>{script}</script>")], "nr long, html string")


def test_amounts(spark):
    texts = ["1 234,56 €", "-12,50", "1.234,56", "1 234,56", ".", "€56.58", None]
    got = _one_col(spark, texts, lambda c: T.amount(c, strip_currency=True))
    assert got == [Decimal("1234.56"), Decimal("12.5"), None, Decimal("1"), None, Decimal("56.58"), None]
    df = spark.createDataFrame([(t,) for t in texts[:5]], "t string")
    flags = [r[0] for r in df.select(T.amount_is_lossy(F.col("t"), T.amount(F.col("t")))).collect()]
    assert flags == [False, True, True, True, True]


def test_dates(spark):
    texts = ["5/1/2025", "31/02/2025", "2025-01-15", "15.01.2025", "le 04/01/2024 à 10h12", ""]
    assert _one_col(spark, texts, T.iso_date_text) == [
        "2025-01-05T00:00:00", "31/02/2025", "2025-01-15T00:00:00", "2025-01-15T00:00:00", "le 04/01/2024 à 10h12", None
    ]
    assert _one_col(spark, texts, T.find_date) == [None, "2025-02-31", "2025-01-15", "2025-01-15", "2024-01-04", None]


# Secrets below are invented for the test.
SECRET_TEXT = (
    'digiSuiteVars.websocketAuthToken = "tok123"; gmKey: "gm-456"; "access_token": "at-789"; '
    "refresh_token='rt-000'; Authorization: \"Bearer abc.def\"; Cookie: BOSESSID=sess42; path=/"
)


def _b64(obj, pad=True):
    raw = base64.b64encode(json.dumps(obj).encode()).decode()
    return raw if pad else raw.rstrip("=")


def test_embedded_blobs(spark):
    spans = "".join(
        f'<span class="JSinfos base64">{t}</span>'
        for t in [
            _b64({"config": {"title": "Tournée", "gmKey": "secret"}}),
            _b64({"config": {"title": "Tournée"}}, pad=False),
            base64.b64encode(b"une note").decode(),
            "abcde",
            "",
            _b64([1, 2]),
        ]
    )
    dom = with_dom(pages_df(spark, [(1, "u", "view", f"<body>{spans}</body>")]))
    rows = V.embedded_blobs(dom).orderBy("pos").collect()
    assert [r["key"] for r in rows] == ["jsinfos_Tournée", "jsinfos_Tournée_1", "jsinfos_raw_2", "jsinfos_3"]
    assert json.loads(rows[0]["payload"]) == {"config": {"title": "Tournée", "gmKey": "[MASKED]"}}
    assert rows[2]["payload"] == "une note" and not rows[2]["is_json"]


def test_rental_and_header(spark):
    html = (
        "<body><div><h5>Location de véhicule</h5><p>ORVELLE MISTRAL (ZX-108-QW)</p>"
        '<a href="/digi/mod-ep/vehicles/view?nr=70411">Voir</a><span class="semaine">2031-07</span>'
        '<a href="/digi/com/cto/view?nr=90217">Contrat initial &amp; Caution</a>'
        '<a href="/digi/com/cto/view?nr=90844">Dernière vente d\'abonnement</a></div>'
        '<span data-type-code="X">LOC_SUB</span><span class="status"> Validée </span>'
        '<span class="date-creation">05/06/2025</span><a href="/digi/crm/ct/view">none</a>'
        '<a href="/digi/crm/ct/view?nr=77">Client</a><a href="/digi/com/biz/view?nr=88">Affaire</a></body>'
    )
    dom = with_dom(pages_df(spark, [(1, "u", "view", html)]))
    rental = V.rental_details(dom).collect()[0]
    assert rental["vehicle_label"] == "ORVELLE MISTRAL (ZX-108-QW)" and rental["plate"] == "ZX-108-QW"
    assert rental["vehicle_nr"] == 70411 and rental["semaine"] == "2031-07"
    assert rental["contract_cto_nr"] == 90217 and rental["last_subscription_cto_nr"] == 90844
    header = V.sale_header(dom).collect()[0]
    assert header["type_code"] == "LOC_SUB" and header["status"] == "Validée"
    assert str(header["created_at"]) == "2025-06-05" and header["contact_nr"] == 77 and header["biz_nr"] == 88


def test_tabs(spark):
    payment = (
        '<div class="payment-status">Paid</div><div class="total-due">100,00 €</div>'
        '<div class="total-paid">100</div><div class="balance">0</div>'
        "<table><tr><td>Facture FA-1</td><td>12,50</td></tr><tr><td>Other</td><td>1</td></tr></table>"
        "<ul><li>invoice without cells</li></ul>"
    )
    logistic = (
        '<div class="delivery-method">Standard</div><div class="shipping-status">Delivered</div>'
        '<a href="/documents/bl.pdf">Bon</a><a href="/x">Suivi colis</a><a href="/report.PDF">Rapport</a><a href="/plain">x</a>'
    )
    infos = (
        "<dl><dt>Label 1</dt><dd>Value 1</dd><dt>Label 2</dt><dd>{{ totaltax * 1.2 }}</dd><dt>Label 1</dt><dd>Later</dd></dl>"
        "<table><tr><th>Prix</th><td>12,5</td></tr></table><script>var x = {\"totaltax\": 7.5};</script>"
    )
    orders = (
        '<div class="total-orders">5</div><div class="margin">25,5</div>'
        '<table><tr data-line="1"><td>Pneu</td><td>10,00</td><td>2</td><td>01/02/2025</td></tr>'
        '<tr data-line="2"><td></td><td>0</td></tr></table>'
    )
    df = with_dom(pages_df(spark, [(1, "p", "payment", payment), (2, "l", "logistic", logistic),
                                   (3, "i", "infos", infos), (4, "o", "orders", orders)]))
    summary = P.payment_summary(df.filter("nr = 1")).collect()[0]
    assert (summary["status"], summary["total_due"], summary["total_paid"], summary["balance"]) == (
        "Paid", Decimal("100"), Decimal("100"), Decimal("0"))
    inv = P.invoices(df.filter("nr = 1")).orderBy("pos").collect()
    assert [(r["label"], r["amount"]) for r in inv] == [("Facture FA-1", Decimal("12.5")), ("invoice without cells", None)]
    log = TB.logistic_summary(df.filter("nr = 2")).collect()[0]
    assert (log["delivery_method"], log["shipping_status"], log["tracking_number"]) == ("Standard", "Delivered", None)
    docs = TB.logistic_documents(df.filter("nr = 2")).orderBy("pos").collect()
    assert [(r["url"], r["type"]) for r in docs] == [("/documents/bl.pdf", "bl"), ("/x", "tracking"), ("/report.PDF", "pdf")]
    fields = TB.info_fields(df.filter("nr = 3")).orderBy("pos").collect()
    assert [(r["key"], r["value_text"], r["value_num"]) for r in fields] == [
        ("Label 1", "Later", None), ("Label 2", "{{ totaltax * 1.2 }}", Decimal("7.5")), ("Prix", "12,5", Decimal("12.5"))]
    totals = TB.order_totals(df.filter("nr = 4")).collect()[0]
    assert totals["total_orders"] == Decimal("5") and totals["margin"] == Decimal("25.5")
    lines = TB.purchase_lines(df.filter("nr = 4")).collect()
    assert [(r["name"], r["amount"], r["quantity"], r["date"]) for r in lines] == [("Pneu", Decimal("10"), Decimal("2"), "01/02/2025")]


def test_modal_fields_and_pivot(spark):
    html = (
        "<section><fieldset>"
        "<article><label>Méthode de paiement</label><div><a href=\"/bank/1\">Prélèvement</a></div></article>"
        "<article><label>Date</label><div>02/11/2031</div></article>"
        "<article><label>Montant</label><div>84,30 €</div></article>"
        "<article><label>Numéro transaction</label><div>OP-8807Z</div></article>"
        "<article><label>Facture liée</label><div>inv 4410</div></article>"
        "<article><label>Date</label><div>03/11/2031</div></article>"
        "</fieldset></section>"
        "<fieldset><article><label>Date</label><div>ignored</div></article>"
        "<article><label>Extra</label><div>kept</div></article></fieldset>"
    )
    url = "https://bo.example.test/digi/cfg/modal/ajax/viewTransaction?nr=6103"
    staged = P.with_modal_entries(with_dom(pages_df(spark, [(1, url, "transaction_modal", html)])))
    fields = P.modal_fields(staged).orderBy("pos").collect()
    assert [(r["label"], r["value"]) for r in fields] == [
        ("Méthode de paiement", "Prélèvement"), ("Méthode de paiement_url", "/bank/1"),
        ("Méthode de paiement_link", "Prélèvement"), ("Date", "03/11/2031"), ("Montant", "84,30 €"),
        ("Numéro transaction", "OP-8807Z"), ("Facture liée", "inv 4410"), ("Extra", "kept")]
    assert fields[0]["detail_nr"] == 6103
    tx = P.transaction_details(staged).collect()[0]
    assert tx["method"] == "Prélèvement" and tx["date"] == "2031-11-03" and tx["amount"] == Decimal("84.3")
    assert tx["currency"] == "EUR" and tx["transaction_id"] == "OP-8807Z" and tx["invoice_ref"] == "inv-4410"


def test_links(spark):
    anchors = ["#x", "javascript:void(0)", "//bo.example.test/a", "../b/./c", "/digi/digi/com/x;jsessionid=1?",
               "/model", "/delivery", "/a.pdf?x=1", "/z.pdf", "  /pad  ", "https://o.test/q#f", "", "/logout"]
    html = "<body>" + "".join(f'<a href="{a}">l</a>' for a in anchors) + '<div jsinfos="{url:\'/js\'}">j</div>' \
        + '<span data-url="" data-href="/dh">d</span></body>'
    staged = LK.with_link_stages(with_dom(pages_df(spark, [(1, "https://bo.example.test/digi/com/cto/view?nr=1", "view", html)])), cap=200)
    row = staged.collect()[0]
    targets = {t["target"]: t["kind"] for t in row["targets"]}
    assert targets["/js"] == 1 and targets["/dh"] == 2 and "" not in targets
    resolved = set(row["resolved"])
    base = rules.SITE_BASE
    assert resolved == {f"{base}/a", f"{base}/b/c", f"{base}/digi/digi/com/x;jsessionid=1?", f"{base}/model",
                        f"{base}/delivery", f"{base}/a.pdf?x=1", f"{base}/z.pdf", f"{base}/pad", "https://o.test/q#f",
                        f"{base}/logout", f"{base}/js", f"{base}/dh"}
    final = {f["url"]: f for f in row["final"]}
    assert f"{base}/digi/com/x" in final
    assert final[f"{base}/model"]["type"] == "dangerous" and final[f"{base}/model"]["reason"] is None
    assert final[f"{base}/delivery"]["reason"] == "dangerous_action"
    assert final[f"{base}/z.pdf"]["notes"] == ["heavy_download"] and final[f"{base}/z.pdf"]["type"] == "doc"
    assert final[f"{base}/a.pdf?x=1"]["notes"] is None
    whole = LK.with_link_stages(with_dom(pages_df(spark, [(1, "p", "view", html)])), cap=None).collect()[0]
    assert len(whole["final"]) == len(whole["deduped"]) > 3
    capped = LK.with_link_stages(with_dom(pages_df(spark, [(1, "p", "view", html)])), cap=3).collect()[0]
    assert [c["first"] for c in capped["capped"]] == sorted(resolved)[:3]


@pytest.mark.parametrize("status,body,expected", [
    (200, "<p>x</p>", None), (200, "", "no_html_content"), (302, None, "auth_error_302"),
    (403, None, "auth_error_403"), (500, "x", "http_error_500"), (None, None, "no_response"),
])
def test_modal_fetch_error(spark, status, body, expected):
    df = spark.createDataFrame([(status, body)], "s int, h string")
    got = df.select(P.modal_fetch_error(F.col("s"), F.length("h") > 0, F.lit(True))).collect()[0][0]
    assert got == expected


def test_text_keeps_stray_angle_brackets_and_merges_around_comments():
    from bopages.operators.dom import parse_html

    dom = parse_html("<body><td>a < b</td><p>x<!-- note -->y &amp; z</p><script>if (a<b) {}</script></body>")
    assert dom["pieces"] == ["a < b", "x", "y & z", "if (a<b) {}"]
    assert dom["visible"] == [True, True, True, False]


@pytest.mark.parametrize("html,expected", [
    ("<title>Title</title>", None), ("<title>Title</title><p>Text</p>", "Text"), ("<head><title>Title</title></head>", None),
    ("<html><head><title>Title</title></head><body> A <b>b</b></body></html>", "A b"), ("<p>Only</p>", "Only"),
])
def test_title_is_no_body_text(spark, html, expected):
    pages = with_dom(pages_df(spark, [(1, "u", "view", html)]))
    assert V.text_snippets(pages).first()["snippet"] == expected
