"""Reports and recovery against plain replays."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from bopages.operators import payment as P
from bopages.operators.dom import with_dom
from bopages.plans import common, extract, recovery, reports
from bopages.plans.ingest import RUN_COLUMNS
from bopages.plans.store import PAGE_COLUMNS


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_revenue_of_made_up_lines(spark):
    day, d = dt.date(2026, 3, 1), Decimal
    lines = [
        (day, 1, " A ", "x", d(2), d(3), True), (day, 1, "A", "x", d(2), d(3), None), (day, 2, "A", None, None, d(1), False),
        (day, 2, " ", "name", d(5), d(1), False), (None, 3, None, "", d(1), None, True),
    ]
    frame = spark.createDataFrame(lines, "month date, nr long, ref string, name string, price decimal(18,4), qtty decimal(18,4), subscription boolean")
    found = {tuple(r) for r in reports.revenue(frame).collect()}
    assert found == {(day, "A", 2, 3, d(7), d(12), d(6)), (day, "name", 1, 1, d(1), d(5), d(0)), (None, None, 1, 1, d(0), d(0), d(0))}


def test_each_transaction_is_received_once(spark):
    t, d = [dt.datetime(2026, 5, day) for day in (1, 2, 3)], Decimal
    rows = [
        (1, 0, t[0], 9, d(5), "01/05/2026", 3), (2, 0, t[1], 9, d(-7), "le 02/05/2026 à midi", 3), (2, 1, t[1], 9, d(8), "2026-05-02", 3),
        (1, 1, t[0], 0, d(1), "2026-05-09", 3), (1, 2, t[0], 0, d(1), "2026-05-09", 3), (3, 0, t[2], None, None, "45/45/2026", None),
    ]
    frame = spark.createDataFrame(rows, "nr long, pos int, fetched_at timestamp, detail_nr long, amount decimal(18,4), date string, paymentmethodnr long")
    assert {tuple(r) for r in reports.receipts(frame).collect()} == {(dt.date(2026, 5, 1), 3, 3, 2, d(10)), (None, None, 1, 1, d(0))}


def test_received_money_is_that_of_the_transactions(spark, root):
    found = reports.cash_receipts(spark, root).collect()
    latest = {}
    for r in common.captures(spark, root).filter(F.col("url").contains("/viewPayment?")).collect():
        latest[r["nr"]] = max(latest.get(r["nr"], r), r, key=lambda c: (c["fetched_at"], c["attempt"], c["status_code"] or 0, c["html"] or ""))
    pages = [(r["nr"], r["url"], r["html"]) for r in latest.values() if r["status_code"] == 200 and r["html"]]
    tables = P.with_tables(with_dom(spark.createDataFrame(pages, "nr long, url string, html string")))
    numbers = P.transactions(tables).select("nr", "pos", "detail_nr").collect()
    assert sum(r["n_transactions"] for r in found) == len({(r["detail_nr"], None if r["detail_nr"] else (r["nr"], r["pos"])) for r in numbers}) > 0
