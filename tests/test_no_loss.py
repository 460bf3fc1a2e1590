"""Odd markup, broken calls, later batches and secrets: nothing is lost and nothing leaks. All inputs are made up."""

from __future__ import annotations

import datetime as dt
from bopages.operators.dom import parse_html
from bopages.plans import ingest, logs
from bopages.sources.tables import read_table


def test_text_after_an_unknown_section_is_kept():
    page = parse_html("<body><p>before</p><![foo[x]]><p>after</p></body>")
    assert "after" in "".join(page["pieces"]) and "after" in page["body_text"]


def test_error_details_that_are_no_json_are_kept(spark):
    schema = "run_id string, nr long, error_type string, error_message string, error_details string, page_type string, url string, occurred_at timestamp"
    row = ("r", 1, None, "ReadTimeout", "plain gmKey: \"made-up-key\" details", None, None, dt.datetime(2031, 1, 1))
    details = logs.error_rows(spark.createDataFrame([row], schema)).first()["error_details"]
    assert details.startswith("plain") and "made-up-key" not in details


def test_ingest_writes_what_every_kind_of_page_holds(spark, data_dir):
    captures = read_table(spark, f"{data_dir}/sf0.001", "captures")
    tables = ingest.batch_children(captures)
    gated = {r["nr"] for r in ingest.batch_outcomes(captures).filter("gate_passed").collect()}
    for name, table in tables.items():
        rows = table.collect()
        assert rows, name
        assert {r["nr"] for r in rows} <= gated, name
        assert "eyJhbGci" not in str(rows) and "Bearer ey" not in str(rows), name
