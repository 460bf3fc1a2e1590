"""JSON values that look like another type keep their own. All inputs are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal
from bopages.operators import payment as P
from bopages.operators.dom import with_dom
from bopages.plans import spool

from .conftest import pages_df


def _payment(spark, *documents):
    spans = "".join(f'<span class="JSinfos">{d}</span>' for d in documents)
    return P.with_tables(with_dom(pages_df(spark, [(7, "u", "payment", f"<body>{spans}</body>")])))


def test_data_that_is_text_is_no_table(spark):
    texts = [json.dumps({"data": '[{"nr": 1}]'}), json.dumps({"data": [{"nr": 1}, 5]}), json.dumps({"data": ['{"nr": 1}']}), "[1]"]
    row = P.embedded_tables(_payment(spark, *texts)).first()
    assert (row["spans_total"], row["parsed_ok"], row["parsed_fail"], row["tables_found"], row["table_rows"]) == (4, 3, 1, 1, 2)


def test_amounts_and_numbers_of_payment_rows(spark):
    rows = [
        {"nr": 11, "bref": "a", "amount": -12.5, "ordernr": "21"},
        {"nr": "12", "amount": "-12.50", "ordernr": "-21"},
        {"nr": "x", "amount": "1e3", "ordernr": 1.5},
        {"nr": None, "amount": 1e3, "other": [1]},
        {"amount": 1},
        "text",
    ]
    found = P.payment_requests(_payment(spark, json.dumps({"data": rows}))).orderBy("pos").collect()
    assert [(r["detail_nr"], r["amount"], r["ordernr"]) for r in found] == [
        (11, Decimal("-12.5"), 21), (12, Decimal("12.5"), None), (None, Decimal(1), None), (None, Decimal(1000), None),
    ]
    assert found[3]["extras"] == {"other": "[1]"}
    moves = [{"nr": 5, "paymentmethodnr": 2, "date": "01/02/2031", "amount": "1 234,50", "num": "N-1", "note": None}]
    move = P.transactions(_payment(spark, json.dumps({"data": moves}))).first()
    assert (move["detail_nr"], move["paymentmethodnr"], move["date"], move["amount"], move["num"], move["extras"]) == (
        5, 2, "01/02/2031", Decimal("1234.5"), "N-1", {"note": None})


def test_spool_numbers_and_objects(spark):
    lines = ['{"nr": 12, "data": {"a": 1}}', r'{"nr": "12", "data": "{\"a\": 1}"}', '"{}"', '{"nr": 1} 2', " "]
    table = spark.createDataFrame([("0001", i, line) for i, line in enumerate(lines)], "batch_id string, line_no int, line string")
    got = spool.typed_records(spool.parse_lines(table)).orderBy("line_no").collect()
    assert [(r["nr"], r["data"]) for r in got] == [(12, '{"a":1}'), (None, None)]


def test_spool_batch_names_survive(spark, tmp_path):
    rows = spark.createDataFrame([("0001", '{"nr": 1}')], "batch_id string, line string")
    spool.append_spool(rows, str(tmp_path / "spool"))
    assert [tuple(r) for r in spool.read_spool(spark, str(tmp_path / "spool")).collect()] == [("0001", '{"nr": 1}')]
