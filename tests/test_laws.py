"""Laws and brute-force checks on the given tables: order independence, idempotence, streaming equals
batch, and the order-dependent reports against a plain Python replay of each run."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from bopages.operators import captures as C
from bopages.plans import common, ingest, logs, pages, spool
from bopages.streaming import ingest as streaming
from tests.conftest import norm, rows_of

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_capture_ignores_row_order(spark, data_dir, folder):
    caps = common.captures(spark, f"{data_dir}/{folder}")
    shuffled = caps.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    cols = caps.columns
    a = rows_of(C.latest_capture(caps).collect(), cols)
    b = rows_of(C.latest_capture(shuffled.unionByName(caps)).collect(), cols)
    assert a == b


def _outcome_runs(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT DISTINCT run_id, nr, ts, status, status_code, gate_passed FROM read_parquet('{root}/outcomes.parquet')"
    ).fetchall()
    runs = defaultdict(list)
    for r in rows:
        ts = r[2].astimezone(dt.timezone.utc).replace(tzinfo=None)
        runs[r[0]].append((ts, r[1], r[3], r[4], r[5]))
    return runs


def _key(row):
    ts, nr, status, code, gate = row
    return (ts, nr, status, -1 if code is None else code, -1 if gate is None else int(gate))


def _throughput_replay(root, every):
    """Progress lines of every run, computed by walking each run's outcomes in order."""
    expected = []
    for run, rows in _outcome_runs(root).items():
        rows.sort(key=_key)
        t0, total, prev = rows[0][0], len(rows), rows[0][0]
        for k in range(every, total + 1, every):
            ts = rows[k - 1][0]
            elapsed = (ts - t0).total_seconds()
            rate = k / elapsed if elapsed > 0 else 0.0
            since = (ts - prev).total_seconds()
            expected.append((run, k, ts, math.floor(100 * k / total), round(rate, 6),
                             round(every / since, 6) if since > 0 else 0.0))
            prev = ts
    return sorted(expected)


def _throughput_rows(spark, root, every):
    got = logs.throughput_eta(spark, root, every=every).collect()
    return sorted((r["run_id"], r["k"], r["ts"], r["percent"], norm(r["rate"]), norm(r["recent_rate"])) for r in got)


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_throughput_matches_replay(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert _throughput_rows(spark, root, 10) == _throughput_replay(root, 10)


def test_throughput_with_one_run_holding_most_outcomes(spark):
    # Made-up outcomes: run "hot" holds most rows and spans many 10-minute buckets, with exact
    # duplicates, several rows at one timestamp and a NULL status code; "cold" has a few rows.
    start = dt.datetime(2026, 3, 1, 8, 0, 0)
    rows = []
    for i in range(700):
        ts = start + dt.timedelta(seconds=37 * i - (i % 3))
        rows.append(("hot", 1000 + i, ts, "ok" if i % 5 else "failed", None if i % 7 == 0 else 200, i % 2 == 0))
    rows += rows[:40]
    rows += [("hot", 5000 + j, start + dt.timedelta(minutes=50), "ok", 200, True) for j in range(25)]
    rows += [("cold", 9000 + j, start + dt.timedelta(minutes=3 * j), "not_found", 404, False) for j in range(23)]
    root = tempfile.mkdtemp(prefix="outcomes-")
    spark.createDataFrame(
        rows, "run_id string, nr long, ts timestamp, status string, status_code int, gate_passed boolean"
    ).coalesce(1).write.parquet(f"{root}/outcomes.parquet")
    for every in (7, 100):
        expected = _throughput_replay(root, every)
        assert expected and _throughput_rows(spark, root, every) == expected


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_threshold_breach_matches_replay(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    limits = dict(limit_gated=3, stop_after_minutes=0, max_errors=4, max_consecutive_errors=2, max_403=1, max_429=None)
    expected = {}
    for run, rows in _outcome_runs(root).items():
        rows.sort(key=_key)
        gated = errors = consecutive = e403 = 0
        for ts, nr, status, code, gate in rows:
            gated += bool(gate)
            if status in ("ok", "not_found"):
                consecutive = 0
            else:
                errors += 1
                consecutive += 1
            e403 += code == 403
            checks = [("limit_gated", gated, 3), ("max_errors", errors, 4),
                      ("max_consecutive_errors", consecutive, 2), ("max_403", e403, 1)]
            hit = next((name for name, value, limit in checks if value >= limit), None)
            if hit:
                expected[run] = (nr, ts, hit)
                break
    got = {r["run_id"]: (r["nr"], r["ts"], r["reason"]) for r in logs.threshold_breach(spark, root, **limits).collect()}
    assert got == expected


def test_streaming_ingest_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    cols = ["nr", "run_id", "status", "gate_passed", "gate_reason", "started_at"]
    streamed = streaming.incremental_ingest(spark, root, work_dir=work).select(*cols)
    batch = ingest.batch_ingest(spark, root).select(*cols)
    assert rows_of(streamed.collect(), cols) == rows_of(batch.collect(), cols)
    # A restart over the same checkpoint processes nothing new and keeps the same result.
    again = streaming.incremental_ingest(spark, root, work_dir=work).select(*cols)
    assert rows_of(again.collect(), cols) == rows_of(batch.collect(), cols)


def test_metrics_stream_equals_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    streamed = streaming.metrics_stream(spark, root, work_dir=tempfile.mkdtemp(prefix="metrics-stream-"))
    batch = streaming.metrics_snapshots(common.table(spark, root, "outcomes"))
    cols = batch.columns
    assert rows_of(streamed.collect(), cols) == rows_of(batch.collect(), cols)


def test_spool_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = spool.jsonl_sink(spark, root)
    out = tempfile.mkdtemp(prefix="spool-")
    spool.append_spool(rows, out)
    back = spool.read_spool(spark, out).withColumn("line_no", F.lit(0))
    parsed = spool.typed_records(spool.parse_lines(back))
    original = spool.jsonl_scan(spark, root).select("batch_id", "nr", "status", "hash")
    cols = ["batch_id", "nr", "status", "hash"]
    assert rows_of(parsed.select(*cols).collect(), cols) == rows_of(original.collect(), cols)
    assert back.filter(F.lower("line").rlike("gmkey\"\\s*:\\s*\"(?!\\[redacted\\])")).count() == 0


def test_modal_coverage_adds_up(spark, data_dir):
    from bopages.plans import extract

    cov = extract.modal_coverage(spark, f"{data_dir}/sf0.001").collect()
    assert cov
    for r in cov:
        assert r["n_parsed"] + r["n_never_captured"] + r["n_failed"] == r["n_with_id"] <= r["n_rows"]
    total = sum(r["n_rows"] for r in cov)
    assert total == extract.payment_requests(spark, f"{data_dir}/sf0.001").count() + extract.transactions(
        spark, f"{data_dir}/sf0.001").count()


def test_request_manifest_covers_the_range(spark, data_dir):
    rows = pages.request_manifest(spark, f"{data_dir}/sf0.001", start=5, end=7).collect()
    assert len(rows) == 15
    assert {r["url"].rsplit("/", 1)[-1] for r in rows if r["nr"] == 6} == {
        "view?nr=6", "viewLogistic?nr=6", "viewPayment?nr=6", "viewInfos?nr=6", "viewOrders?nr=6"}


def test_select_nodes_agrees_with_the_header_extractor(spark, data_dir):
    from bopages.plans import extract

    root = f"{data_dir}/sf0.001"
    nodes = extract.select_nodes(spark, root).filter("name = 'status' AND page_type = 'view' AND first_text <> ''")
    header = extract.sale_header(spark, root)
    joined = nodes.join(header, "nr").select("first_text", "status").collect()
    assert joined and all(r["first_text"] == r["status"] for r in joined)


def test_enrich_requests_field_counts_match_modal_fields(spark, data_dir):
    from bopages import rules
    from bopages.plans import extract

    root = f"{data_dir}/sf0.001"
    counts = {r["url"]: r["n"] for r in extract.modal_fields(spark, root).groupBy("url").agg(F.count("*").alias("n")).collect()}
    prefix = rules.SITE_BASE + rules.REQUEST_MODAL_PATH.replace("{nr}", "")
    rows = extract.enrich_requests(spark, root).filter(F.col("fetch_error").isNull()).collect()
    assert rows
    for r in rows:
        assert r["n_fields"] == counts.get(f"{prefix}{r['detail_nr']}", 0)
