"""Jobs that plain SQL can state exactly, compared with their DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from bopages.plans import logs, pages, spool, store
from tests.conftest import rows_of

TABLES = ["captures", "outcomes", "progress", "runs", "stored_pages", "errors", "metrics", "spool_lines"]

CASES = [
    ("progress_stats", store.progress_stats, store.PROGRESS_STATS_SQL),
    ("pending_ids", store.pending_ids, store.PENDING_IDS_SQL),
    ("duplicate_keys", store.duplicate_keys, store.DUPLICATE_KEYS_SQL),
    ("range_coverage", store.range_coverage, store.RANGE_COVERAGE_SQL),
    ("latest_runs", store.latest_runs, store.LATEST_RUNS_SQL),
    ("schema_evolution", store.schema_evolution, store.SCHEMA_EVOLUTION_SQL),
    ("run_report", logs.run_report, logs.RUN_REPORT_SQL),
    ("latest_errors", logs.latest_errors, logs.LATEST_ERRORS_SQL),
    ("metrics_tail", logs.metrics_tail, logs.METRICS_TAIL_SQL),
    ("error_classes", logs.error_classes, logs.ERROR_CLASSES_SQL),
    ("page_routing", pages.page_routing, pages.PAGE_ROUTING_SQL),
    ("capture_daily_health", pages.capture_daily_health, pages.CAPTURE_DAILY_HEALTH_SQL),
    ("latest_capture", pages.latest_capture, pages.LATEST_CAPTURE_SQL),
    ("response_outcomes", pages.response_outcomes, pages.RESPONSE_OUTCOMES_SQL),
    ("page_facts", pages.page_facts, pages.PAGE_FACTS_SQL),
    ("page_fingerprints", pages.page_fingerprints, pages.PAGE_FINGERPRINTS_SQL),
    ("interstitial_pages", pages.interstitial_pages, pages.INTERSTITIAL_PAGES_SQL),
    ("capture_scan", pages.capture_scan, pages.CAPTURE_SCAN_SQL),
    ("login_pages", pages.login_pages, pages.LOGIN_PAGES_SQL),
    ("gated_pages", pages.gated_pages, pages.GATED_PAGES_SQL),
    ("page_status", pages.page_status, pages.PAGE_STATUS_SQL),
    ("missing_pages", pages.missing_pages, pages.MISSING_PAGES_SQL),
    ("secret_scan", pages.secret_scan, pages.SECRET_SCAN_SQL),
    ("progress_upsert", store.progress_upsert, store.PROGRESS_UPSERT_SQL),
    ("upsert_runs", store.upsert_runs, store.UPSERT_RUNS_SQL),
    ("spool_replay", spool.spool_replay, spool.SPOOL_REPLAY_SQL),
    ("upsert_records", spool.upsert_records, spool.UPSERT_RECORDS_SQL),
    ("jsonl_scan", spool.jsonl_scan, spool.JSONL_SCAN_SQL),
    ("redact_text", pages.redact_text, pages.REDACT_TEXT_SQL),
    ("capture_retry_latency", pages.capture_retry_latency, pages.CAPTURE_RETRY_LATENCY_SQL),
    ("sale_refresh", pages.sale_refresh, pages.SALE_REFRESH_SQL),
    ("dedupe_stored_pages", store.dedupe_stored_pages, store.DEDUPE_STORED_PAGES_SQL),
]


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    got = job(spark, root)
    cur = _duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert got.columns == cols
    assert rows_of(got.collect(), cols) == rows_of(expected, cols)
