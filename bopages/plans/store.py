"""Jobs over the stored tables: progress store, run rows and page rows.

Merges are pure DataFrame functions (anti join plus union, or one aggregation per key) so that
they run on any file format; the ``write_*`` helpers persist a result to a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import fingerprint as FP
from bopages.functions import gate as G
from bopages.functions import urls as U
from bopages.operators import captures as C
from bopages.plans import common

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def _bounds(df: DataFrame, col: str = "nr") -> tuple[int, int]:
    """Lowest and highest value of a column (two numbers reach the driver)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return (row["lo"] or 0, row["hi"] or 0)


# --- progress store ---------------------------------------------------------------------------

def pending_ids(spark: SparkSession, root: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Sale numbers of ``[start, end]`` without an ``ok`` progress row, ascending.

    The range defaults to the lowest and highest sale in the progress store.
    """
    progress = common.table(spark, root, "progress")
    if start is None or end is None:
        lo, hi = _bounds(progress)
        start = lo if start is None else start
        end = hi if end is None else end
    done = progress.filter(F.col("status") == "ok").select("nr")
    ids = spark.range(start, end + 1).select(F.col("id").alias("nr"))
    return ids.join(done, "nr", "left_anti").orderBy("nr")


def progress_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, lowest and highest sale per status, plus an overall row with a NULL status."""
    progress = common.table(spark, root, "progress")
    aggs = [F.count(F.lit(1)).alias("n"), F.min("nr").alias("min_nr"), F.max("nr").alias("max_nr")]
    per_status = progress.groupBy("status").agg(*aggs)
    overall = progress.agg(*aggs).select(F.lit(None).cast("string").alias("status"), "n", "min_nr", "max_nr")
    return per_status.unionByName(overall)


def outcome_marks(outcomes: DataFrame) -> DataFrame:
    """Progress marks of run outcomes: ok and not_found stay, every other status is failed."""
    status = F.when(F.col("status").isin("ok", "not_found"), F.col("status")).otherwise(F.lit("failed"))
    error = F.when(
        status == "failed",
        F.substring(
            F.concat_ws(" ", F.col("status"), F.concat(F.lit("http "), F.col("status_code").cast("string"))),
            1,
            rules.PROGRESS_ERROR_MAX,
        ),
    )
    return outcomes.select("nr", status.alias("status"), F.col("ts").alias("fetched_at"), error.alias("error"), F.lit(1).alias("src"))


def progress_merge(progress: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Latest mark per sale; an outcome beats a stored row at equal time, then ok > not_found > failed."""
    stored = progress.select("nr", "status", "fetched_at", "error", F.lit(0).alias("src"))
    marks = stored.unionByName(outcome_marks(outcomes))
    rank = F.when(F.col("status") == "ok", 3).when(F.col("status") == "not_found", 2).otherwise(1)
    order = F.struct(F.col("fetched_at"), F.col("src"), rank.alias("rank"), F.col("status"), F.col("error"))
    winner = marks.groupBy("nr").agg(F.max(F.struct(order.alias("o"), "status", "fetched_at", "error")).alias("w"))
    return winner.select(
        "nr",
        F.col("w.status").alias("status"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.when(F.col("w.status") == "failed", F.col("w.error")).alias("error"),
    )


def progress_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The progress store brought up to date with every run outcome."""
    return progress_merge(common.table(spark, root, "progress"), common.table(spark, root, "outcomes"))


def invalidation_filter(mode: str, start: int | None, end: int | None) -> Column:
    """Rows dropped by a backfill: ``from`` (nr >= start), ``range`` (start..end) or ``all``."""
    nr = F.col("nr")
    if mode == "all":
        return F.lit(True)
    if mode == "from":
        return F.coalesce(nr >= F.lit(start), F.lit(False))
    if mode == "range":
        return F.coalesce(nr.between(F.lit(start), F.lit(end)), F.lit(False))
    raise ValueError(f"unknown mode {mode!r}")


def progress_invalidate(
    spark: SparkSession, root: str, mode: str = "from", start: int | None = None, end: int | None = None
) -> DataFrame:
    """Per stored status: rows a backfill drops and rows it keeps.

    Without bounds, ``from`` starts at the middle of the stored sale numbers.
    """
    progress = common.table(spark, root, "progress")
    if mode != "all" and start is None:
        lo, hi = _bounds(progress)
        start = (lo + hi) // 2
        end = hi if end is None else end
    dropped = invalidation_filter(mode, start, end)
    return progress.groupBy("status").agg(
        F.count_if(dropped).alias("deleted"), F.count_if(~dropped).alias("remaining")
    )


def write_invalidated_progress(progress: DataFrame, path: str, mode: str, start: int | None = None, end: int | None = None) -> None:
    """Write the progress table without the dropped rows to a new folder."""
    progress.filter(~invalidation_filter(mode, start, end)).write.mode("overwrite").parquet(path)


# --- stored page rows ---------------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(nr, page_type) pairs stored more than once, with the runs that stored them."""
    pages = common.table(spark, root, "stored_pages")
    return (
        pages.groupBy("nr", "page_type")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("run_id")).alias("run_ids"))
        .filter(F.col("n") > 1)
    )


PAGE_COLUMNS = ["nr", "page_type", "run_id", "url", "final_url", "status_code", "html_hash", "content_length", "fetch_error", "stored_at"]


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One row per (nr, page_type): latest stored_at, then greater run_id, then the other columns."""
    order = ["stored_at", "run_id", "url", "final_url", "status_code", "html_hash", "content_length", "fetch_error"]
    best = pages.groupBy("nr", "page_type").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("w"), (F.count(F.lit(1)) - 1).cast("int").alias("n_dropped")
    )
    return best.select(
        *[F.col(c) if c in ("nr", "page_type") else F.col(f"w.{c}").alias(c) for c in PAGE_COLUMNS], "n_dropped"
    )


def dedupe_stored_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored page rows cleaned to one per sale and page type, with the number dropped."""
    return dedupe_pages(common.table(spark, root, "stored_pages"))


def write_deduped_pages(deduped: DataFrame, path: str) -> int:
    """Write the de-duplicated page table and return the number of rows dropped."""
    deduped.drop("n_dropped").write.mode("overwrite").parquet(path)
    return int(deduped.agg(F.sum("n_dropped")).first()[0] or 0)


def read_evolving_pages(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read page rows written before and after ``content_length`` existed as one table."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    if "content_length" not in df.columns:
        df = df.withColumn("content_length", F.lit(None).cast("int"))
    return df


def schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Per page type: all stored rows, those with a recorded length and those without."""
    common.prepare(spark)
    pages = read_evolving_pages(spark, [f"{root.rstrip('/')}/stored_pages.parquet"])
    return pages.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("content_length").alias("n_with_length"),
        F.count_if(F.col("content_length").isNull()).alias("n_without_length"),
    )


def page_fetch_error(status: Column, html: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_error_"), status.cast("string")))
        .when(html.isNull() | (html == ""), F.lit("no_html_content"))
    )


def page_rows(captures: DataFrame, sales: DataFrame, run_id: Column) -> DataFrame:
    """Stored page rows for the latest view and tab captures of ``sales`` (stored_at left for the writer)."""
    html = F.col("html")
    latest = C.latest_facts(
        captures.filter(U.is_page(F.col("url"))),
        html_hash=FP.html_hash(html),
        content_length=FP.content_length(html),
        fetch_error=page_fetch_error(F.col("status_code"), html),
    )
    return latest.join(sales, "nr", "left_semi").select(
        "nr",
        U.page_type(F.col("url")).alias("page_type"),
        run_id.alias("run_id"),
        "url",
        "final_url",
        "status_code",
        "html_hash",
        "content_length",
        "fetch_error",
        F.lit(None).cast("timestamp").alias("stored_at"),
    )


def replace_sales(stored: DataFrame, new_rows: DataFrame, batch_sales: DataFrame) -> DataFrame:
    """Drop every stored row of the batch's sales, then add the new rows (one set-based write)."""
    return stored.join(batch_sales.select("nr").distinct(), "nr", "left_anti").unionByName(new_rows)


def latest_run_id(outcomes_or_captures: DataFrame, ts: str) -> str:
    """The run that made the latest row (one value reaches the driver)."""
    return outcomes_or_captures.agg(F.max_by("run_id", F.struct(ts, "run_id"))).first()[0]


def replace_pages(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Stored page rows after replacing, sale by sale, those of run ``run_id`` (default: the latest run)."""
    caps = common.captures(spark, root)
    stored = common.table(spark, root, "stored_pages")
    run = run_id or latest_run_id(caps, "fetched_at")
    in_run = caps.filter(F.col("run_id") == F.lit(run))
    views = C.latest_facts(in_run.filter(U.page_type(F.col("url")) == "view"), passed=G.gate_passed(F.col("html")))
    passed = views.filter((F.col("status_code") == 200) & F.col("passed")).select("nr").distinct()
    return replace_sales(stored.select(*PAGE_COLUMNS), page_rows(in_run, passed, F.lit(run)), views)


# --- run rows -------------------------------------------------------------------------------------

def range_coverage(spark: SparkSession, root: str, start: int = LONG_MIN, end: int = LONG_MAX) -> DataFrame:
    """Stored, ok and gated sales of a number range (default: all)."""
    runs = common.table(spark, root, "runs").filter(F.col("nr").between(F.lit(start), F.lit(end)))
    return runs.agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("gate_passed")).alias("n_gated"),
    )


def latest_runs(spark: SparkSession, root: str, start: int = LONG_MIN, end: int = LONG_MAX, k: int = 20) -> DataFrame:
    """The ``k`` most recently started sales of a number range (top-k, then ranked)."""
    runs = common.table(spark, root, "runs").filter(F.col("nr").between(F.lit(start), F.lit(end)))
    top = runs.orderBy(F.desc("started_at"), F.asc("nr")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("started_at"), F.asc("nr")))
    return top.select(
        rank.cast("int").alias("rank"), "nr", "run_id", "status", "gate_passed", "started_at", "finished_at"
    )


def run_batch(outcomes: DataFrame, run_id: str) -> DataFrame:
    """One outcome per sale of a run: latest ts; at equal ts ok first, then the greater status text."""
    rows = outcomes.filter(F.col("run_id") == F.lit(run_id)).distinct()
    is_ok = (F.col("status") == "ok").cast("int")
    best = rows.groupBy("nr").agg(
        F.max(F.struct(F.col("ts"), is_ok.alias("ok"), F.col("status"), F.col("gate_passed"))).alias("w")
    )
    return best.select("nr", F.col("w.ts").alias("ts"), F.col("w.status").alias("status"), F.col("w.gate_passed").alias("gate_passed"))


def merge_runs(stored: DataFrame, batch: DataFrame, run_id: str, batch_time) -> DataFrame:
    """Stored run rows merged with a run's batch: new rows win whole, creation time survives."""
    b = F.lit(batch_time).cast("timestamp")
    status = F.when(F.col("b.status").isin("ok", "not_found"), F.lit("ok")).otherwise(F.lit("failed"))
    joined = stored.alias("s").join(batch.alias("b"), "nr", "full_outer")
    in_batch = F.col("b.ts").isNotNull()
    return joined.select(
        "nr",
        F.when(in_batch, F.lit(run_id)).otherwise(F.col("s.run_id")).alias("run_id"),
        F.when(in_batch, status).otherwise(F.col("s.status")).alias("status"),
        F.when(in_batch, F.col("b.gate_passed")).otherwise(F.col("s.gate_passed")).alias("gate_passed"),
        F.when(in_batch, F.col("b.ts")).otherwise(F.col("s.started_at")).alias("started_at"),
        F.when(in_batch, F.coalesce(F.col("s.created_at"), b)).otherwise(F.col("s.created_at")).alias("created_at"),
        F.when(in_batch, b).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )


def upsert_runs(spark: SparkSession, root: str, run_id: str | None = None, batch_time=None) -> DataFrame:
    """Merge one run's outcomes into the stored run rows (default: the latest run, at its last ts)."""
    outcomes = common.table(spark, root, "outcomes")
    run = run_id or latest_run_id(outcomes, "ts")
    if batch_time is None:
        batch_time = outcomes.filter(F.col("run_id") == F.lit(run)).agg(F.max("ts")).first()[0]
    stored = common.table(spark, root, "runs").select("nr", "run_id", "status", "gate_passed", "started_at", "created_at", "updated_at")
    return merge_runs(stored, run_batch(outcomes, run), run, batch_time)


# --- reference SQL (DuckDB), used by the tests to check the jobs above --------------------------

PROGRESS_STATS_SQL = """
SELECT status, count(*) AS n, min(nr) AS min_nr, max(nr) AS max_nr FROM progress GROUP BY status
UNION ALL
SELECT NULL AS status, count(*) AS n, min(nr) AS min_nr, max(nr) AS max_nr FROM progress
"""

PENDING_IDS_SQL = """
SELECT s.nr FROM (SELECT min(nr) AS lo, max(nr) AS hi FROM progress) b,
     LATERAL (SELECT generate_series AS nr FROM generate_series(b.lo, b.hi)) s
WHERE s.nr NOT IN (SELECT nr FROM progress WHERE status = 'ok')
ORDER BY s.nr
"""

DUPLICATE_KEYS_SQL = """
SELECT nr, page_type, count(*) AS n, list_sort(list_distinct(list(run_id))) AS run_ids
FROM stored_pages GROUP BY nr, page_type HAVING count(*) > 1
"""

RANGE_COVERAGE_SQL = """
SELECT count(*) AS n_stored, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE gate_passed) AS n_gated
FROM runs
"""

LATEST_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, nr ASC) AS INTEGER) AS rank,
       nr, run_id, status, gate_passed, started_at, finished_at
FROM runs ORDER BY started_at DESC, nr ASC LIMIT 20
"""

SCHEMA_EVOLUTION_SQL = """
SELECT page_type, count(*) AS n_rows, count(content_length) AS n_with_length,
       count(*) FILTER (WHERE content_length IS NULL) AS n_without_length
FROM stored_pages GROUP BY page_type
"""

DEDUPE_STORED_PAGES_SQL = """
SELECT nr, page_type, run_id, url, final_url, status_code, html_hash, content_length, fetch_error, stored_at,
       CAST(n - 1 AS INTEGER) AS n_dropped
FROM (
  SELECT *, count(*) OVER (PARTITION BY nr, page_type) AS n,
         row_number() OVER (PARTITION BY nr, page_type ORDER BY stored_at DESC, run_id DESC NULLS LAST, url DESC NULLS LAST,
                            final_url DESC NULLS LAST, status_code DESC NULLS LAST, html_hash DESC NULLS LAST,
                            content_length DESC NULLS LAST, fetch_error DESC NULLS LAST) AS rn
  FROM stored_pages)
WHERE rn = 1
"""

PROGRESS_UPSERT_SQL = """
WITH marks AS (
  SELECT nr, status, fetched_at, error, 0 AS src FROM progress
  UNION ALL
  SELECT nr, CASE WHEN status IN ('ok', 'not_found') THEN status ELSE 'failed' END, ts,
         CASE WHEN status NOT IN ('ok', 'not_found')
              THEN substr(concat_ws(' ', status, 'http ' || CAST(status_code AS VARCHAR)), 1, 500) END, 1
  FROM outcomes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nr ORDER BY fetched_at DESC, src DESC,
      CASE status WHEN 'ok' THEN 3 WHEN 'not_found' THEN 2 ELSE 1 END DESC, status DESC, error DESC NULLS LAST) AS rn
  FROM marks)
SELECT nr, status, fetched_at, CASE WHEN status = 'failed' THEN error END AS error FROM ranked WHERE rn = 1
"""

UPSERT_RUNS_SQL = """
WITH r AS (SELECT arg_max(run_id, (ts, run_id)) AS run_id FROM outcomes),
b AS (SELECT max(ts) AS bt FROM outcomes WHERE run_id = (SELECT run_id FROM r)),
o AS (SELECT DISTINCT * FROM outcomes WHERE run_id = (SELECT run_id FROM r)),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY nr ORDER BY ts DESC, (status = 'ok') DESC, status DESC,
                                      gate_passed DESC NULLS LAST) AS rn FROM o) WHERE rn = 1)
SELECT coalesce(s.nr, w.nr) AS nr,
       CASE WHEN w.nr IS NOT NULL THEN (SELECT run_id FROM r) ELSE s.run_id END AS run_id,
       CASE WHEN w.nr IS NOT NULL THEN CASE WHEN w.status IN ('ok', 'not_found') THEN 'ok' ELSE 'failed' END ELSE s.status END AS status,
       CASE WHEN w.nr IS NOT NULL THEN w.gate_passed ELSE s.gate_passed END AS gate_passed,
       CASE WHEN w.nr IS NOT NULL THEN w.ts ELSE s.started_at END AS started_at,
       CASE WHEN w.nr IS NOT NULL THEN coalesce(s.created_at, (SELECT bt FROM b)) ELSE s.created_at END AS created_at,
       CASE WHEN w.nr IS NOT NULL THEN (SELECT bt FROM b) ELSE s.updated_at END AS updated_at
FROM runs s FULL OUTER JOIN w ON s.nr = w.nr
"""
