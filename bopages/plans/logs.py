"""Run reports over the outcome, error and metric logs.

Order-dependent reports (every 100th outcome, running limits) are computed per run without
putting a whole run into one task: rows are numbered inside time buckets of the run, bucket
totals (a small table: runs x buckets) give each bucket's offset, and the two are joined on the
bucket key the window already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import detect as D
from bopages.functions import redact as R
from bopages.plans import common

BUCKET_SECONDS = 600


def _bucketed_positions(rows: DataFrame, run: str, order: list[str], sums: dict[str, Column] | None = None,
                        bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``k`` (1-based position in the run's order) and running sums of ``sums`` up to each row.

    ``order`` must start with the timestamp that defines the buckets and be total within a run.
    """
    sums = sums or {}
    ts = order[0]
    staged = rows.withColumn("_b", _bucket(F.col(ts), bucket_seconds))
    for name, value in sums.items():
        staged = staged.withColumn(f"_v_{name}", value.cast("long"))
    w_local = Window.partitionBy(run, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_local", F.count(F.lit(1)).over(w_local))
    for name in sums:
        staged = staged.withColumn(f"_r_{name}", F.sum(f"_v_{name}").over(w_local))
    totals = staged.groupBy(run, "_b").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    w_prev = Window.partitionBy(run).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        run, "_b",
        F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_t_{name}").over(w_prev), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    out = staged.join(offsets, [run, "_b"]).withColumn("k", F.col("_off") + F.col("_local"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_r_{name}"))
    drop = ["_local", "_off"] + [f"_{p}_{n}" for n in sums for p in ("v", "r", "o")]
    return out.drop(*drop)


def _bucket(ts: Column, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def _run_totals(rows: DataFrame, run: str = "run_id", ts: str = "ts") -> DataFrame:
    """Each run's row count and first timestamp, repeated on every (run, bucket) of the run.

    Computed on the small runs-by-buckets table, so that rows pick them up by joining on
    (run, bucket) like the offsets: a join on the run alone would hash a long run to one task.
    """
    per_bucket = rows.groupBy(run, _bucket(F.col(ts)).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_t")
    )
    whole = Window.partitionBy(run)
    return per_bucket.select(run, "_b", F.sum("_n").over(whole).alias("total"), F.min("_t").over(whole).alias("t0"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return common.table(spark, root, "outcomes").distinct()


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Final counters of each run: processed, ok, failed, not found, gate, 403/429, elapsed, rates."""
    o = _outcomes(spark, root)
    status = F.col("status")
    agg = o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(status == "ok").alias("ok"),
        F.count_if(status == "not_found").alias("not_found"),
        F.count_if(~status.isin("ok", "not_found")).alias("failed"),
        F.count_if(F.col("gate_passed")).alias("gate_pass"),
        F.count_if(~F.col("gate_passed")).alias("gate_fail"),
        F.count_if(F.col("status_code") == 403).alias("error_403"),
        F.count_if(F.col("status_code") == 429).alias("error_429"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1e6)).alias("elapsed_s"),
    )
    return agg.select(
        "*",
        F.when(F.col("elapsed_s") > 0, F.col("processed") / F.col("elapsed_s")).alias("rate"),
        (F.col("elapsed_s") / F.col("processed")).alias("time_per_nr"),
    )


def eta_text(eta: Column) -> Column:
    return (
        F.when(eta < 60, F.format_string("%.0fs", F.bround(eta, 0)))
        .when(eta < 3600, F.format_string("%.1fm", F.bround(eta / 60, 1)))
        .otherwise(F.format_string("%.1fh", F.bround(eta / 3600, 1)))
    )


def throughput_eta(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """A progress line every ``every`` outcomes of each run: percent, rates and time left."""
    o = _outcomes(spark, root)
    ranked = _bucketed_positions(o, "run_id", ["ts", "nr", "status", "status_code", "gate_passed"])
    runs = _run_totals(o)
    marks = ranked.filter(F.col("k") % every == 0).select("run_id", "_b", "k", "ts")
    # The previous report of a run is the mark ``every`` positions earlier: an equi-join on
    # (run_id, k) spreads a long run over many tasks, where a window over the run would not.
    previous = marks.select("run_id", (F.col("k") + F.lit(every)).alias("k"), F.col("ts").alias("_prev_ts"))
    reports = marks.join(runs, ["run_id", "_b"]).join(previous, ["run_id", "k"], "left")
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("t0"))

    def seconds(a: Column, b: Column) -> Column:
        return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1e6)

    staged = reports.select(
        "run_id", "k", "ts", "total",
        seconds(F.col("ts"), F.col("t0")).alias("elapsed"),
        seconds(F.col("ts"), prev_ts).alias("since"),
    )
    rate = F.when(F.col("elapsed") > 0, F.col("k") / F.col("elapsed")).otherwise(F.lit(0.0))
    recent = F.when(F.col("since") > 0, F.lit(float(every)) / F.col("since")).otherwise(F.lit(0.0))
    eta = F.when(rate > 0, (F.col("total") - F.col("k")) / rate).otherwise(F.lit(0.0))
    return staged.select(
        "run_id",
        F.col("k").cast("long").alias("k"),
        "ts",
        F.floor(F.lit(100) * F.col("k") / F.col("total")).cast("int").alias("percent"),
        rate.alias("rate"),
        recent.alias("recent_rate"),
        eta.alias("eta_s"),
        eta_text(eta).alias("eta_text"),
    )


LIMIT_NAMES = ["limit_gated", "stop_after_minutes", "max_errors", "max_consecutive_errors", "max_403", "max_429"]


def threshold_breach(
    spark: SparkSession,
    root: str,
    limit_gated: int | None = 50,
    stop_after_minutes: float | None = 60,
    max_errors: int | None = 20,
    max_consecutive_errors: int | None = 5,
    max_403: int | None = 3,
    max_429: int | None = 3,
) -> DataFrame:
    """For each run, the first outcome at which a stop limit is reached (0 or None disables a limit)."""
    o = _outcomes(spark, root)
    is_error = ~F.col("status").isin("ok", "not_found")
    ranked = _bucketed_positions(
        o.withColumn("_reset", (~is_error).cast("int")),
        "run_id",
        ["ts", "nr", "status", "status_code", "gate_passed"],
        sums={
            "gated": F.coalesce(F.col("gate_passed"), F.lit(False)),
            "errors": is_error,
            "e403": F.coalesce(F.col("status_code") == 403, F.lit(False)),
            "e429": F.coalesce(F.col("status_code") == 429, F.lit(False)),
            "resets": ~is_error,
        },
    )
    # Consecutive errors: rows since the last reset = k - position of the last reset.  The last
    # reset's position is the largest k among resets so far, found as a running max per bucket
    # plus the maximum of earlier buckets.
    w_local = Window.partitionBy("run_id", "_b").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_reset = ranked.withColumn("_last_reset_local", F.max(F.when(F.col("_reset") == 1, F.col("k"))).over(w_local))
    bucket_reset = with_reset.groupBy("run_id", "_b").agg(F.max(F.when(F.col("_reset") == 1, F.col("k"))).alias("_br"))
    w_prev = Window.partitionBy("run_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_reset.select("run_id", "_b", F.max("_br").over(w_prev).alias("_prior_reset"))
    runs = _run_totals(o).select("run_id", "_b", "t0")
    rows = with_reset.join(prior, ["run_id", "_b"]).join(runs, ["run_id", "_b"])
    last_reset = F.coalesce(F.col("_last_reset_local"), F.col("_prior_reset"), F.lit(0))
    rows = rows.withColumn("consecutive", F.col("k") - last_reset).withColumn(
        "minutes", (F.unix_micros("ts") - F.unix_micros("t0")) / F.lit(60e6)
    )
    checks = [
        ("limit_gated", F.col("gated"), limit_gated),
        ("stop_after_minutes", F.col("minutes"), stop_after_minutes),
        ("max_errors", F.col("errors"), max_errors),
        ("max_consecutive_errors", F.col("consecutive"), max_consecutive_errors),
        ("max_403", F.col("e403"), max_403),
        ("max_429", F.col("e429"), max_429),
    ]
    reason = None
    for name, value, limit in reversed(checks):
        if not limit:
            continue
        hit = value >= F.lit(limit)
        reason = F.when(hit, F.lit(name)) if reason is None else F.when(hit, F.lit(name)).otherwise(reason)
    if reason is None:
        return o.select("run_id", "nr", "ts", F.lit(None).cast("string").alias("reason")).limit(0)
    breaches = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    first = breaches.groupBy("run_id").agg(F.min_by(F.struct("nr", "ts", "reason"), "k").alias("f"))
    return first.select("run_id", "f.nr", "f.ts", "f.reason")


def latest_errors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most recent distinct errors, message cut to 1,000 characters."""
    errors = common.table(spark, root, "errors").distinct()
    order = [F.desc("occurred_at")] + [F.asc_nulls_last(c) for c in
                                       ["run_id", "nr", "error_message", "error_type", "page_type", "url", "error_details"]]
    top = errors.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "run_id", "nr", "error_type",
        F.substring("error_message", 1, rules.ERROR_MESSAGE_MAX).alias("error_message"),
        "page_type", "url", "occurred_at",
    )


METRIC_COLUMNS = ["ts", "run_id", "processed", "gate_false", "ok", "failed", "error_403", "error_429", "rps", "eta", "avg_time_per_nr"]


def metrics_tail(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The last ``k`` distinct metric snapshots, oldest first."""
    metrics = common.table(spark, root, "metrics").distinct()
    top = metrics.orderBy(F.desc("ts"), F.desc("run_id")).limit(k)
    seq = F.row_number().over(Window.orderBy(F.asc("ts"), F.desc("run_id")))
    return top.select(seq.cast("int").alias("seq"), *METRIC_COLUMNS)


def error_classes(spark: SparkSession, root: str) -> DataFrame:
    """Errors per run and class (by message), with how many were stored under another type."""
    errors = common.table(spark, root, "errors").distinct()
    cls = D.error_class(F.col("error_message"))
    return errors.withColumn("class", cls).groupBy("run_id", "class").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("error_type").isNotNull() & (F.col("error_type") != F.col("class"))).alias("n_typed_differently"),
    )


def error_rows(errors: DataFrame) -> DataFrame:
    """Error log rows ready to append: classified, redacted, message cut, with their UTC day."""
    distinct = errors.distinct()
    details = R.redact_json(F.col("error_details"))
    return distinct.select(
        "run_id",
        "nr",
        F.coalesce(F.col("error_type"), D.error_class(F.col("error_message"))).alias("error_type"),
        F.substring(R.redact_text(F.col("error_message")), 1, rules.ERROR_MESSAGE_MAX).alias("error_message"),
        F.coalesce(details["redacted"], R.redact_text(F.col("error_details"))).alias("error_details"),
        "page_type",
        "url",
        "occurred_at",
        F.to_date("occurred_at").alias("day"),
    )


def error_log(spark: SparkSession, root: str) -> DataFrame:
    """Error rows classified and redacted, as they are appended to the log."""
    return error_rows(common.table(spark, root, "errors"))


def append_error_log(rows: DataFrame, path: str) -> None:
    """Append error rows to the log, partitioned by day."""
    rows.write.mode("append").partitionBy("day").parquet(path)


def redact_nested(spark: SparkSession, root: str) -> DataFrame:
    """Error details with secret values replaced at any depth and strings rewritten."""
    errors = common.table(spark, root, "errors").filter(F.col("error_details").isNotNull())
    red = R.redact_json(F.col("error_details"))
    return errors.select(
        "run_id", "occurred_at", F.col("error_details").alias("details"), red["redacted"].alias("redacted"),
        red["n_replaced"].alias("n_replaced"),
    )


# --- reference SQL (DuckDB), used by the tests to check the jobs above --------------------------

RUN_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM outcomes),
r AS (
  SELECT run_id, count(*) AS processed,
         count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'not_found') AS not_found,
         count(*) FILTER (WHERE status NOT IN ('ok', 'not_found')) AS failed,
         count(*) FILTER (WHERE gate_passed) AS gate_pass,
         count(*) FILTER (WHERE NOT gate_passed) AS gate_fail,
         count(*) FILTER (WHERE status_code = 403) AS error_403,
         count(*) FILTER (WHERE status_code = 429) AS error_429,
         epoch(max(ts)) - epoch(min(ts)) AS elapsed_s
  FROM o GROUP BY run_id)
SELECT *, CASE WHEN elapsed_s > 0 THEN processed / elapsed_s END AS rate, elapsed_s / processed AS time_per_nr FROM r
"""

LATEST_ERRORS_SQL = """
WITH e AS (SELECT DISTINCT * FROM errors)
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, run_id, nr, error_type, substr(error_message, 1, 1000) AS error_message,
       page_type, url, occurred_at
FROM e
WINDOW w AS (ORDER BY occurred_at DESC, run_id ASC NULLS LAST, nr ASC NULLS LAST, error_message ASC NULLS LAST,
             error_type ASC NULLS LAST, page_type ASC NULLS LAST, url ASC NULLS LAST, error_details ASC NULLS LAST)
ORDER BY rank LIMIT 20
"""

METRICS_TAIL_SQL = """
WITH m AS (SELECT DISTINCT * FROM metrics),
t AS (SELECT * FROM m ORDER BY ts DESC, run_id DESC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY ts ASC, run_id DESC) AS INTEGER) AS seq, ts, run_id, processed, gate_false, ok, failed,
       error_403, error_429, rps, eta, avg_time_per_nr
FROM t
"""

ERROR_CLASSES_SQL = """
WITH e AS (SELECT DISTINCT * FROM errors),
c AS (
  SELECT *, CASE
    WHEN contains(lower(error_message), 'auth') OR contains(lower(error_message), 'login') THEN 'auth_error'
    WHEN contains(lower(error_message), 'fetch') OR contains(lower(error_message), 'http') THEN 'fetch_error'
    WHEN contains(lower(error_message), 'parse') THEN 'parse_error'
    ELSE 'processing_error' END AS class
  FROM e)
SELECT run_id, class, count(*) AS n,
       count(*) FILTER (WHERE error_type IS NOT NULL AND error_type <> class) AS n_typed_differently
FROM c GROUP BY run_id, class
"""
