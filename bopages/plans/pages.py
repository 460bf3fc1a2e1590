"""Jobs over the capture table itself: routing, gate, detection, fingerprints, status and health.

None of these needs the DOM: they are column expressions and one aggregation per URL or sale,
so they run entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import detect as D
from bopages.functions import fingerprint as FP
from bopages.functions import gate as G
from bopages.functions import redact as R
from bopages.functions import urls as U
from bopages.operators import captures as C
from bopages.plans import common


def latest_capture(spark: SparkSession, root: str) -> DataFrame:
    """One capture per URL: latest fetch, then latest attempt; copies collapse."""
    return C.latest_capture(common.captures(spark, root))


def capture_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response with the declared schema enforced and a ``valid`` flag per row."""
    caps = common.captures(spark, root)
    valid = (
        F.col("nr").isNotNull()
        & F.col("url").isNotNull()
        & F.col("fetched_at").isNotNull()
        & F.coalesce(F.col("attempt") >= 1, F.lit(False))
        & F.coalesce(F.col("status_code").between(100, 599), F.col("status_code").isNull())
    )
    return caps.withColumn("valid", valid)


def page_routing(spark: SparkSession, root: str) -> DataFrame:
    """Page type and detail number of every distinct captured URL, with its capture count."""
    counts = common.captures(spark, root).groupBy("url").agg(F.count(F.lit(1)).alias("n_captures"))
    page_type = U.page_type(F.col("url"))
    return counts.select(
        "url",
        page_type.alias("page_type"),
        F.when(U.is_modal(F.col("url")), U.detail_nr(F.col("url"))).alias("detail_nr"),
        "n_captures",
    )


def content_gate(spark: SparkSession, root: str) -> DataFrame:
    """The rental gate of every view page's latest capture, with reason, rule count and matched text."""
    views = common.captures(spark, root).filter(U.page_type(F.col("url")) == "view")
    facts = G.gate_columns(F.col("html"))
    return C.latest_facts(views, **facts).select("nr", "url", *facts)


def login_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every capture row flagged as login page and/or double-session popup."""
    caps = common.captures(spark, root)
    return caps.select(
        "nr",
        "url",
        "fetched_at",
        D.is_login(F.col("html"), F.col("status_code"), F.col("final_url")).alias("is_login"),
        D.is_popup(F.col("html")).alias("is_popup"),
    )


def interstitial_pages(spark: SparkSession, root: str) -> DataFrame:
    """Capture rows showing the double-session popup, with how many of its phrases they hold."""
    caps = common.captures(spark, root).withColumn("phrases", D.popup_phrases(F.col("html")).cast("int"))
    return caps.filter(F.col("phrases") >= rules.POPUP_MIN_HITS).select("nr", "url", "fetched_at", "run_id", "phrases")


def outcome_of(status: Column) -> Column:
    """Run status of a main-page response code."""
    return (
        F.when(status.isNull(), F.lit("failed"))
        .when(status == 404, F.lit("not_found"))
        .when(status == 403, F.lit("auth_error"))
        .when(status == 429, F.lit("rate_limit_error"))
        .when(status == 200, F.lit("ok"))
        .otherwise(F.lit("failed"))
    )


def response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per sale: the run status of its latest main-page response, and whether to retry it."""
    views = C.latest_facts(common.captures(spark, root).filter(U.is_view(F.col("url"))), "nr")
    status = F.col("status_code")
    outcome = outcome_of(status)
    return views.select(
        "nr",
        "status_code",
        outcome.alias("outcome"),
        (status.isNull() | status.isin(*rules.RETRYABLE_STATUS)).alias("retryable"),
        (~outcome.isin("ok", "not_found")).alias("pending"),
    )


def page_flag(status: Column, html: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(html.isNull() | (html == ""), F.lit("no_html_content"))
        .when(D.is_popup(html), F.lit("double_session_popup"))
    )


def page_facts(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per view or tab URL: status, fingerprint, length and a flag for unusable bodies."""
    html = F.col("html")
    pages = C.latest_facts(
        common.captures(spark, root).filter(U.is_page(F.col("url"))),
        content_length=FP.content_length(html),
        html_hash=FP.html_hash(html),
        flag=page_flag(F.col("status_code"), html),
    )
    return pages.select(
        "nr",
        U.page_type(F.col("url")).alias("page_type"),
        "url",
        F.coalesce("final_url", "url").alias("final_url"),
        "status_code",
        "content_length",
        "html_hash",
        "flag",
        (F.col("flag").isNull() & F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("extractable"),
    )


def page_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per URL: bodies captured, distinct fingerprints, and the latest fingerprint and length.

    The hash is computed once per row on the map side; only (url, hash, order key) is shuffled.
    """
    caps = common.captures(spark, root).filter(F.length("html") > 0)
    hashed = caps.select(
        "url",
        FP.html_hash(F.col("html")).alias("h"),
        FP.content_length(F.col("html")).alias("n"),
        F.struct("fetched_at", "attempt", F.coalesce("status_code", F.lit(-1)).alias("s"), FP.html_hash(F.col("html")).alias("h2")).alias("o"),
    )
    return hashed.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_bodies"),
        F.count_distinct("h").alias("n_distinct"),
        F.max_by(F.struct("h", "n"), "o").alias("w"),
    ).select("url", "n_bodies", "n_distinct", F.col("w.h").alias("latest_hash"), F.col("w.n").alias("latest_length"))


def gated_pages(spark: SparkSession, root: str) -> DataFrame:
    """Latest tab captures of sales whose main page passed the rental gate."""
    caps = common.captures(spark, root)
    tabs = C.latest_facts(caps.filter(U.is_tab(F.col("url"))))
    gated = C.gated_sales(caps)
    return tabs.join(gated, "nr", "left_semi").select(
        "nr", "url", U.page_type(F.col("url")).alias("page_type"), "status_code", "fetched_at"
    )


def expected_pages(sales: DataFrame, base: str = rules.SITE_BASE) -> DataFrame:
    """The five expected page URLs of every sale (``nr, page_type, url``)."""
    templates = F.array(*[F.struct(F.lit(t).alias("page_type"), F.lit(base + p).alias("tpl")) for t, p in rules.TAB_PATHS])
    return sales.select("nr", F.inline(templates)).select(
        "nr", "page_type", F.replace(F.col("tpl"), F.lit("{nr}"), F.col("nr").cast("string")).alias("url")
    )


def page_status(spark: SparkSession, root: str, base: str = rules.SITE_BASE) -> DataFrame:
    """Every expected page of each gated sale with its status, also when never captured."""
    caps = common.captures(spark, root)
    expected = expected_pages(C.gated_sales(caps), base)
    latest = C.latest_facts(caps.filter(U.is_page(F.col("url")))).select(
        "url", "status_code", "final_url", F.lit(True).alias("captured")
    )
    return expected.join(latest, "url", "left").select(
        "nr",
        "page_type",
        "url",
        "status_code",
        F.coalesce(F.col("final_url"), F.col("url")).alias("final_url"),
        F.coalesce(F.col("captured"), F.lit(False)).alias("captured"),
    )


def missing_pages(spark: SparkSession, root: str, base: str = rules.SITE_BASE) -> DataFrame:
    """Per gated sale, the expected page types without a usable body (in tab order)."""
    caps = common.captures(spark, root)
    expected = expected_pages(C.gated_sales(caps), base)
    pages = C.latest_facts(caps.filter(U.is_page(F.col("url"))), has_body=F.length("html") > 0)
    present = pages.filter("has_body").select("url")
    absent = expected.join(present, "url", "left_anti")
    order = F.array(*[F.lit(t) for t in rules.PAGE_TYPE_ORDER])
    per_sale = absent.groupBy("nr").agg(F.collect_set("page_type").alias("types"))
    missing = F.filter(order, lambda t: F.array_contains(F.col("types"), t))
    return per_sale.select("nr", missing.alias("missing"), F.size(missing).alias("n_missing"))


def capture_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Responses per UTC day, page type and outcome class."""
    caps = common.captures(spark, root)
    status = F.col("status_code")
    final = F.lower(F.col("final_url"))
    login = F.coalesce(status == 302, F.lit(False)) | F.coalesce(final.contains("login") | final.contains("connexion"), F.lit(False))
    outcome = (
        F.when(status.isNull(), F.lit("no_response"))
        .when(login, F.lit("login"))
        .when(status == 404, F.lit("not_found"))
        .when(status.isin(401, 403), F.lit("auth_error"))
        .when(status == 429, F.lit("rate_limit"))
        .when(status.between(500, 599), F.lit("server_error"))
        .when(status.between(200, 299), F.lit("ok"))
        .otherwise(F.lit("other"))
    )
    return (
        caps.select(F.to_date("fetched_at").alias("day"), U.page_type(F.col("url")).alias("page_type"), outcome.alias("outcome"))
        .groupBy("day", "page_type", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def blank_blob_spans(html: Column) -> Column:
    """Empty the text of every span whose class holds both JSinfos and base64."""
    span = r"""(?is)(<span\b(?=[^>]*\bclass\s*=\s*["'][^"']*\bJSinfos\b)(?=[^>]*\bclass\s*=\s*["'][^"']*\bbase64\b)[^>]*>)(.*?)(</span\s*>)"""
    return F.regexp_replace(html, span, "$1$3")


def archive_rows(pages: DataFrame, max_bytes: int = rules.MAX_HTML_BYTES) -> DataFrame:
    """Archive rows of page captures: length, whether the body is kept, and the cleaned body."""
    length = FP.content_length(F.col("html"))
    kept = F.col("html").isNotNull() & (length <= max_bytes)
    return pages.select(
        "nr",
        "url",
        length.alias("content_length"),
        kept.alias("kept"),
        F.when(kept, R.redact_text(blank_blob_spans(F.col("html")))).alias("html_kept"),
    )


def html_archive(spark: SparkSession, root: str, max_bytes: int = rules.MAX_HTML_BYTES) -> DataFrame:
    """Opt-in archive of view and tab bodies up to ``max_bytes``, redacted, blob spans blanked."""
    return archive_rows(common.latest_pages(spark, root), max_bytes)


def write_html_archive(df: DataFrame, path: str) -> None:
    """Write the archive compressed (gzip Parquet), one file set per run folder."""
    df.write.mode("overwrite").option("compression", "gzip").parquet(path)


def sale_refresh(spark: SparkSession, root: str, nr: int | None = None) -> DataFrame:
    """Rebuild one sale from its latest captures: page rows, fingerprints and the sale's gate.

    ``nr`` defaults to the sale with the most captures, which exercises the heaviest case.
    """
    caps = common.captures(spark, root)
    if nr is None:
        top = caps.groupBy("nr").count().orderBy(F.desc("count"), "nr").limit(1)
        one = caps.join(top.select("nr"), "nr", "left_semi")
    else:
        one = caps.filter(F.col("nr") == F.lit(nr))
    html = F.col("html")
    latest = C.with_page_type(
        C.latest_facts(one, content_length=FP.content_length(html), html_hash=FP.html_hash(html), passed=G.gate_passed(html))
    )
    view = latest.filter(F.col("page_type") == "view").select("nr", F.when(F.col("status_code") == 200, F.col("passed")).alias("gate_passed"))
    gate = view.groupBy("nr").agg(F.max("gate_passed").alias("gate_passed"))
    return latest.join(gate, "nr", "left").select(
        "nr", "url", "page_type", "status_code", "content_length", "html_hash", "gate_passed"
    )


def _texts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Captured bodies as (source, locator, text) rows, and the error table."""
    caps = common.captures(spark, root).select(F.lit("captures").alias("source"), F.col("url").alias("locator"), F.col("html").alias("text"))
    errors = common.table(spark, root, "errors")
    return caps, errors


def redact_text(spark: SparkSession, root: str) -> DataFrame:
    """Every captured body and error message with its secrets rewritten, and the rewrite count."""
    caps, errors = _texts(spark, root)
    errs = errors.select(F.lit("errors").alias("source"), F.col("run_id").alias("locator"), F.col("error_message").alias("text"))
    texts = caps.unionByName(errs)
    return texts.select(
        "source",
        "locator",
        R.redact_text(F.col("text")).alias("redacted"),
        R.rewrite_count(F.col("text")).alias("n_rewrites"),
    )


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per kind in captured bodies and error logs, counted per source and locator."""
    caps, errors = _texts(spark, root)
    locator = F.coalesce(F.col("url"), F.lit(""))
    errs = errors.select(F.lit("errors").alias("source"), locator.alias("locator"), F.col("error_message").alias("text")).unionByName(
        errors.select(F.lit("errors").alias("source"), locator.alias("locator"), F.col("error_details").alias("text"))
    )
    texts = caps.unionByName(errs)
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("kind"), R.secret_hits(F.col("text"), pattern).cast("long").alias("hits"))
        for kind, pattern in rules.SECRET_SCAN_RULES
    ])
    per_row = texts.select("source", "locator", F.inline(F.filter(kinds, lambda k: k["hits"] > 0)))
    return per_row.groupBy("source", "locator", "kind").agg(F.sum("hits").alias("hits"))


# --- reference SQL (DuckDB), used by the tests to check the jobs above --------------------------

def _page_type_sql(col: str = "url") -> str:
    """SQL CASE giving the page type of a URL column, modals first."""
    return f"""CASE
    WHEN contains({col}, 'viewPaymentRequestInfos') THEN 'payment_request_modal'
    WHEN contains({col}, 'viewTransaction') THEN 'transaction_modal'
    WHEN contains({col}, 'viewLogistic') THEN 'logistic'
    WHEN contains({col}, 'viewPayment') THEN 'payment'
    WHEN contains({col}, 'viewInfos') THEN 'infos'
    WHEN contains({col}, 'viewOrders') THEN 'orders'
    ELSE 'view' END"""


_PAGE_TYPE_SQL = _page_type_sql()

PAGE_ROUTING_SQL = f"""
SELECT url, {_PAGE_TYPE_SQL} AS page_type,
       CASE WHEN contains(url, 'viewPaymentRequestInfos') OR contains(url, 'viewTransaction')
            THEN TRY_CAST(regexp_extract(url, '.*nr=([0-9]+)', 1) AS BIGINT) END AS detail_nr,
       count(*) AS n_captures
FROM captures GROUP BY url
"""

CAPTURE_DAILY_HEALTH_SQL = f"""
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, {_PAGE_TYPE_SQL} AS page_type,
  CASE
    WHEN status_code IS NULL THEN 'no_response'
    WHEN status_code = 302 OR coalesce(contains(lower(final_url), 'login') OR contains(lower(final_url), 'connexion'), false)
      THEN 'login'
    WHEN status_code = 404 THEN 'not_found'
    WHEN status_code IN (401, 403) THEN 'auth_error'
    WHEN status_code = 429 THEN 'rate_limit'
    WHEN status_code BETWEEN 500 AND 599 THEN 'server_error'
    WHEN status_code BETWEEN 200 AND 299 THEN 'ok'
    ELSE 'other' END AS outcome,
  count(*) AS n
FROM captures GROUP BY ALL
"""

LATEST_CAPTURE_SQL = """
SELECT nr, url, final_url, status_code, html, fetched_at, run_id, attempt, error FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt DESC, status_code DESC NULLS LAST,
                                html DESC NULLS LAST, nr DESC, final_url DESC NULLS LAST, run_id DESC, error DESC NULLS LAST) AS rn
  FROM captures) WHERE rn = 1
"""

RESPONSE_OUTCOMES_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nr ORDER BY fetched_at DESC, attempt DESC, status_code DESC NULLS LAST,
                                  html DESC NULLS LAST, url DESC) AS rn
    FROM captures WHERE regexp_extract(url, '^[^?#]*') LIKE '%/cto/view') WHERE rn = 1),
o AS (
  SELECT nr, status_code, CASE
      WHEN status_code IS NULL THEN 'failed' WHEN status_code = 404 THEN 'not_found'
      WHEN status_code = 403 THEN 'auth_error' WHEN status_code = 429 THEN 'rate_limit_error'
      WHEN status_code = 200 THEN 'ok' ELSE 'failed' END AS outcome
  FROM v)
SELECT nr, status_code, outcome, (status_code IS NULL OR status_code IN (429, 500, 502, 503, 504)) AS retryable,
       outcome NOT IN ('ok', 'not_found') AS pending
FROM o
"""

_LATEST_PER_URL_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt DESC, status_code DESC NULLS LAST,
                                  html DESC NULLS LAST, nr DESC, final_url DESC NULLS LAST, run_id DESC, error DESC NULLS LAST) AS rn
    FROM captures) WHERE rn = 1"""

_POPUP_PHRASES_SQL = """(
    CAST(coalesce(regexp_matches(lower(html), 'double session'), false) AS INT)
  + CAST(coalesce(regexp_matches(lower(html), 'deuxième session.*active'), false) AS INT)
  + CAST(coalesce(regexp_matches(lower(html), 'session en trop'), false) AS INT)
  + CAST(coalesce(regexp_matches(lower(html), 'quittez et reconnectez'), false) AS INT)
  + CAST(coalesce(regexp_matches(lower(html), 'fermer la session'), false) AS INT))"""

PAGE_FACTS_SQL = f"""
WITH l AS ({_LATEST_PER_URL_SQL})
SELECT nr,
  CASE WHEN contains(url, 'viewLogistic') THEN 'logistic' WHEN contains(url, 'viewPayment') THEN 'payment'
       WHEN contains(url, 'viewInfos') THEN 'infos' WHEN contains(url, 'viewOrders') THEN 'orders' ELSE 'view' END AS page_type,
  url, coalesce(final_url, url) AS final_url, status_code,
  CAST(coalesce(octet_length(encode(html)), 0) AS INTEGER) AS content_length,
  CASE WHEN length(html) > 0 THEN substr(sha256(html), 1, 16) END AS html_hash,
  CASE WHEN status_code IS NULL THEN 'no_response' WHEN html IS NULL OR html = '' THEN 'no_html_content'
       WHEN {_POPUP_PHRASES_SQL} >= 2 THEN 'double_session_popup' END AS flag,
  (status_code IS NULL) = false AND NOT (html IS NULL OR html = '') AND {_POPUP_PHRASES_SQL} < 2 AND status_code = 200 AS extractable
FROM l WHERE NOT (contains(url, 'viewPaymentRequestInfos') OR contains(url, 'viewTransaction'))
"""

PAGE_FINGERPRINTS_SQL = """
WITH b AS (
  SELECT url, substr(sha256(html), 1, 16) AS h, CAST(octet_length(encode(html)) AS INTEGER) AS n, fetched_at, attempt, status_code
  FROM captures WHERE length(html) > 0)
SELECT url, count(*) AS n_bodies, count(DISTINCT h) AS n_distinct,
       arg_max(h, (fetched_at, attempt, coalesce(status_code, -1), h)) AS latest_hash,
       arg_max(n, (fetched_at, attempt, coalesce(status_code, -1), h)) AS latest_length
FROM b GROUP BY url
"""

INTERSTITIAL_PAGES_SQL = f"""
SELECT nr, url, fetched_at, run_id, CAST({_POPUP_PHRASES_SQL} AS INTEGER) AS phrases
FROM captures WHERE {_POPUP_PHRASES_SQL} >= 2
"""

CAPTURE_SCAN_SQL = """
SELECT *, (nr IS NOT NULL AND url IS NOT NULL AND fetched_at IS NOT NULL AND coalesce(attempt >= 1, false)
           AND coalesce(status_code BETWEEN 100 AND 599, status_code IS NULL)) AS valid
FROM captures
"""

LOGIN_PAGES_SQL = f"""
SELECT nr, url, fetched_at,
  coalesce(status_code = 302, false)
  OR coalesce(contains(lower(final_url), 'login') OR contains(lower(final_url), 'connexion'), false)
  OR coalesce(regexp_matches(lower(html), '(?i)<title[^>]*>.*connexion.*</title>')
           OR regexp_matches(lower(html), '(?i)<h1[^>]*>.*se connecter.*</h1>')
           OR regexp_matches(lower(html), '(?i)<h2[^>]*>.*connexion.*</h2>')
           OR regexp_matches(lower(html), '(?i)name=["'']username["'']')
           OR regexp_matches(lower(html), '(?i)name=["'']password["'']')
           OR regexp_matches(lower(html), '(?i)id=["'']login["'']')
           OR regexp_matches(lower(html), '(?i)class=["''][^"'']*login[^"'']*["'']'), false)
  OR coalesce(CAST(contains(lower(html), 'se connecter') AS INT) + CAST(contains(lower(html), 'connexion') AS INT)
            + CAST(contains(lower(html), 'identifiant') AS INT) + CAST(contains(lower(html), 'mot de passe') AS INT) >= 2, false)
  OR coalesce({_POPUP_PHRASES_SQL} >= 2, false) AS is_login,
  coalesce({_POPUP_PHRASES_SQL} >= 2, false) AS is_popup
FROM captures
"""

# White space as Java's Unicode \s sees it (RE2's \s is ASCII only).
_WS_SQL = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_GATED_SALES_SQL = f"""
  SELECT nr FROM (
    SELECT *, row_number() OVER (PARTITION BY nr ORDER BY fetched_at DESC, attempt DESC, status_code DESC NULLS LAST,
                                  html DESC NULLS LAST, nr DESC, final_url DESC NULLS LAST, run_id DESC,
                                  error DESC NULLS LAST, url DESC) AS rn
    FROM captures WHERE regexp_extract(url, '^[^?#]*') LIKE '%/cto/view') v
  WHERE rn = 1 AND status_code = 200 AND length(html) > 0 AND (
        contains(lower(html), '<h5>location de véhicule</h5>')
     OR regexp_matches(html, '(?i)location{_WS_SQL}+de{_WS_SQL}+véhicule')
     OR regexp_matches(lower(html), 'type de vente.*location[_-]?subscription'))"""

GATED_PAGES_SQL = f"""
WITH l AS ({_LATEST_PER_URL_SQL})
SELECT nr, url, CASE WHEN contains(url, 'viewLogistic') THEN 'logistic' WHEN contains(url, 'viewPayment') THEN 'payment'
                     WHEN contains(url, 'viewInfos') THEN 'infos' ELSE 'orders' END AS page_type, status_code, fetched_at
FROM l
WHERE NOT (contains(url, 'viewPaymentRequestInfos') OR contains(url, 'viewTransaction'))
  AND (contains(url, 'viewLogistic') OR contains(url, 'viewPayment') OR contains(url, 'viewInfos') OR contains(url, 'viewOrders'))
  AND nr IN ({_GATED_SALES_SQL})
"""

_EXPECTED_SQL = f"""
  SELECT g.nr, t.page_type, 'https://bo.example.test/digi/com/cto/' || t.path || '?nr=' || CAST(g.nr AS VARCHAR) AS url
  FROM ({_GATED_SALES_SQL}) g,
       (VALUES ('view', 'view', 0), ('logistic', 'viewLogistic', 1), ('payment', 'viewPayment', 2),
               ('infos', 'viewInfos', 3), ('orders', 'viewOrders', 4)) t(page_type, path, ord)"""

PAGE_STATUS_SQL = f"""
WITH l AS ({_LATEST_PER_URL_SQL})
SELECT e.nr, e.page_type, e.url, l.status_code, coalesce(l.final_url, e.url) AS final_url, l.url IS NOT NULL AS captured
FROM ({_EXPECTED_SQL}) e LEFT JOIN l ON l.url = e.url
"""

MISSING_PAGES_SQL = f"""
WITH l AS ({_LATEST_PER_URL_SQL}),
e AS (SELECT x.*, CASE x.page_type WHEN 'view' THEN 0 WHEN 'logistic' THEN 1 WHEN 'payment' THEN 2
                                    WHEN 'infos' THEN 3 ELSE 4 END AS ord FROM ({_EXPECTED_SQL}) x),
a AS (SELECT e.* FROM e LEFT JOIN l ON l.url = e.url WHERE NOT coalesce(length(l.html) > 0, false))
SELECT nr, list(page_type ORDER BY ord) AS missing, CAST(count(*) AS INTEGER) AS n_missing FROM a GROUP BY nr
"""

_SECRET_KINDS_SQL = """(VALUES
  ('websocket', '(?i)websocketAuthToken\\s*[:=]\\s*["'']([^"'']+)["'']'),
  ('gmkey', '(?i)gmKey["'']?\\s*[:=]\\s*["'']([^"'']+)["'']'),
  ('access_token', '(?i)access_token["'']?\\s*[:=]\\s*["'']([^"'']+)["'']'),
  ('refresh_token', '(?i)refresh_token["'']?\\s*[:=]\\s*["'']([^"'']+)["'']'),
  ('bearer', '(?i)Authorization["'']?\\s*[:=]\\s*["'']Bearer\\s+([^"'']+)["'']'),
  ('cookie', '(?i)BOSESSID=([^;,\\s]+)')) k(kind, pattern)"""

SECRET_SCAN_SQL = f"""
WITH t AS (
  SELECT 'captures' AS source, url AS locator, html AS text FROM captures
  UNION ALL SELECT 'errors', coalesce(url, ''), error_message FROM errors
  UNION ALL SELECT 'errors', coalesce(url, ''), error_details FROM errors),
h AS (SELECT t.source, t.locator, k.kind, len(regexp_extract_all(t.text, k.pattern)) AS hits
      FROM t, {_SECRET_KINDS_SQL})
SELECT source, locator, kind, sum(hits) AS hits FROM h WHERE hits > 0 GROUP BY ALL
"""

_REDACT_STEPS = [
    (r"""(?i)digiSuiteVars\.websocketAuthToken\s*[:=]\s*["'']([^"'']+)["'']""", 'digiSuiteVars.websocketAuthToken = "[REDACTED]"'),
    (r"""(?i)gmKey["'']?\s*[:=]\s*["'']([^"'']+)["'']""", 'gmKey = "[REDACTED]"'),
    (r"""(?i)access_token["'']?\s*[:=]\s*["'']([^"'']+)["'']""", 'access_token = "[REDACTED]"'),
    (r"""(?i)refresh_token["'']?\s*[:=]\s*["'']([^"'']+)["'']""", 'refresh_token = "[REDACTED]"'),
    (r"""(?i)Authorization["'']?\s*[:=]\s*["'']Bearer\s+([^"'']+)["'']""", 'Authorization = "Bearer [REDACTED]"'),
    (r"""(?i)BOSESSID=([^;,\s]+)""", "BOSESSID=[REDACTED]"),
]


def _redact_sql() -> str:
    """Nested rewrites t0 -> t6 over column ``text`` with the number of matches at each step."""
    steps = ["SELECT source, locator, text AS t0 FROM texts"]
    counts = []
    for k, (pattern, replacement) in enumerate(_REDACT_STEPS):
        prev = f"t{k}"
        steps.append(
            f"SELECT *, regexp_replace({prev}, '{pattern}', '{replacement}', 'g') AS t{k + 1}, "
            f"coalesce(len(regexp_extract_all({prev}, '{pattern}')), 0) AS c{k + 1} FROM s{k}"
        )
        counts.append(f"c{k + 1}")
    ctes = ",\n".join(f"s{k} AS ({q})" for k, q in enumerate(steps))
    return f"""
WITH texts AS (
  SELECT 'captures' AS source, url AS locator, html AS text FROM captures
  UNION ALL SELECT 'errors', run_id, error_message FROM errors),
{ctes}
SELECT source, locator, t6 AS redacted, CAST({' + '.join(counts)} AS INTEGER) AS n_rewrites FROM s6
"""


REDACT_TEXT_SQL = _redact_sql()


def capture_retry_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per run and URL with a retryable failure: when it first failed, how often, and when it recovered.

    A failure is a capture without a response or with status 429, 500, 502, 503 or 504; the
    recovery is the first status-200 capture of the same URL in the same run after the first
    failure (NULL when the run never recovered it).  Copies of a capture count once.  Used to tune
    the fetcher's back-off.
    """
    caps = common.captures(spark, root).select("run_id", "url", "fetched_at", "attempt", "status_code").distinct()
    failed = F.col("status_code").isNull() | F.col("status_code").isin(*rules.RETRYABLE_STATUS)
    first = caps.filter(failed).groupBy("run_id", "url").agg(
        F.min("fetched_at").alias("first_failure_at"), F.count(F.lit(1)).alias("n_failures")
    )
    ok = caps.filter(F.col("status_code") == 200).select("run_id", "url", F.col("fetched_at").alias("ok_at"))
    recovered = first.join(ok, ["run_id", "url"]).filter(F.col("ok_at") > F.col("first_failure_at")).groupBy(
        "run_id", "url"
    ).agg(F.min("ok_at").alias("recovered_at"))
    out = first.join(recovered, ["run_id", "url"], "left")
    return out.select(
        "run_id",
        "url",
        U.page_type(F.col("url")).alias("page_type"),
        "first_failure_at",
        "n_failures",
        "recovered_at",
        ((F.unix_micros("recovered_at") - F.unix_micros("first_failure_at")) / F.lit(1e6)).alias("latency_s"),
    )


CAPTURE_RETRY_LATENCY_SQL = f"""
WITH f AS (
  SELECT run_id, url, min(fetched_at) AS first_failure_at, count(*) AS n_failures
  FROM (SELECT DISTINCT run_id, url, fetched_at, attempt, status_code FROM captures)
  WHERE status_code IS NULL OR status_code IN (429, 500, 502, 503, 504) GROUP BY run_id, url),
r AS (
  SELECT f.run_id, f.url, min(c.fetched_at) AS recovered_at FROM f JOIN captures c
    ON c.run_id = f.run_id AND c.url = f.url AND c.status_code = 200 AND c.fetched_at > f.first_failure_at
  GROUP BY f.run_id, f.url)
SELECT f.run_id, f.url, {_page_type_sql("f.url")} AS page_type, f.first_failure_at, f.n_failures, r.recovered_at,
       epoch(r.recovered_at) - epoch(f.first_failure_at) AS latency_s
FROM f LEFT JOIN r ON r.run_id = f.run_id AND r.url = f.url
"""

SALE_REFRESH_SQL = f"""
WITH n AS (SELECT nr FROM captures GROUP BY nr ORDER BY count(*) DESC, nr ASC LIMIT 1),
c AS (SELECT * FROM captures WHERE nr = (SELECT nr FROM n)),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt DESC, status_code DESC NULLS LAST,
                                      html DESC NULLS LAST, nr DESC, final_url DESC NULLS LAST, run_id DESC,
                                      error DESC NULLS LAST) AS rn FROM c) WHERE rn = 1),
g AS (SELECT nr, bool_or(CASE WHEN status_code = 200 THEN (length(html) > 0 AND (
          contains(lower(html), '<h5>location de véhicule</h5>')
          OR regexp_matches(html, '(?i)location{_WS_SQL}+de{_WS_SQL}+véhicule')
          OR regexp_matches(lower(html), 'type de vente.*location[_-]?subscription'))) END) AS gate_passed
      FROM l WHERE {_PAGE_TYPE_SQL} = 'view' GROUP BY nr)
SELECT l.nr, l.url, {_page_type_sql("l.url")} AS page_type, l.status_code,
       CAST(coalesce(octet_length(encode(l.html)), 0) AS INTEGER) AS content_length,
       CASE WHEN length(l.html) > 0 THEN substr(sha256(l.html), 1, 16) END AS html_hash, g.gate_passed
FROM l LEFT JOIN g ON g.nr = l.nr
"""


def request_manifest(spark: SparkSession, root: str, start: int | None = None, end: int | None = None,
                     base: str = rules.SITE_BASE) -> DataFrame:
    """The page URLs to fetch for an inclusive range of sale numbers: five per sale.

    The range defaults to the lowest and highest sale number of the progress store; the ids are
    generated by ``spark.range`` across the cluster, never on the driver.
    """
    if start is None or end is None:
        row = common.table(spark, root, "progress").agg(F.min("nr").alias("lo"), F.max("nr").alias("hi")).first()
        start = row["lo"] if start is None else start
        end = row["hi"] if end is None else end
    if start is None or end is None:
        return spark.createDataFrame([], "nr bigint, page_type string, url string")
    sales = spark.range(start, end + 1).select(F.col("id").alias("nr"))
    return expected_pages(sales, base)
