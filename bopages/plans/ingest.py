"""The ingest job: captures in, current run rows out, with page rows, child tables, errors and
progress written alongside.

``build_run_rows`` is the pure part (the run table after a batch); ``write_ingest`` persists a
batch: page rows and child tables of the batch's sales are replaced, everything redacted, and
the progress store is written last, so a sale is marked done only after its rows exist.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.functions import arrays as A
from bopages.functions import redact as R
from bopages.functions import urls as U
from bopages.operators import basket as B
from bopages.operators import captures as C
from bopages.operators import links as LK
from bopages.operators import payment as P
from bopages.operators import tabs as TB
from bopages.operators import view as V
from bopages.operators.dom import with_dom
from bopages.plans import common
from bopages.plans import documents as DOC
from bopages.plans import logs as LOGS
from bopages.plans import store as S

RUN_COLUMNS = ["nr", "run_id", "status", "gate_passed", "gate_reason", "started_at", "created_at", "updated_at"]


def batch_outcomes(captures: DataFrame) -> DataFrame:
    """Status and gate of every sale with a main-page capture in the batch."""
    return DOC.sale_status(captures)


def build_run_rows(stored_runs: DataFrame, captures: DataFrame, batch_time) -> DataFrame:
    """Old run rows of sales outside the batch, plus one fresh row per batch sale."""
    batch = batch_outcomes(captures)
    old = stored_runs.select(*RUN_COLUMNS)
    return old.join(batch.select("nr"), "nr", "left_anti").unionByName(fresh_run_rows(old, batch, batch_time))


def fresh_run_rows(old: DataFrame, batch: DataFrame, batch_time) -> DataFrame:
    """Run rows of the batch's sales; those already stored keep their creation time."""
    b = F.lit(batch_time).cast("timestamp")
    return batch.alias("n").join(old.select("nr", "created_at").alias("o"), "nr", "left").select(
        "nr",
        F.col("n.run_id").alias("run_id"),
        F.col("n.status").alias("status"),
        F.col("n.gate_passed").alias("gate_passed"),
        F.col("n.gate_reason").alias("gate_reason"),
        F.col("n.fetched_at").alias("started_at"),
        F.coalesce(F.col("o.created_at"), b).alias("created_at"),
        b.alias("updated_at"),
    )


def default_batch_time(captures: DataFrame):
    """The latest fetch time of the batch (one value reaches the driver), so reruns repeat."""
    return captures.agg(F.max("fetched_at")).first()[0]


def batch_ingest(spark: SparkSession, root: str, batch_time=None) -> DataFrame:
    """The run table after ingesting every capture of ``root`` into its stored run rows."""
    caps = common.captures(spark, root)
    runs = common.table(spark, root, "runs")
    return build_run_rows(runs, caps, batch_time if batch_time is not None else default_batch_time(caps))


def batch_page_rows(captures: DataFrame) -> DataFrame:
    """Page rows of the batch's gated sales, one per latest view or tab capture."""
    return S.page_rows(captures, C.gated_sales(captures), F.col("run_id"))


def fetch_error_rows(captures: DataFrame) -> DataFrame:
    """Error-log rows for the batch's failed fetches (captures carrying client error text)."""
    failed = captures.filter(F.col("error").isNotNull()).select(
        "run_id",
        "nr",
        F.lit(None).cast("string").alias("error_type"),
        F.col("error").alias("error_message"),
        F.lit(None).cast("string").alias("error_details"),
        U.page_type(F.col("url")).alias("page_type"),
        "url",
        F.col("fetched_at").alias("occurred_at"),
    )
    return LOGS.error_rows(failed)


def _detail_fields(modals: DataFrame) -> DataFrame:
    return P.with_modal_entries(modals).select("nr", "url", "detail_nr", A.inline_rows(F.col("entries"), ["label", "value"]))


PAGES = ["view", "logistic", "payment", "infos", "orders"]
MODALS = ["payment_request_modal", "transaction_modal"]
#: Child tables: the kinds of pages each reads, and how.
CHILDREN = {
    "basket_lines": (["view"], lambda pages: B.harmonise(B.basket_lines(pages)).drop("item")),
    "basket_totals": (["view"], B.basket_totals),
    "rental_details": (["view"], V.rental_details),
    "sale_headers": (["view"], V.sale_header),
    "payment_requests": (["payment"], lambda pages: P.payment_requests(P.with_tables(pages))),
    "transactions": (["payment"], lambda pages: P.transactions(P.with_tables(pages))),
    "payment_summaries": (["payment"], P.payment_summary),
    "invoices": (["payment"], P.invoices),
    "detail_fields": (MODALS, _detail_fields),
    "logistic_summaries": (["logistic"], TB.logistic_summary),
    "logistic_documents": (["logistic"], TB.logistic_documents),
    "info_fields": (["infos"], TB.info_fields),
    "purchase_lines": (["orders"], TB.purchase_lines),
    "order_totals": (["orders"], TB.order_totals),
    "links": (PAGES, lambda pages: LK.link_risk(LK.with_link_stages(pages))),
    "blobs": (PAGES, V.embedded_blobs),
}


def batch_children(captures: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Child tables (all, or those named) of the batch's gated sales, without secrets.

    The pages are parsed once and written by page type; every table then reads only what it needs.
    """
    wanted = {name: CHILDREN[name] for name in (CHILDREN if names is None else names)}
    kinds = sorted({kind for needed, _ in wanted.values() for kind in needed})
    pages = C.with_page_type(C.latest_capture(captures.filter(U.page_type(F.col("url")).isin(kinds))))
    pages = C.usable(pages).join(C.gated_sales(captures), "nr", "left_semi")
    parsed = common.stage(captures.sparkSession, with_dom(pages.select("nr", "url", "page_type", "html")), "parsed-pages")
    return {name: R.redact_columns(read(parsed.filter(F.col("page_type").isin(needed)))) for name, (needed, read) in wanted.items()}


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table under ``path``, or None if none was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_ingest(spark: SparkSession, captures: DataFrame, stored_runs: DataFrame, stored_pages: DataFrame,
                 progress: DataFrame, out: str, batch_time=None, children: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Persist one batch under ``out``: pages and child tables first, then runs, progress last.

    Child tables (``nr``-keyed DataFrames, by default ``batch_children``) replace the rows of the
    batch's sales and keep those of all others.  Every text is redacted before writing.  Failed
    fetches go to the error log, classified, in a part of their own for each batch.  So a rerun of
    the same batch leaves all tables as they are.  ``stored_runs``, ``stored_pages`` and ``progress`` are where the first
    batch starts from; later ones go on from what is under ``out``.
    """
    out = out.rstrip("/")
    stored_pages, stored_runs, progress = (
        given if found is None else found
        for given, found in ((given, stored_rows(spark, f"{out}/{name}")) for given, name in ((stored_pages, "stored_pages"), (stored_runs, "runs"), (progress, "progress")))
    )

    def overwrite(rows: DataFrame, name: str) -> str:
        # Staged first, since the folder is read and written.
        common.stage(spark, rows, name, partition_by=None).write.mode("overwrite").parquet(f"{out}/{name}")
        return f"{out}/{name}"

    batch_time = batch_time if batch_time is not None else default_batch_time(captures)
    # Every table below needs the batch's sales: they are found once, not once for each.
    batch_sales = common.stage(spark, batch_outcomes(captures).select("nr", "status", "fetched_at"), "batch-sales", partition_by=None)
    paths = {}

    new_pages = R.redact_columns(batch_page_rows(captures)).withColumn("stored_at", F.lit(batch_time).cast("timestamp"))
    pages = S.replace_sales(stored_pages.select(*S.PAGE_COLUMNS), new_pages, batch_sales)
    paths["pages"] = overwrite(pages, "stored_pages")

    for name, table in (children if children is not None else batch_children(captures)).items():
        rows = R.redact_columns(table).join(batch_sales.select("nr"), "nr", "left_semi")
        stored = stored_rows(spark, f"{out}/{name}")
        if stored is not None:
            rows = rows.unionByName(stored.join(batch_sales.select("nr"), "nr", "left_anti"), allowMissingColumns=True)
        paths[name] = overwrite(rows, name)

    paths["errors"] = f"{out}/errors"
    batch = f"batch={batch_time:%Y%m%dT%H%M%S%f}"
    fetch_error_rows(captures).write.mode("overwrite").partitionBy("day").parquet(f"{paths['errors']}/{batch}")

    paths["runs"] = overwrite(build_run_rows(stored_runs, captures, batch_time), "runs")

    marks = batch_sales.select(
        "nr",
        F.when(F.col("status").isin("ok", "not_found"), F.col("status")).otherwise(F.lit("failed")).alias("status"),
        F.col("fetched_at").alias("ts"),
        F.lit(None).cast("int").alias("status_code"),
    )
    paths["progress"] = overwrite(S.progress_merge(progress, marks), "progress")
    return paths
