"""Shared loading steps of the jobs that read a folder of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.operators import captures as C
from bopages.operators.dom import with_dom
from bopages.session import checkpoint_dir
from bopages.sources.tables import read_table


def prepare(spark: SparkSession) -> None:
    """Session settings the jobs depend on (set per job, so a session made elsewhere works too)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    # Pages reach 1.5 MB and their node arrays are larger still: keep Arrow batches short so a
    # Python worker holds a bounded amount of page data at a time.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    # Page parsing costs CPU per byte: let small staged files spread over several read tasks
    # instead of being packed into one split (large files split as usual).
    spark.conf.set("spark.sql.files.openCostInBytes", str(256 * 1024))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def captures(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "captures")


def latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest capture of every URL (pages and modals), with page_type."""
    return C.with_page_type(C.latest_capture(captures(spark, root)))


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Latest capture of every view and tab URL, with page_type."""
    return C.latest_pages(captures(spark, root))


def usable_pages(spark: SparkSession, root: str, page_type: str | None = None, need_body: bool = True) -> DataFrame:
    """Latest status-200 capture per page URL (non-empty unless ``need_body`` is off), optionally of one type."""
    pages = latest_pages(spark, root)
    pages = C.usable(pages) if need_body else pages.filter(F.col("status_code") == 200)
    if page_type is not None:
        pages = pages.filter(F.col("page_type") == page_type)
    return pages


def dom_pages(spark: SparkSession, root: str, page_type: str | None = None, need_body: bool = True) -> DataFrame:
    """Usable pages with their parsed DOM (the filters run before the Python pass)."""
    pages = usable_pages(spark, root, page_type, need_body).select("nr", "url", "page_type", "html")
    return with_dom(pages)


def dom_modals(spark: SparkSession, root: str) -> DataFrame:
    """Latest status-200, non-empty capture of every detail-modal URL, with its DOM."""
    modals = C.usable(C.latest_modals(captures(spark, root))).select("nr", "url", "page_type", "html")
    return with_dom(modals)


def usable_views(spark: SparkSession, root: str) -> DataFrame:
    """Latest capture of every main-page URL, status 200 and non-empty."""
    return usable_pages(spark, root, "view")


def stage(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = "page_type") -> DataFrame:
    """Write an intermediate table once and read it back, cutting the lineage.

    Jobs that branch over several page kinds use it so that the capture table is read and
    shuffled once and every branch reads only its own partition (a substring filter on the URL
    cannot skip Parquet row groups).  The table goes under ``spark.checkpoint.dir``, which a
    cluster points at shared storage.
    """
    prepare(spark)
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    # With the schema given, a table without rows (and so without files) reads as well.
    return spark.read.schema(df.schema).parquet(path)


def staged_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest capture of every URL, staged once and partitioned by page type."""
    return stage(spark, latest(spark, root), "latest-captures")
