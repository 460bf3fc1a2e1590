"""Spooled records back into the stored tables after an outage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bopages.plans import common, review, spool
from bopages.plans import store as S
from bopages.plans.ingest import RUN_COLUMNS, stored_rows
from bopages.plans.pages import expected_pages
from bopages.sources.versions import VersionedTables


def recover_spool(tables: VersionedTables, lines: DataFrame, batch: str) -> DataFrame:
    """Merge spooled ``lines`` (batch_id, line_no, line) into ``runs``, ``stored_pages`` and ``progress``.

    Only records later than the stored row of their sale count.  All three tables change with one commit.  Lines are
    noted as recovered after it (folder ``recovered``) and left out from then on, so a stop in between only repeats the
    merge, which changes nothing.  Gives the lines and skipped lines of each spooled batch.
    """
    spark = tables.spark
    lines = lines.withColumn("key", F.sha2(F.concat_ws("\n", "batch_id", "line"), 256))
    noted = stored_rows(spark, f"{tables.path}/recovered")
    if noted is not None:
        lines = lines.join(noted, "key", "left_anti")
    lines = common.stage(spark, lines, "spooled-lines", partition_by=None)

    records = common.stage(spark, review.newest_records(lines), "spooled-records", partition_by=None)
    ranges = tables.ranges(records)
    stored = tables.read("runs", ranges)
    won = review.recovered_runs(stored, records).filter("recovered").join(records.select("nr", "raw"), "nr")
    won = common.stage(spark, won, "recovered-sales", partition_by=None)

    now = F.lit(dt.datetime.now(dt.timezone.utc))
    none = F.lit(None).cast("string")
    runs = won.join(stored.select("nr", "created_at"), "nr", "left")
    runs = runs.withColumns({"run_id": none, "created_at": F.coalesce("created_at", now), "updated_at": now}).select(*RUN_COLUMNS)

    held = won.filter("gate_passed").select("nr", F.explode(F.from_json("raw", "map<string,struct<status:int>>")).alias("page_type", "page"))
    pages = expected_pages(won).join(held, ["nr", "page_type"]).withColumn("status_code", F.col("page.status"))
    unknown = {name: F.lit(None).cast(kind) for name, kind in (("run_id", "string"), ("final_url", "string"), ("html_hash", "string"), ("content_length", "int"))}
    error = S.page_fetch_error(F.col("status_code"), F.lit("a body, which the spool doesn't keep"))
    pages = pages.withColumns(unknown | {"fetch_error": error, "stored_at": now}).select(*S.PAGE_COLUMNS)

    marks = won.select("nr", F.when(F.col("status").isin("ok", "not_found"), F.col("status")).otherwise("failed").alias("status"), F.coalesce("started_at", now).alias("ts"), F.lit(None).cast("int").alias("status_code"))
    progress = S.progress_merge(tables.read("progress", ranges).join(won.select("nr"), "nr", "left_semi"), marks)
    tables.replace({"runs": (runs, won), "stored_pages": (pages, won), "progress": (progress, won)}, batch)
    lines.select("key").distinct().write.mode("append").parquet(f"{tables.path}/recovered")
    return spool.skipped_lines(spool.parse_lines(lines))
