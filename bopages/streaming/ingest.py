"""Continuous versions of the ingest job and of the metrics exporter (Structured Streaming).

The ingest keeps its tables as versions by range of sale numbers: a micro-batch reads and writes only the ranges it
touches, and what it changed appears with one commit.  The exporter leaves duplicates and window counters to Spark's
state store, so no outcome is read twice.  Both go on where they stopped if they are given the same ``work_dir``; it lies
under ``spark.checkpoint.dir`` by default.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bopages.functions import detect as D
from bopages.functions import fingerprint as FP
from bopages.functions import gate as G
from bopages.functions import urls as U
from bopages.operators import captures as C
from bopages.plans import children as K
from bopages.plans import common
from bopages.plans import documents as DOC
from bopages.plans import ingest as ING
from bopages.plans import store as S
from bopages.session import checkpoint_dir
from bopages.sources.tables import read_stream, schema
from bopages.sources.versions import VersionedTables


def _work_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    if work_dir:
        return work_dir.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _drain(stream: DataFrame, process, base: str, mode: str = "append") -> None:
    """Process all that has arrived since the last stop."""
    writer = stream.writeStream.foreachBatch(process).outputMode(mode).option("checkpointLocation", f"{base}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def capture_facts() -> Column:
    """What the run and page tables tell of a capture; found before secrets are removed from its body.

    Status and gate are those of a sale, so only its main page has them.
    """
    html, code = F.col("html"), F.col("status_code")
    gate, main = G.gate_columns(html), U.is_view(F.col("url"))
    return F.struct(
        F.when(main, DOC.run_status(code, F.col("final_url"), D.is_popup(html))).alias("status"),
        F.when(main, gate["passed"]).alias("passed"),
        F.when(main, gate["reason"]).alias("reason"),
        FP.html_hash(html).alias("html_hash"),
        FP.content_length(html).alias("content_length"),
        S.page_fetch_error(code, html).alias("fetch_error"),
    )


class IngestStream:
    """Run the ingest over a capture stream; ``run()`` drains it and returns the final run table.

    Tables ``runs``, ``stored_pages`` and ``progress`` start as they are under ``root``.  ``extract`` makes the child tables
    of some pages; a sale for which it fails goes to the spool, keeps its old rows and is ``failed`` in ``progress``.
    """

    def __init__(self, spark: SparkSession, root: str, work_dir: str | None = None, files_per_trigger: int | None = None,
                 children: list[str] | None = None, extract=K.extract_tables):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = _work_dir(spark, "incremental-ingest", work_dir)
        self.files_per_trigger = files_per_trigger
        self.extract = partial(extract, tables={name: ING.CHILDREN[name] for name in children or ING.CHILDREN})
        self.tables = VersionedTables(spark, f"{self.base}/tables")

    def _start(self) -> None:
        if self.tables.last_commit()["version"]:
            return
        columns = {"runs": ING.RUN_COLUMNS, "stored_pages": S.PAGE_COLUMNS, "progress": ["nr", "status", "fetched_at", "error"]}
        stored = {name: common.table(self.spark, self.root, name).select(*wanted) for name, wanted in columns.items()}
        self.tables.replace({name: (rows, rows.select("nr")) for name, rows in stored.items()}, "start")

    def _sale_tables(self, pages: DataFrame, failed: list[int]) -> dict[str, tuple[DataFrame, DataFrame]]:
        """Run, page and progress rows of the sales that have a main page."""
        now = dt.datetime.now(dt.timezone.utc)
        views = pages.filter(U.is_view(F.col("url"))).select("nr", "run_id", "fetched_at", "status_code", "facts.*")
        ok = F.col("status") == "ok"
        views = views.withColumns({"gate_passed": F.when(ok, F.col("passed")), "gate_reason": F.when(ok, F.col("reason"))})
        views = common.stage(self.spark, views, "batch-sales", partition_by=None)
        ranges = self.tables.ranges(views)
        bad = F.col("nr").isin(failed)
        written = views.filter(~bad)

        runs = ING.fresh_run_rows(self.tables.read("runs", ranges), written, now)
        gated = written.filter("status_code = 200 and passed").select("nr")
        rows = pages.filter(U.is_page(F.col("url"))).join(gated, "nr", "left_semi")
        rows = rows.select("*", "facts.*", F.lit(now).alias("stored_at")).select(*S.PAGE_COLUMNS)

        status = F.when(~bad & F.col("status").isin("ok", "not_found"), F.col("status")).otherwise("failed")
        marks = views.select("nr", status.alias("status"), F.col("fetched_at").alias("ts"), F.lit(None).cast("int").alias("status_code"))
        stored = self.tables.read("progress", ranges).join(views.select("nr"), "nr", "left_semi")
        return {"runs": (runs, written), "stored_pages": (rows, written), "progress": (S.progress_merge(stored, marks), views)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        if self.tables.last_commit()["batch"] != name:  # else it stopped after the commit
            K.ingest_children(self.tables, C.by_sale(batch).withColumn("facts", capture_facts()), name, self.extract, self._sale_tables)

    def run(self) -> DataFrame:
        self._start()
        _drain(read_stream(self.spark, self.root, "captures", self.files_per_trigger), self.process, self.base)
        return self.tables.read("runs")


def incremental_ingest(spark: SparkSession, root: str, work_dir: str | None = None, children: list[str] | None = None) -> DataFrame:
    """The run table after streaming every capture of ``root`` through the ingest job.

    ``children`` names the child tables to keep; by default all are.
    """
    common.prepare(spark)
    return IngestStream(spark, root, work_dir, children=children).run()


# --- metrics --------------------------------------------------------------------------------------

COUNTERS = ["processed", "ok", "failed", "gate_false", "error_403", "error_429"]


def window_counts(outcomes: DataFrame, seconds: int = 30) -> DataFrame:
    """Counters of each run and window that holds outcomes of it; copies count once.  Works on tables and streams."""
    done = F.col("status").isin("ok", "not_found")
    counts = outcomes.dropDuplicates().groupBy("run_id", F.window("ts", f"{seconds} seconds")).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(done).alias("ok"),
        F.count_if(~done).alias("failed"),
        F.count_if(~F.col("gate_passed")).alias("gate_false"),
        F.count_if(F.col("status_code") == 403).alias("error_403"),
        F.count_if(F.col("status_code") == 429).alias("error_429"),
        F.min("ts").alias("first_ts"),
    )
    return counts.select("run_id", F.col("window.end").alias("window_end"), *COUNTERS, "first_ts")


def cumulative(windows: DataFrame) -> DataFrame:
    """Snapshots of each run at the end of its windows, from their counters."""
    w = Window.partitionBy("run_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = windows.select(
        "run_id", "window_end", *[F.sum(c).over(w).alias(c) for c in COUNTERS],
        F.min("first_ts").over(Window.partitionBy("run_id")).alias("_t0"),
    )
    elapsed = (F.unix_micros("window_end") - F.unix_micros("_t0")) / F.lit(1e6)
    return rows.select(
        "run_id", "window_end", *COUNTERS,
        F.bround(F.col("processed") / elapsed, 2).alias("rps"),
        F.bround(elapsed / F.col("processed"), 3).alias("avg_time_per_nr"),
    )


def metrics_snapshots(outcomes: DataFrame, seconds: int = 30) -> DataFrame:
    """Cumulative counters of each run at the end of every 30-second window holding its outcomes."""
    return cumulative(window_counts(outcomes, seconds))


def newest(rows: DataFrame) -> DataFrame:
    """Of rows appended by micro-batches (column ``batch``), the newest of each run and window."""
    values = [c for c in rows.columns if c not in ("run_id", "window_end", "batch")]
    return rows.groupBy("run_id", "window_end").agg(F.max_by(F.struct(*values), "batch").alias("w")).select("run_id", "window_end", "w.*")


class MetricsStream:
    """Stream outcomes into per-run 30-second snapshots; ``run()`` drains it and returns them.

    Each micro-batch appends the counters of the windows it changed (folder ``windows``), then the snapshots of their runs
    (folder ``metrics``, the sink).  A late outcome changes all later snapshots of its run, so the newest batch counts.
    A batch that is repeated after a stop appends the same rows once more, which changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, work_dir: str | None = None, files_per_trigger: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = _work_dir(spark, "metrics-stream", work_dir)
        self.files_per_trigger = files_per_trigger
        empty = window_counts(spark.createDataFrame([], schema("outcomes")))
        self.schemas = {"windows": empty.schema, "metrics": cumulative(empty).schema}

    def _append(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.base}/{name}/batch={batch_id}")

    def read(self, name: str) -> DataFrame:
        """Newest rows of ``windows`` or ``metrics``."""
        columns = StructType([*self.schemas[name].fields, StructField("batch", LongType())])
        return newest(self.spark.read.schema(columns).parquet(f"{self.base}/{name}"))

    def process(self, changed: DataFrame, batch_id: int) -> None:
        self._append(changed, "windows", batch_id)
        runs = self.spark.read.parquet(f"{self.base}/windows/batch={batch_id}").select("run_id").distinct()
        self._append(cumulative(self.read("windows").join(runs, "run_id", "left_semi")), "metrics", batch_id)

    def run(self) -> DataFrame:
        self._append(self.spark.createDataFrame([], self.schemas["metrics"]), "metrics", -1)  # so that there is a table before any outcome
        _drain(window_counts(read_stream(self.spark, self.root, "outcomes", self.files_per_trigger)), self.process, self.base, "update")
        return self.read("metrics")


def metrics_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-run snapshots every 30 seconds of event time, from the outcome stream."""
    common.prepare(spark)
    return MetricsStream(spark, root, work_dir).run()
