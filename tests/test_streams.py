"""Streams: late and repeated rows, stops, failing sales and secrets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from bopages.plans import common
from bopages.sources.tables import schema
from bopages.streaming import ingest as streaming


def values(rows):
    return sorted(map(repr, rows.select(*sorted(rows.columns)).collect()))


def test_metrics_go_on_after_a_stop_and_take_late_outcomes(spark, data_dir, tmp_path):
    outcomes = common.table(spark, f"{data_dir}/odd", "outcomes")
    landing, work = f"{tmp_path}/outcomes.parquet", f"{tmp_path}/work"
    part = F.pmod(F.xxhash64("nr", "ts"), F.lit(3))  # every run has late outcomes in every part
    for k in (0, 1):
        outcomes.filter(part == k).coalesce(1).write.mode("append").parquet(landing)
    streaming.metrics_stream(spark, str(tmp_path), work)
    # The last file repeats what the first one had.
    outcomes.filter(part != 1).coalesce(1).write.mode("append").parquet(landing)
    found = streaming.metrics_stream(spark, str(tmp_path), work)
    assert values(found) == values(streaming.metrics_snapshots(outcomes))
    sink = spark.read.parquet(f"{work}/metrics")
    assert sink.filter("batch >= 0").select("batch").distinct().count() == 3
    # A micro-batch that is repeated after a stop appends the same rows again.
    stream = streaming.MetricsStream(spark, str(tmp_path), work)
    stream.process(spark.read.parquet(f"{work}/windows/batch=2"), 2)
    assert values(stream.read("metrics")) == values(found)


def test_many_files_make_few_micro_batches(spark, tmp_path):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"run{k % 3}", k, start + dt.timedelta(seconds=7 * k), "ok" if k % 4 else "error", 200, True) for k in range(90)]
    outcomes = spark.createDataFrame(rows, schema("outcomes"))
    outcomes.repartition(9).write.parquet(f"{tmp_path}/outcomes.parquet")
    found = streaming.metrics_stream(spark, str(tmp_path), f"{tmp_path}/work")
    assert values(found) == values(streaming.metrics_snapshots(outcomes))
    sink = spark.read.parquet(f"{tmp_path}/work/metrics")
    assert sink.filter("batch >= 0").select("batch").distinct().count() == 2
