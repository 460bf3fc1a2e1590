"""Sources and sinks: capture tree, evolving page schema, archive, ingest reruns, error log.

Every page, sale number and run id below is made up for the test.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bopages.plans import common, ingest, logs, pages, store
from bopages.session import checkpoint_dir
from bopages.sources.tables import read_capture_tree


def test_capture_tree(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    for nr, kind, body in [(7, "view", "<h5>Location de véhicule</h5>"), (7, "payment", "<p>pay</p>"), (8, "view", "x")]:
        os.makedirs(f"{root}/{nr}/pages", exist_ok=True)
        with gzip.open(f"{root}/{nr}/pages/{kind}.html.gz", "wt", encoding="utf-8") as fh:
            fh.write(body)
    rows = read_capture_tree(spark, root, run_id="run-test").collect()
    assert sorted((r["nr"], r["url"].rsplit("/", 1)[-1], r["html"]) for r in rows) == [
        (7, "view?nr=7", "<h5>Location de véhicule</h5>"), (7, "viewPayment?nr=7", "<p>pay</p>"), (8, "view?nr=8", "x")]
    assert all(r["status_code"] == 200 and r["run_id"] == "run-test" and r["fetched_at"] is not None for r in rows)


def test_schema_evolution_reads_old_and_new_files(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    old = spark.createDataFrame([(1, "view", "r1")], "nr long, page_type string, run_id string")
    new = spark.createDataFrame([(2, "view", "r2", 10), (3, "payment", "r2", None)],
                                "nr long, page_type string, run_id string, content_length int")
    old.write.parquet(f"{root}/old")
    new.write.parquet(f"{root}/new")
    both = store.read_evolving_pages(spark, [f"{root}/old", f"{root}/new"])
    got = {r["nr"]: r["content_length"] for r in both.collect()}
    assert got == {1: None, 2: 10, 3: None}
    only_old = store.read_evolving_pages(spark, [f"{root}/old"])
    assert only_old.select("content_length").first()[0] is None


def test_html_archive_limits_and_redacts(spark, data_dir):
    rows = pages.archive_rows(common.latest_pages(spark, f"{data_dir}/sf0.001"), max_bytes=5000).collect()
    for r in rows:
        assert r["kept"] == (0 < r["content_length"] <= 5000) or r["content_length"] == 0
        if r["kept"]:
            assert "websocketAuthToken = \"[REDACTED]\"" in r["html_kept"] or "websocketAuthToken" not in r["html_kept"]
            assert "BOSESSID=[REDACTED]" in r["html_kept"] or "BOSESSID=" not in r["html_kept"]
        else:
            assert r["html_kept"] is None
    out = tempfile.mkdtemp(prefix="archive-")
    pages.write_html_archive(pages.html_archive(spark, f"{data_dir}/sf0.001"), f"{out}/a")
    assert any(name.endswith(".gz.parquet") for name in os.listdir(f"{out}/a"))


def test_error_log_append_partitions_by_day(spark, data_dir):
    rows = logs.error_log(spark, f"{data_dir}/odd")
    out = tempfile.mkdtemp(prefix="errors-")
    logs.append_error_log(rows, out)
    logs.append_error_log(rows, out)
    back = spark.read.parquet(out)
    assert back.count() == 2 * rows.count()
    assert all(name.startswith("day=") for name in os.listdir(out) if not name.startswith(("_", ".")))
    assert back.filter(F.col("error_message").rlike("(?i)bearer\\s+[a-z0-9]{8}")).count() == 0


class _StubConf:
    def __init__(self):
        self.values = {}

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _StubContext:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return "set"


class _StubSession:
    """Stands in for a session whose master is a cluster, which a local test cannot start."""

    def __init__(self, master):
        self.conf = _StubConf()
        self.sparkContext = _StubContext(master)


def test_checkpoint_folder_is_never_machine_local_on_a_cluster():
    cluster = _StubSession("spark://cluster-head:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster)
    cluster.conf.set("spark.checkpoint.dir", "hdfs://shared/checkpoints")
    assert checkpoint_dir(cluster) == "hdfs://shared/checkpoints"
    local = _StubSession("local[4]")
    made = checkpoint_dir(local)
    assert os.path.isdir(made) and local.conf.get("spark.checkpoint.dir") == made
