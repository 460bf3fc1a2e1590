"""Spark session defaults shared by the jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages can be large; keep Arrow batches small so a Python worker never holds many of them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
    # JSON objects with a repeated key keep the last value, as JSON readers usually do.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "bopages") -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on (UTC, AQE, Arrow).

    Master and shuffle partitions stay as the cluster or ``spark-submit`` set them unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local_master(spark: SparkSession) -> bool:
    """True when every task runs inside this one process (``local``, ``local[N]``, ``local[*]``)."""
    master = spark.sparkContext.master or ""
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    When the setting is unset, a folder is created only for a local-mode session (tests and
    single-machine runs), where every task shares this machine's disk.  A cluster session
    without the setting is refused: staged tables and stream state written to one machine's
    disk would be lost with that executor, and other executors could not read them.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not is_local_master(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; point it at shared storage (HDFS, S3, ...) "
                "that every executor can read and write"
            )
        current = tempfile.mkdtemp(prefix="bopages-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def at_once(job: Callable, items: Iterable, most: int = 4) -> list:
    """``job`` of every item, in order, some at a time: cores that one Spark job leaves idle work on the next."""
    with ThreadPoolExecutor(most) as pool:
        started = [pool.submit(inheritable_thread_target(job), item) for item in items]
        return [task.result() for task in started]


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back, which cuts the lineage."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
