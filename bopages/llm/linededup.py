"""Lines that repeat across documents, kept once, with levelled sorted runs of line hashes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm.common import read_documents, sized, stage
from bopages.session import checkpoint_dir

#: Characters from which on a line can be dropped; shorter ones repeat by chance.
MIN_CHARS = 40
#: Documents that hold a line from which on it is dropped.
MIN_DOCUMENTS = 5
#: Runs of one level that are compacted into a run of the next.
FANOUT = 4
#: Batches in which a whole table is added.
BATCHES = 6

_SPACE = b" \t\n\r\x0b\x0c"


def line_key(line: bytes) -> bytes | None:
    """Hash of the line without outer white space and with A-Z lower-cased; None if it is too short to drop."""
    line = line.strip(_SPACE).lower()
    if len(line) < MIN_CHARS or len(line.decode()) < MIN_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            if doc_id is not None and text.is_valid:
                found = {line_key(line) for line in text.as_py().encode().split(b"\n")} - {None}
                keys += found
                ids += [doc_id] * len(found)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])


class LineRuns:
    """Sorted runs of line hashes, in levels like those of a log-structured merge tree.

    A run has a row for each key of its batch: ``documents`` that hold the line, and ``newest``, their
    largest doc_id, if no older run has the key (null otherwise).  ``FANOUT`` runs of a level are compacted
    into one of the next, so their number grows with the logarithm of the batches.  Runs are tables
    bucketed and sorted by key: a batch is merged with them without moving them again.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
        writer.option("path", f"{self.folder}/{name}").saveAsTable(name)
        return self.spark.table(name)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        whole = runs[0]
        for run in runs[1:]:
            run = run.select("key", F.col("newest").alias("newest_too"), F.col("documents").alias("documents_too"))
            more = F.coalesce("documents", F.lit(0)) + F.coalesce("documents_too", F.lit(0))
            whole = whole.join(run.hint("merge"), "key", "full")
            whole = whole.select("key", F.coalesce("newest", "newest_too").alias("newest"), more.alias("documents"))
        return whole

    def add(self, lines: DataFrame) -> None:
        """Add a batch (doc_id, key), whose documents are older than those of all batches before."""
        batch = lines.groupBy("key").agg(F.max("doc_id").alias("newest"), F.count_distinct("doc_id").alias("documents"))
        for run in sum(self.levels, []):
            batch = batch.join(run.select("key", F.lit(True).alias("known")).hint("merge"), "key", "left")
            batch = batch.select("key", F.when(F.col("known").isNull(), F.col("newest")).alias("newest"), "documents")
        self.levels[0].append(self._write(batch))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(self.levels[level])))
                self.levels[level] = []

    def repeated(self, documents: int) -> DataFrame:
        """(key, newest) of the lines that at least so many documents hold."""
        return self._merged(sum(self.levels, [])).filter(F.col("documents") >= documents).select("key", "newest")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, drop in zip(batch["text"], batch["drop"]):
            lines = (text.as_py() or "").split("\n")
            totals.append(len(lines))
            if drop.is_valid:
                known = set(drop.as_py())
                lines = [line for line in lines if line_key(line.encode()) not in known]
            dropped.append(totals[-1] - len(lines))
            texts.append("\n".join(lines))
        yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): each text without the lines that repeat across documents.

    A line of at least 40 characters that at least five documents hold stays only in the one with the
    largest doc_id.  Lines are compared without outer ASCII white space and with A-Z lower-cased.  Documents
    enter the runs from the largest doc_id down, so the batch that adds a key also names its keeper.

    A null or empty text is one empty line.  A row without doc_id keeps all its lines and counts for none.
    Rows that repeat a doc_id count once and lose the same lines.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = texts.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)
    batch = sum((F.col("doc_id") <= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    lines = texts.mapInArrow(_line_keys, "doc_id long, key binary").withColumn("batch", batch)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/lines-{uuid.uuid4().hex}"
    lines.write.partitionBy("batch").parquet(f"{folder}/keys")
    lines = spark.read.schema("doc_id long, key binary, batch int").parquet(f"{folder}/keys")

    runs = LineRuns(spark, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for number in range(len(cuts) + 1):
        runs.add(lines.filter(F.col("batch") == number))
    repeated = stage(runs.repeated(MIN_DOCUMENTS), "repeated-lines")
    drops = lines.join(sized(repeated), "key").filter("doc_id < newest").groupBy("doc_id").agg(F.collect_set("key").alias("drop"))
    return texts.join(drops, "doc_id", "left").mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of every document's remaining text."""
    return drop_repeated_lines(read_documents(spark, root)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
