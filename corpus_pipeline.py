"""From raw documents to sharded training text: quality, near-duplicates, benchmarks, mixture, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm.common import read_documents, stage, without
from bopages.llm.decontaminate import benchmark_overlap
from bopages.llm.mixing import mixed
from bopages.llm.neardup import one_of_each
from bopages.llm.perplexity import classify_quality
from bopages.llm.sharding import assign_shards


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    judged = classify_quality(docs, read_documents(spark, sf_dir, "labels"))
    return without(docs, judged.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id"))


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def unseen_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = benchmark_overlap(docs, read_documents(spark, sf_dir, "benchmark"))
    return without(docs, found.filter("contaminated").select("doc_id"))


def mixed_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it."""
    return mixed(docs)


def sharded_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the training shard each belongs to."""
    return assign_shards(docs)


#: Each stage works on all that the one before kept, written as Parquet in between.
STAGES = [
    ("quality", good_text),
    ("near-duplicates", distinct_text),
    ("decontamination", unseen_text),
    ("mixture", mixed_text),
    ("shards", sharded_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
