"""Steps shared by the corpus operators: staging, size-checked broadcasts and bounded bit filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.session import staged as stage

#: Rows a side may have to be broadcast (about 16 bytes each once hashed); beyond it Spark shuffles both sides.
BROADCAST_ROWS = 2_000_000
#: Bits of a filter that is sent to every task, whatever the number of keys behind it.
FILTER_BITS = 1 << 24


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """The named text table; Arrow batches stay short, since one text can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{root}/{name}.parquet")


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else unchanged (Spark then shuffles)."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bit_filter(df: DataFrame, key: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit per hash slot, set where some row's ``key`` (a long) falls.

    Its size is fixed, so it can be sent to every task.  A clear bit proves that a key is absent; a
    set bit proves nothing, so an exact join must follow.
    """
    slot = F.pmod(key, F.lit(bits))
    words = (
        df.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 5).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("mask"))
        .toArrow()
    )
    out = np.zeros(bits // 32, dtype=np.uint32)
    out[words["word"].to_numpy()] = words["mask"].to_numpy().astype(np.uint32)
    return out


def in_filter(filter_words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True where the filter may hold the key (int64 or uint64 array); its size must be a power of two."""
    slot = keys.view(np.uint64) & np.uint64(filter_words.size * 32 - 1)
    return (filter_words[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & 1 == 1


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without the rows whose doc_id is in ``ids`` (one column); rows without doc_id stay."""
    ids = stage(ids.toDF("doc_id").distinct(), "left-out")
    return documents.join(sized(ids), "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns])
