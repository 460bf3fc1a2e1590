"""Placement of documents on training shards by a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm.common import read_documents

#: Shards of a training corpus.
SHARDS = 256
#: Slots of the table, a prime. With 256 slots or more for each shard, shares differ by less than half a percent.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that owns each slot.

    Each shard prefers the slots in an order of its own, a walk through all of them with a step and a start
    drawn from its name.  Shards take turns, and each claims the first slot of its order that is still
    free.  If a shard leaves, its slots are dealt out and few others change hands.
    """
    if not shards or slots <= len(shards):
        raise ValueError("there must be shards, and more slots than shards")
    drawn = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") for name in shards]
    place = [number % slots for number in drawn]
    step = [number // slots % (slots - 1) + 1 for number in drawn]
    owner = [-1] * slots
    for claim in range(slots):
        shard = claim % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def assign_shards(documents: DataFrame, shards: list[str] | None = None, slots: int = SLOTS) -> DataFrame:
    """``documents`` with the columns ``slot`` and ``shard`` (a number), which replace columns of that name.

    The slot comes from a hash of doc_id, so a document keeps its shard between runs and copies of it share
    one; rows without doc_id are placed by their text.  The table of slots has a fixed size and is sent to
    all tasks, so no document moves.  An empty table gives an empty result.
    """
    names = shards or [f"shard-{i:05d}" for i in range(SHARDS)]
    owners = ",".join(map(str, lookup_table(names, slots)))
    table = documents.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "shard"))
    table = table.select("slot", F.col("shard").cast("int").alias("shard"))
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    rows = documents.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in rows.columns], "shard")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole document table with the shard of each document."""
    return assign_shards(read_documents(spark, root))
