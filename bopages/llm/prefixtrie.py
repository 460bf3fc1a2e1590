"""Trie of the turns that conversations start with, from fingerprints that compose like the conversations do.

A conversation may be stored as a fork: the first turns of another one, its base, and turns of its own.
Each stored conversation gets one table of running fingerprints.  The fingerprint of any prefix of a fork
follows from two entries of such tables, so forks are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bopages.llm.common import sized, stage

#: Rows of a long conversation that are added up together; their sums are then combined.
BLOCK = 1024
#: Fingerprints are polynomials over the numbers below this prime, so products fit a long.
PRIME = 2**31 - 1
#: Polynomials of a fingerprint; three have 93 bits.
LANES = 3
#: Bits of an exponent that are looked up at once, and how many such steps a turn number may need.
DIGIT, DIGITS = 5, 6
#: Conversations of a node whose ids are joined to one text at most.
IDS = 4096
NO_IDS = sha256(b"").hexdigest()
KEY = ["depth", *(f"print_{lane}" for lane in range(LANES))]


def _power(lane: int, seed: int, exponent: Column, inverse: bool = False) -> Column:
    """The lane's base to the power of ``exponent`` (0 to 2**30 - 1), or of minus ``exponent``."""
    base = int(np.random.default_rng([seed, lane]).integers(2, PRIME - 1))
    base = pow(base, -1, PRIME) if inverse else base
    out = F.lit(1).cast("long")
    for digit in range(DIGITS):
        powers = ",".join(f"{pow(base, value << (DIGIT * digit), PRIME)}L" for value in range(1 << DIGIT))
        place = F.shiftright(exponent, DIGIT * digit).bitwiseAND((1 << DIGIT) - 1).cast("int")
        out = out * F.get(F.expr(f"array({powers})"), place) % PRIME
    return out


def running_sums(rows: DataFrame, key: str, block: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with sums over all rows of the same ``key`` up to each row, itself included.

    Blocks of rows are summed on their own and then combined, so a key may hold any number of rows.  Blocks must
    rise with ``order``.
    """
    part = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("block", block).withColumns({name: F.sum(value).over(part) for name, value in sums.items()})
    # A block's last row holds its whole sum, since no value is negative.
    blocks = within.groupBy(key, "block").agg(*(F.max(name).alias(name) for name in sums))
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col(key).alias("of"), F.col("block").alias("of_block"), *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in sums))
    joined = within.join(blocks, (F.col(key) == F.col("of")) & F.col("block").eqNullSafe(F.col("of_block")))
    return joined.select(*rows.columns, *((F.col(name) + F.col(f"{name}_before")).alias(name) for name in sums))


def _turn_hashes(role: Column, text: Column, seed: int) -> tuple[Column, Column]:
    return F.xxhash64(role, text, F.lit(seed)), F.xxhash64(F.lit(~seed), text, role)


def _stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """(conv_id, place, turn_a, turn_b, bytes, prefix fingerprints) of every stored turn, without its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    a, b = _turn_hashes(role, text, seed)
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), a.alias("turn_a"), b.alias("turn_b"), F.octet_length(text).cast("long").alias("bytes")
    )
    order = [F.col(c).asc_nulls_first() for c in ("turn", "turn_a", "turn_b")]
    rows = running_sums(rows, "conv_id", F.floor(F.col("turn") / BLOCK), order, {"place": F.lit(1).cast("long")}).drop("turn")
    terms = {
        name: F.pmod(F.xxhash64("turn_a", "turn_b", F.lit(lane)), F.lit(PRIME)) * _power(lane, seed, F.col("place")) % PRIME for lane, name in enumerate(KEY[1:])
    }
    rows = rows.select("*", *(term.alias(f"term_{name}") for name, term in terms.items()))
    rows = running_sums(rows, "conv_id", F.floor(F.col("place") / BLOCK), [F.col("place")], {name: F.col(f"term_{name}") for name in terms})
    return rows.withColumns({name: F.col(name) % PRIME for name in terms})


def _paths(stored: DataFrame, forks: DataFrame, seed: int) -> DataFrame:
    """(conv_id, depth, fingerprints, those of the prefix before, turn_a, turn_b, bytes, last) of all prefixes.

    A fork's own turns keep their sum of terms, moved by the power that its head is longer or shorter than what it replaces.
    """
    prints = KEY[1:]
    lengths = stored.groupBy("conv_id").agg(F.max("place").alias("length"))
    # How long each head is, and the fingerprints at the two places where fork and base are cut.
    forks = forks.join(lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length")), "base_id", "left")
    forks = forks.join(lengths, "conv_id", "left")
    head = F.least("head", F.coalesce("base_length", F.lit(0)))
    forks = forks.select("conv_id", "base_id", "head", F.coalesce("length", F.lit(0)).alias("length"), head.alias("kept"))
    for side, of, at in (("base", "base_id", "kept"), ("own", "conv_id", "head")):
        cut = stored.select(F.col("conv_id").alias(of), F.col("place").alias(at), *(F.col(p).alias(f"{side}_{p}") for p in prints))
        forks = forks.join(cut, [of, at], "left").fillna(0, [f"{side}_{p}" for p in prints])
    total = F.col("kept") + F.greatest(F.lit(0), F.col("length") - F.col("head"))
    forks = stage(forks.withColumn("total", total), "forks")

    turn = ["turn_a", "turn_b", "bytes"]
    last = (F.col("depth") == F.col("total")).alias("last")
    before = {p: f"before_{p}" for p in prints}
    heads = stored.withColumnsRenamed({"conv_id": "base_id", "place": "depth"}).join(forks.filter("kept > 0").select("conv_id", "base_id", "kept", "total"), "base_id")
    heads = heads.filter("depth <= kept").select("conv_id", "depth", *prints, *(F.pmod(F.col(p) - F.col(f"term_{p}"), F.lit(PRIME)).alias(before[p]) for p in prints), *turn, last)

    own = stored.join(forks, "conv_id").filter("place > head").withColumn("depth", F.col("place") - F.col("head") + F.col("kept"))
    shift = [_power(lane, seed, F.col("head") - F.col("kept"), inverse=True) for lane in range(LANES)]

    def moved(print_: str, lane: int, value: Column) -> Column:
        suffix = F.pmod(value - F.col(f"own_{print_}"), F.lit(PRIME))
        return (F.col(f"base_{print_}") + suffix * F.when(F.col("head") == F.col("kept"), F.lit(1).cast("long")).otherwise(shift[lane])) % PRIME

    here = [moved(p, lane, F.col(p)).alias(p) for lane, p in enumerate(prints)]
    there = [moved(p, lane, F.col(p) - F.col(f"term_{p}")).alias(before[p]) for lane, p in enumerate(prints)]
    own = own.select("conv_id", "depth", *here, *there, *turn, last)
    nothing = F.lit(0).cast("long")
    root = forks.select("conv_id", nothing.alias("depth"), *(nothing.alias(p) for p in prints), *(nothing.alias(b) for b in before.values()), *(nothing.alias(t) for t in turn), (F.col("total") == 0).alias("last"))
    return root.union(heads).union(own)


def _equal(nodes: DataFrame, turns: DataFrame, repeated: DataFrame, seed: int) -> bool:
    """True if equal fingerprints stand for equal turns throughout.

    Every node must have one parent and one last turn, as hashes; hashes of several stored turns must have one text.
    """
    if nodes.filter("mixed").limit(1).count():
        return False
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    a, b = _turn_hashes(role, text, seed)
    texts = turns.filter("conv_id is not null").select(a.alias("turn_a"), b.alias("turn_b"), role.alias("role"), text.alias("text"))
    texts = texts.join(sized(repeated), ["turn_a", "turn_b"], "left_semi").distinct()
    return not texts.groupBy("turn_a", "turn_b").count().filter("count > 1").limit(1).count()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same key, read as they come."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([*(pa.array([k], pa.int64()) for k in key), pa.array([digest.hexdigest()])], names=[*KEY, "ends_sha256"])

    for batch in batches:
        for *found, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
            if found != key:
                if key is not None:
                    yield row()
                key, digest = found, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if key is not None:
        yield row()


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node; long lists are joined in parts and never held whole."""
    ends = paths.filter("last").groupBy(*KEY, F.floor(F.col("conv_id") / IDS).alias("part"))
    ends = ends.agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ends = ends.repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return ends.mapInArrow(_digests, ", ".join(f"{k} long" for k in KEY) + ", ends_sha256 string")


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns that conversations have.

    ``turns`` (conv_id, turn, role, text) are the stored ones.  ``forks`` (conv_id, base_id, head) has one row for each
    conversation: it consists of the first ``head`` turns of ``base_id`` and of its own turns after its first ``head``.
    A conversation that is no fork has itself as base.

    Columns: conv_id (the least conversation that starts so), depth (turns), parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (bytes of turns that a cache of prefixes saves in the subtree), ends_sha256 (the
    conversations that end here).  The root, depth 0, stands for all.

    Turns follow their number, null first; equal numbers follow a hash of role and text.  Null role or text counts as
    empty.  Rows without conv_id belong to no conversation.  A missing base has no turns.  No forks give an empty result.
    """
    forks = stage(forks.select(*(F.col(c).cast("long").alias(c) for c in ("conv_id", "base_id", "head"))).filter("conv_id is not null"), "fork-list")
    before = [f"before_{p}" for p in KEY[1:]]
    seed, equal = 0, False
    while not equal:  # other random numbers, should two different prefixes ever share a fingerprint
        seed += 1
        stored = stage(_stored_turns(turns, seed), "stored-turns")
        paths = stage(_paths(stored, forks, seed), "paths")
        same = [F.min(c) != F.max(c) for c in (*before, "turn_a", "turn_b")]
        mixed = same[0]
        for other in same[1:]:
            mixed = mixed | other
        nodes = paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), *(F.min(b).alias(b) for b in before), mixed.alias("mixed"))
        nodes = stage(nodes, "nodes")
        repeated = stage(stored.groupBy("turn_a", "turn_b").count().filter("count > 1").select("turn_a", "turn_b"), "repeated-turns")
        equal = _equal(nodes, turns, repeated, seed)

    up = [(F.col("depth") - 1).alias("depth"), *(F.col(b).alias(p) for b, p in zip(before, KEY[1:]))]
    children = nodes.filter("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"])
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    # Nodes named after one conversation follow each other on its path, down to its end.
    nodes = stage(running_sums(nodes.withColumn("saved", saved), "conv_id", F.floor(F.col("depth") / BLOCK), [F.col("depth")], {"saved_down_to": F.col("saved")}), "counted-nodes")
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("own_saved"), F.count_if(F.col("n_children") == 0).alias("own_leaves"))
    # A subtree is made of what its conversations name, but for the nodes above it.
    below = paths.join(own, "conv_id").groupBy(*KEY).agg(F.sum("own_saved").alias("all_saved"), F.sum("own_leaves").alias("n_leaves"))
    parents = nodes.filter("n_children > 0").select(F.col("depth").alias("up"), *(F.col(p).alias(b) for b, p in zip(before, KEY[1:])), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, KEY).join(_ends(paths), KEY, "left").withColumn("up", F.col("depth") - 1).join(parents, ["up", *before], "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("all_saved") - F.col("saved_down_to") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
