"""Near-duplicate documents by MinHash with tensored banding, confirmed on their full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import bit_filter, in_filter, read_documents, sized, stage, without
from bopages.operators.components import connected_components

#: Words of a shingle.
SHINGLE = 5
#: Documents are linked from this percentage of common shingles on.
SIMILARITY = 75
#: Key collections on either side. Each pair of one left and one right key names a table, so 2 x 10 keys
#: (40 minhashes) give 100 tables of four minhashes, for which 400 minhashes would be needed otherwise.
#: Two documents of similarity 0.75 miss every table with a chance of 1 in 2,000, those of 0.85 in 200,000.
SIDE = 10
#: Rows up to which all pairs of a slot are proposed.
SMALL = 8
#: Hubs of a larger slot: those of its documents that meet most others in all their slots. Copies with changes differ
#: from each other more than from their common origin, so a hub is a partner that most are similar enough to.
HUBS = 2
#: Tables in which hubs are looked for: those that use each key once. In the others a document meets mostly the same hubs
#: again. Whom no hub reaches is found when large slots are searched in full, and that goes through all tables.
HUB_TABLES = slice(None, None, SIDE + 1)
#: Minhashes in each key.
PARTS = 2
#: Counters by which shingles are ordered from rare to frequent; their number is fixed, so all tasks get them.
COUNTERS = 1 << 20
#: Tasks over which the documents that share a frequent shingle are spread.
SALTS = 8

_RANDOM = np.random.default_rng(7).integers(1, 2**63, (2, 2 * SIDE * PARTS), dtype=np.uint64)
_MULTIPLIERS, _MASKS = _RANDOM[0] | np.uint64(1), _RANDOM[1]


def shingle_sets(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the bounds of each text's share."""
    words = T.words(texts, T.NOT_SPACE)
    n_words = np.diff(words.bounds)
    counts = np.where(n_words >= SHINGLE, n_words - SHINGLE + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(bounds[-1], dtype=np.uint64)
    runs = T.sequences(words.hashes, SHINGLE)
    out[np.repeat(n_words >= SHINGLE, counts)] = runs[T.inside_texts(words.bounds, SHINGLE, len(runs))]
    for n in range(1, SHINGLE):  # a shorter text is one shingle
        short = np.flatnonzero(n_words == n)
        if len(short):
            out[bounds[short]] = T.sequences(words.hashes, n)[words.bounds[short]]
    for a, b in zip(bounds[:-1], bounds[1:]):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][counts > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The left and right keys of each non-empty set, one row for each set."""
    least = np.empty((len(starts), len(_MASKS)), dtype=np.uint64)
    for k, (factor, mask) in enumerate(zip(_MULTIPLIERS, _MASKS)):
        least[:, k] = np.minimum.reduceat((sets ^ mask) * factor, starts)
    keys = np.arange(2 * SIDE, dtype=np.uint64)
    for part in range(PARTS):
        keys = T.mix(keys + least[:, part::PARTS])
    return keys


def _long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in T.chunks(batch["text"]):
            sets, bounds = shingle_sets(texts)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            found = np.zeros((2, len(texts)), dtype=np.uint64)
            keys = np.zeros((len(full), 2 * SIDE), dtype=np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                found[0, full], found[1, full] = _set_names(sets, starts)
                keys = _keys(sets, starts)
            each = np.zeros(len(texts) + 1, dtype=np.int64)
            each[1:] = np.cumsum(sizes > 0) * 2 * SIDE
            yield pa.record_batch(
                [batch["doc_id"][texts.first : texts.first + len(texts)], pa.array(sizes, pa.int64()), *map(pa.array, found.view(np.int64)), _long_lists(keys.ravel(), each)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )


def _slots(keys: np.ndarray) -> np.ndarray:
    """The slot of each document in each table, from keys (document, side, key)."""
    order = np.arange(SIDE, dtype=np.uint64)
    return T.mix(keys[:, 0, :, None] * np.uint64(3) + (keys[:, 1, None, :] ^ (order[:, None] * np.uint64(SIDE) + order)))


def _some_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time, since each has many slots, with their keys (document, side, key)."""
    for whole in batches:
        for first in range(0, len(whole), 500):
            batch = whole.slice(first, 500)
            yield batch, batch["keys"].flatten().to_numpy().view(np.uint64).reshape(len(batch), 2, SIDE)


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (slot, near, id) for each document and table; ``near`` sorts like documents of a slot together."""
    for batch, keys in _some_keys(batches):
        slots = _slots(keys)
        near = np.zeros_like(slots)
        for step in range(1, 5):  # 16 bits each of the next four keys on the left
            near = (near << np.uint64(16)) | (np.roll(keys[:, 0, :, None], -step, axis=1) >> np.uint64(48))
        yield pa.record_batch(
            [pa.array(slots.ravel().view(np.int64)), pa.array(near.ravel().view(np.int64)), pa.array(np.repeat(batch["id"].to_numpy(), SIDE * SIDE))],
            names=["slot", "near", "id"],
        )


def _crowded(large: np.ndarray, tables: slice = slice(None)):
    """A row (slot, id, of) for each document and large slot of some tables; ``large`` is the filter over these slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, keys in _some_keys(batches):
            slots = _slots(keys).reshape(len(batch), -1)[:, tables]
            row, table = np.nonzero(in_filter(large, slots.ravel()).reshape(slots.shape))
            yield pa.record_batch([pa.array(slots[row, table].view(np.int64)), *(batch[c].take(pa.array(row)) for c in ("id", "of"))], names=["slot", "id", "of"])

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Who meets whom in sorted slots: rows (slot, a, b, size).

    A slot of up to ``SMALL`` rows gives all its pairs, without slot and size.  A larger one gives each row
    and its neighbour as a pair, and each row alone (b null) with the slot and its size.
    """
    slots, ids, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def found(slots: np.ndarray, ids: np.ndarray, crowded: int | None) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]]))
        lengths = np.diff(starts, append=len(slots))
        size = np.repeat(lengths, lengths)
        large = (size > SMALL) | (slots == crowded if crowded is not None else False)
        left, right = [], []
        for step in range(1, SMALL):
            pair = np.flatnonzero((slots[step:] == slots[:-step]) & (~large[step:] | (step == 1)))
            left.append(ids[pair])
            right.append(ids[pair + step])
        left, right = np.concatenate(left), np.concatenate(right)
        n, alone = len(left), np.flatnonzero(large)
        none = np.concatenate([np.ones(n, bool), np.zeros(len(alone), bool)])
        columns = [
            pa.array(np.concatenate([left, slots[alone]]), mask=none),
            pa.array(np.concatenate([np.minimum(left, right), ids[alone]])),
            pa.array(np.concatenate([np.maximum(left, right), ids[alone]]), mask=~none),
            pa.array(np.concatenate([left, size[alone]]), mask=none),
        ]
        return pa.record_batch(columns, names=["slot", "a", "b", "size"])

    for batch in batches:
        slots, ids = np.concatenate([slots, batch["slot"].to_numpy()]), np.concatenate([ids, batch["id"].to_numpy()])
        if not len(slots):
            continue
        cut = int(np.searchsorted(slots, slots[-1]))  # the last slot may go on in the next batch
        if len(slots) - cut > SMALL or slots[-1] == crowded:
            last, cut = int(slots[-1]), len(slots)
        else:
            last = None
        if cut:
            yield found(slots[:cut], ids[:cut], crowded)
        slots, ids, crowded = slots[cut:], ids[cut:], last if last is not None else crowded
    if len(slots):
        yield found(slots, ids, crowded)


def _with_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of each row with the first ones of its slot; rows come sorted by slot."""
    slots, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        known = len(slots)  # hubs of the slot in which the last batch ended
        slots, ids = np.concatenate([slots, batch["slot"].to_numpy()]), np.concatenate([ids, batch["id"].to_numpy()])
        if not len(slots):
            continue
        starts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]]))
        first, row = np.repeat(starts, np.diff(starts, append=len(slots))), np.arange(len(slots))
        for place in range(HUBS):
            new = np.flatnonzero((first + place < row) & (row >= known))
            hub = ids[first[new] + place]
            yield pa.record_batch([pa.array(np.minimum(ids[new], hub)), pa.array(np.maximum(ids[new], hub))], names=["a", "b"])
        slots, ids = slots[starts[-1] :][:HUBS], ids[starts[-1] :][:HUBS]


def _set_names(sets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each non-empty set, whatever the order of its shingles."""
    return np.add.reduceat(T.mix(sets + np.uint64(1)), starts), np.bitwise_xor.reduceat(T.mix(sets + np.uint64(2)), starts)


def _sets_of(wanted: np.ndarray):
    """Shingle sets of the documents that ``wanted`` may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy()
            batch = batch.filter(pa.array(in_filter(wanted, ids)))
            for texts in T.chunks(batch["text"]):
                sets, bounds = shingle_sets(texts)
                full = np.flatnonzero(np.diff(bounds))
                if len(full):
                    names = _set_names(sets, bounds[:-1][full])[0]
                    yield pa.record_batch([pa.array(names.view(np.int64)), _long_lists(sets, np.append(bounds[:-1][full], len(sets)))], names=["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * common >= SIMILARITY * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(counter, n) of the shingles in each batch."""
    for batch in batches:
        counters, n = np.unique(batch["shingles"].flatten().to_numpy() & (COUNTERS - 1), return_counts=True)
        yield pa.record_batch([pa.array(counters), pa.array(n)], names=["counter", "n"])


def _rarest(counts: np.ndarray):
    """A row for each of a document's rarest shingles, as many as no similar document can lack all of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = batch["shingles"].flatten().to_numpy(), batch["shingles"].value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), sizes)
            shingles = shingles[np.lexsort((shingles, counts[shingles & (COUNTERS - 1)], row))]
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(100 * (sizes[row] - place) >= SIMILARITY * sizes[row])
            of = pa.array(row[kept])
            columns = [pa.array(shingles[kept]), *(batch[c].take(of) for c in ("id", "of", "outside")), pa.array(sizes[row[kept]]), pa.array(place[kept])]
            yield pa.record_batch(columns, names=["shingle", "id", "of", "outside", "size", "place"])

    return run


def _crowd_pairs(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of large slots that may be similar and would still join two groups.

    ``crowds`` has (slot, id, of), ``of`` being the document's group.  Of two such documents one at least is outside the
    largest group of their slot; those are matched with everyone.  With shingles in one order for all, rare ones first,
    similar sets share one among the first that exceed what they must have in common, so no pair is missed.
    """
    largest = crowds.groupBy("slot", "of").count().groupBy("slot").agg(F.max(F.struct("count", "of")).alias("largest"), F.count("*").alias("groups"))
    members = crowds.join(largest.filter("groups > 1").select("slot", F.col("largest.of").alias("largest")), "slot")
    members = members.groupBy("id", "of").agg(F.max(F.col("of") != F.col("largest")).alias("outside"))
    members = stage(members.join(sets, "id"), "crowd-members")

    counts = np.zeros(COUNTERS, dtype=np.int64)
    found = members.select("shingles").mapInArrow(_counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    rare = members.mapInArrow(_rarest(counts), "shingle long, id long, of long, outside boolean, size long, place long")
    rare = stage(rare, "rare-shingles")

    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    one = rare.filter("outside").select("shingle", salt.alias("salt"), *(F.col(c).alias(f"{c}_a") for c in ("id", "of", "size", "place")))
    other = rare.withColumn("salt", F.pmod("id", F.lit(SALTS)).cast("int"))
    # Shingles that sets of these sizes have in common if they are similar, times a constant.
    common, scale = SIMILARITY * (F.col("size_a") + F.col("size")), 100 + SIMILARITY
    similar = (scale * (F.col("size_a") - F.col("place_a")) >= common) & (scale * (F.col("size") - F.col("place")) >= common)
    pairs = one.join(other, ["shingle", "salt"]).filter((F.col("of_a") != F.col("of")) & similar)
    return pairs.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id long, text string).

    Documents are linked if 75 % of the distinct five-word shingles that either has are common to both;
    a component is named after its least doc_id, whose document is kept.  Copies are first reduced to one
    document for each distinct set, tables of minhash keys then propose pairs, and full sets confirm them.
    First each document is confirmed against its most frequent partner, then all proposals are that could
    still join two groups.  A large slot first proposes a few partners for each document; those that this
    leaves outside the slot's largest group are then matched with all others by their rarest shingles.

    A text without words (or null) has no shingles, is linked with nothing and is kept.  A row without
    doc_id cannot be named in a component: its component_id is null and it is kept.  Rows that repeat a
    doc_id count as one document with several texts.  An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    about = stage(
        texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "shingle-keys"
    )
    named = about.filter("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n"), F.first("keys").alias("keys"))
    classes = stage(classes, "distinct-sets")
    copies = named.join(classes.filter("n > 1").select("set_a", "set_b", "lead"), ["set_a", "set_b"]).select("doc_id", "lead")

    # From here on a distinct set stands for all its documents and is named by its first hash.
    slots = classes.select(F.col("set_a").alias("id"), "keys").mapInArrow(_tables, "slot long, near long, id long")
    slots = slots.repartition("slot").sortWithinPartitions("slot", "near")
    meetings = stage(slots.mapInArrow(_meetings, "slot long, a long, b long, size long"), "meetings")
    # Documents of large slots, with the number of others they meet there; their slots are then dealt again by rank.
    alone = meetings.filter("b is null")
    crowd = alone.groupBy(F.col("a").alias("id")).agg(F.sum("size").alias("rank")).join(classes.select(F.col("set_a").alias("id"), "keys"), "id")
    crowd, large = stage(crowd, "crowd"), bit_filter(alone.select("slot").distinct(), F.col("slot"))
    ranked = crowd.select("id", "keys", F.col("rank").alias("of")).mapInArrow(_crowded(large, HUB_TABLES), "slot long, id long, of long")
    hubs = ranked.repartition("slot").sortWithinPartitions("slot", F.desc("of"), "id").mapInArrow(_with_hubs, "a long, b long")
    pairs = meetings.filter("b is not null").select("a", "b").union(hubs)
    pairs = stage(pairs.groupBy("a", "b").agg(F.count("*").alias("votes")), "pairs")

    suspects = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    leads = classes.select(F.col("set_a").alias("id"), "lead")
    suspects = stage(suspects.join(leads, "id"), "suspects")
    sets = texts.mapInArrow(_sets_of(bit_filter(suspects, F.col("lead"))), "id long, shingles array<long>")
    sets = stage(sets.join(suspects, "id", "left_semi").groupBy("id").agg(F.first("shingles").alias("shingles")), "sets")

    # The most frequent proposal of each document comes first; most documents need no other.
    either = pairs.select(F.col("a").alias("id"), F.col("b").alias("of"), "votes").union(pairs.select("b", "a", "votes"))
    first = either.groupBy("id").agg(F.max(F.struct("votes", "of")).alias("best")).select("id", "best.of")
    first = first.select(F.least("id", "of").alias("a"), F.greatest("id", "of").alias("b")).distinct()
    linked = stage(_confirmed(first, sets), "links")
    group = connected_components(linked.toDF("u", "v")).toDF("id", "of")
    rest = pairs.join(first, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        rest = rest.join(group.select(F.col("id").alias(end), F.col("of").alias(f"group_{end}")), end, "left")
    rest = rest.filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    linked = stage(linked.union(_confirmed(rest, sets)), "links")
    group = connected_components(linked.toDF("u", "v")).toDF("id", "of")
    crowds = crowd.join(group, "id", "left").select("id", "keys", F.coalesce("of", "id").alias("of")).mapInArrow(_crowded(large), "slot long, id long, of long")
    links = linked.union(_confirmed(_crowd_pairs(stage(crowds, "crowd-groups"), sets), sets))
    for end in ("a", "b"):
        links = links.join(leads.select(F.col("id").alias(end), F.col("lead").alias(f"lead_{end}")), end)

    groups = connected_components(copies.union(links.select("lead_a", "lead_b")).toDF("u", "v"))
    component = F.coalesce("component", "doc_id")
    return (
        about.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, that with the least doc_id."""
    found = stage(near_duplicates(documents), "near-duplicates")
    kept = without(documents, found.filter("not kept").select("doc_id"))
    again = found.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = kept.join(sized(stage(again, "repeated-ids")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(kept, again).union(repeated.select(*[f"`{c}`" for c in documents.columns]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicates(read_documents(spark, root))
