"""Ranked lexical search: bit-sliced Bloom signatures bound every document's score, exact scores decide."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import read_documents, sized, stage

#: Best documents that are returned for each item.
BEST = 50
#: Items that are searched for together; more are taken in turns, so what goes to each task stays small.
ITEMS = 500
#: A term is entered at each of these levels that its count in the document reaches.
LEVELS = np.array([1, 2, 3, 4, 6, 10])
#: Bits that each entry sets, and slices for each entry of the fullest document of a block.
HASHES, SLICES = 4, 14
#: Documents of a block at most, and cells (slices times documents) of a block with several documents.
BLOCK, CELLS = 512, 1 << 22


@dataclass
class Items:
    """Terms of some items: those of item ``i`` are ``terms[of[bounds[i]:bounds[i + 1]]]``, with their weights."""

    terms: np.ndarray
    weights: np.ndarray
    of: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Weighted sum over the terms of each item; ``values`` has a row for each term."""
        return np.add.reduceat(values[self.of] * self.weights[self.of][:, None], self.bounds[:-1], axis=0)


def _per_count(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences of a term add, for each unit of its weight, in a document of relative length ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


def _counts(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of all distinct terms of each text, by text and term, and the words of each text."""
    words = T.words(texts, T.WORD_BYTES)
    lengths = np.diff(words.bounds)
    text = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((words.hashes, text))
    text, terms = text[order], words.hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])])) if len(terms) else np.zeros(0, np.int64)
    return text[first], terms[first], np.diff(first, append=len(terms)), lengths


def _slices_of(terms: np.ndarray, level: int, n: int) -> np.ndarray:
    """The slices, of ``n``, where a term is entered at a level; a row for each hash."""
    seeds = np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(len(LEVELS)) + np.uint64(level + 1)
    return (T.mix(terms[None, :] + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of similar size: (ids, lengths, most, slices); a slice has one bit for each document."""
    for batch in batches:
        for texts in T.chunks(batch["text"]):
            text, terms, counts, lengths = _counts(texts)
            ids = batch["doc_id"][texts.first : texts.first + len(texts)]
            entries = np.zeros(len(texts), dtype=np.int64)
            np.add.at(entries, text, np.searchsorted(LEVELS, counts, side="right"))
            most = np.zeros(len(texts), dtype=np.int64)
            np.maximum.at(most, text, counts)
            order = np.argsort(entries, kind="stable")[np.count_nonzero(entries == 0) :]
            at, place = 0, np.full(len(texts), -1)
            while at < len(order):
                end = at + 1
                while end < len(order) and end - at < BLOCK and entries[order[end]] * SLICES * (end + 1 - at) <= CELLS and entries[order[end]] <= 2 * entries[order[at]]:
                    end += 1
                block = order[at:end]
                n = int(entries[block[-1]]) * SLICES
                bits = np.zeros((n, (len(block) + 7) // 8 * 8), dtype=bool)
                place[:] = -1
                place[block] = np.arange(len(block))
                mine = place[text] >= 0
                for level, least in enumerate(LEVELS):
                    entered = mine & (counts >= least)
                    bits[_slices_of(terms[entered], level, n), place[text[entered]][None, :]] = True
                yield pa.record_batch(
                    [
                        pa.array([ids.take(pa.array(block)).to_numpy()]),
                        pa.array([lengths[block]]),
                        pa.array([most[block]]),
                        pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                    ],
                    names=["ids", "lengths", "most", "slices"],
                )
                at = end


def signature_index(documents: DataFrame) -> DataFrame:
    """Bit-sliced Bloom signatures of ``documents`` (doc_id, text), a row for each block of documents.

    Columns: ids, lengths (terms with repeats), most (occurrences of the most frequent term) and slices.  Texts without
    terms (or null) are left out.  The index depends on nothing but the texts, so it can be kept and searched again.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_signatures, "ids array<long>, lengths array<long>, most array<long>, slices binary")


def _bounds(items: Items, block: dict, n_documents: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest score that each document of a block can have for each item, and the documents' ids."""
    ids, lengths, most = (np.array(block[c], dtype=np.int64) for c in ("ids", "lengths", "most"))
    width = (len(ids) + 7) // 8
    slices = np.frombuffer(block["slices"], dtype=np.uint8).reshape(-1, width)
    m = 50 + 50 * lengths * n_documents // n_words
    # A term at one level but not at the next occurs less often than the next level demands.
    highest = [np.minimum(most, above - 1) for above in LEVELS[1:]] + [most]
    out, before = np.zeros((len(items), len(ids))), np.zeros(len(ids), dtype=np.int64)
    for level in range(len(LEVELS)):
        rows = _slices_of(items.terms, level, len(slices))
        held = slices[rows[0]]
        for row in rows[1:]:
            held = held & slices[row]
        value = _per_count(highest[level], m)
        if held.any():
            held = np.unpackbits(held, axis=1)[:, : len(ids)]
            out += items.sums(held) * np.maximum(value - before, 0)
        before = np.maximum(value, before)
    return out.astype(np.int64), ids


def _seeds(items: Items, n_documents: int, n_words: int, each: int):
    """(item, doc_id) of the documents with the highest bounds, a few from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, best_ids = np.zeros((len(items), 0), dtype=np.int64), np.zeros((len(items), 0), dtype=np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                bounds, ids = _bounds(items, block, n_documents, n_words)
                best = np.concatenate([best, bounds], axis=1)
                best_ids = np.concatenate([best_ids, np.broadcast_to(ids, bounds.shape)], axis=1)
                order = np.lexsort((best_ids, -best), axis=1)[:, :each]
                best, best_ids = np.take_along_axis(best, order, 1), np.take_along_axis(best_ids, order, 1)
        item, column = np.nonzero(best)
        yield pa.record_batch([pa.array(item), pa.array(best_ids[item, column])], names=["item", "doc_id"])

    return run


def _possible(items: Items, n_documents: int, n_words: int, least: np.ndarray, last: np.ndarray):
    """(item, doc_id) of all documents whose bound doesn't exclude them: they may beat the ``last`` one with score ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                bounds, ids = _bounds(items, block, n_documents, n_words)
                item, column = np.nonzero((bounds > least[:, None]) | ((bounds == least[:, None]) & (bounds > 0) & (ids <= last[:, None])))
                yield pa.record_batch([pa.array(item), pa.array(ids[column])], names=["item", "doc_id"])

    return run


def _scores(items: Items, n_documents: int, n_words: int):
    """(item, doc_id, score), exactly, of each document for the items that it comes with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(items.terms)
        known = items.terms[order]
        for batch in batches:
            for texts in T.chunks(batch["text"]):
                text, terms, counts, lengths = _counts(texts)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                found = known[at] == terms
                text, counts, at = text[found], counts[found], order[at[found]]
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                for i in range(len(texts)):
                    mine = slice(ends[i], ends[i + 1])
                    value = np.zeros((len(items.terms), 1), dtype=np.int64)
                    value[at[mine], 0] = _per_count(counts[mine], 50 + 50 * int(lengths[i]) * n_documents // n_words)
                    wanted = batch["items"][texts.first + i].values.to_numpy()
                    scores = items.sums(value)[wanted, 0]
                    yield pa.record_batch(
                        [pa.array(wanted), pa.array(np.full(len(wanted), batch["doc_id"][texts.first + i].as_py())), pa.array(scores)], names=["item", "doc_id", "score"]
                    )

    return run


def _frequencies(terms: np.ndarray):
    """(term, documents) of the given sorted terms; under term -1 documents with a term, under -2 all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, n_documents, n_words = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for texts in T.chunks(batch["text"]):
                _, found, _, lengths = _counts(texts)
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                documents += np.bincount(at[terms[at] == found], minlength=len(terms))
                n_documents, n_words = n_documents + np.count_nonzero(lengths), n_words + int(lengths.sum())
        yield pa.record_batch([pa.array(np.arange(-2, len(terms))), pa.array(np.concatenate([[n_words, n_documents], documents]))], names=["term", "n"])

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in T.chunks(batch["text"]):
            text, terms, _, _ = _counts(texts)
            yield pa.record_batch([batch["item_id"].take(pa.array(text + texts.first)), pa.array(terms.view(np.int64))], names=["item_id", "term"])


def _exact(texts: DataFrame, pairs: DataFrame, items: Items, n_documents: int, n_words: int, name: str) -> DataFrame:
    """The best of the proposed (item, doc_id) by their exact scores, with their ``rank``."""
    wanted = stage(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")), name)
    scores = texts.join(sized(wanted), "doc_id").select("doc_id", "text", "items").mapInArrow(_scores(items, n_documents, n_words), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scores.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)


def _search(texts: DataFrame, index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ranked documents for the items of ``wanted`` (item_id, term), which are few enough for every task."""
    rows = wanted.toArrow().combine_chunks()
    names = rows["item_id"].unique()
    item = pc.index_in(rows["item_id"], names).to_numpy()
    order = np.argsort(item, kind="stable")
    terms, of = np.unique(rows["term"].to_numpy()[order].view(np.uint64), return_inverse=True)

    found = texts.select("text").mapInArrow(_frequencies(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 2, dtype=np.int64)
    counts[found["term"].to_numpy() + 2] = found["n"].to_numpy()
    n_words, n_documents = int(counts[0]), int(counts[1])
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in counts[2:]], dtype=np.int64)
    items = Items(terms, weights, of, np.concatenate([[0], np.cumsum(np.bincount(item))]))

    each = 2 * BEST // max(1, index.rdd.getNumPartitions()) + 2
    seeds = index.mapInArrow(_seeds(items, n_documents, n_words, each), "item long, doc_id long")
    lowest = _exact(texts, seeds, items, n_documents, n_words, "seeds").filter(F.col("rank") == BEST).toArrow()
    least, last = np.zeros(len(items), dtype=np.int64), np.full(len(items), np.iinfo(np.int64).max)
    least[lowest["item"].to_numpy()], last[lowest["item"].to_numpy()] = lowest["score"].to_numpy(), lowest["doc_id"].to_numpy()

    possible = index.mapInArrow(_possible(items, n_documents, n_words, least, last), "item long, doc_id long")
    best = _exact(texts, possible, items, n_documents, n_words, "possible")
    named = texts.sparkSession.createDataFrame(pa.table({"item": np.arange(len(names)), "item_id": names}))
    return best.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The 50 documents with the highest scores for each item of ``queries`` (item_id, text): (item_id, rank, doc_id, score).

    A score sums over the item's distinct terms what their occurrences add, less in long documents, times how rare the
    terms are.  Terms are runs of ASCII letters and digits and of characters beyond ASCII; A-Z are lower-cased.
    ``index`` may be a kept ``signature_index`` of the documents.

    The signatures tell how often a term may occur in a document, never too few, so they bound its score.  A few
    promising documents are scored exactly; then all others whose bound reaches the 50th of these are.  So no
    document that belongs among the best is missed.

    Equal scores rank by doc_id.  Texts without terms (or null) are never found, and such items find nothing.  Rows that
    repeat an item_id are one item with the terms of all.  Repeated doc_ids are ranked each; rows without doc_id count in
    the statistics but aren't ranked.  Empty tables give an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = stage(signature_index(texts.filter("doc_id is not null")), "signatures") if index is None else index
    kind = queries.schema["item_id"].dataType.simpleString()
    wanted = stage(queries.select("item_id", "text").mapInArrow(_item_terms, f"item_id {kind}, term long").distinct(), "item-terms")
    # A long list of items is searched for in parts, so that each task gets about ``ITEMS`` of them at once.
    parts = -(-wanted.select("item_id").distinct().count() // ITEMS)
    found = documents.sparkSession.range(0).select(F.lit(None).cast(kind).alias("item_id"), F.lit(0).alias("rank"), F.col("id").alias("doc_id"), F.col("id").alias("score"))
    for part in range(parts):
        some = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        if parts == 1 or some.limit(1).count():
            found = found.union(_search(texts, index, some))
    return found


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(read_documents(spark, root), read_documents(spark, root, "benchmark"))
