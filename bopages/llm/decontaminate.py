"""Documents that hold passages of benchmark items, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import bit_filter, in_filter, read_documents, sized, stage

#: Words of a shared passage from which on a document counts as contaminated.
WINDOW = 10
#: Words of a fingerprint. A window has six of them, and winnowing keeps the one with the least hash.
GRAM = 5


def _winnowed(words: T.Words) -> tuple[np.ndarray, np.ndarray]:
    """(start, kept fingerprint) of each full window; equal windows keep equal fingerprints."""
    grams = T.sequences(words.hashes, GRAM)
    total = max(0, len(words.hashes) - WINDOW + 1)
    least = grams[:total].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[k : k + total], out=least)
    starts = np.flatnonzero(T.inside_texts(words.bounds, WINDOW, total))
    return starts, least[starts]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, gram, window, length) of each window; an item shorter than a window is one of its own length."""
    for batch in batches:
        for texts in T.chunks(batch["text"]):
            words = T.words(texts, T.WORD_BYTES)
            counts = np.diff(words.bounds)
            starts, grams = _winnowed(words)
            found = [(starts, grams, T.sequences(words.hashes, WINDOW)[starts], np.full(len(starts), WINDOW))]
            for n in range(1, WINDOW):
                at = words.bounds[:-1][counts == n]
                whole = T.sequences(words.hashes, n)[at]
                found.append((at, whole, whole, np.full(len(at), n)))
            starts, grams, windows, lengths = map(np.concatenate, zip(*found))
            item = pa.array(np.searchsorted(words.bounds, starts, side="right") - 1 + texts.first)
            yield pa.record_batch(
                [batch["item_id"].take(item), pa.array(grams.view(np.int64)), pa.array(windows.view(np.int64)), pa.array(lengths)],
                names=["item_id", "gram", "window", "length"],
            )


def _document_windows(known: np.ndarray, short: list[int]):
    """A row for each text with the windows whose fingerprint an item may have.

    ``known`` is the filter over the items' fingerprints, ``short`` the lengths of items below a full window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in T.chunks(batch["text"]):
                words = T.words(texts, T.WORD_BYTES)
                starts, grams = _winnowed(words)
                good = in_filter(known, grams)
                starts, grams = starts[good], grams[good]
                found = [(starts, grams, T.sequences(words.hashes, WINDOW)[starts], np.full(len(starts), WINDOW))]
                for n in short:
                    hashes = T.sequences(words.hashes, n)
                    at = np.flatnonzero(T.inside_texts(words.bounds, n, len(hashes)) & in_filter(known, hashes))
                    found.append((at, hashes[at], hashes[at], np.full(len(at), n)))
                starts, grams, windows, lengths = map(np.concatenate, zip(*found))
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                order = np.argsort(text, kind="stable")
                places = pa.StructArray.from_arrays(
                    [pa.array(x[order]) for x in (grams.view(np.int64), windows.view(np.int64), starts - words.bounds[text], lengths)],
                    names=["gram", "window", "start", "length"],
                )
                bounds = pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)), pa.int32())
                place_hash = T.mix(words.hashes + np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.bounds[:-1], np.diff(words.bounds)).astype(np.uint64))
                total = np.concatenate([[np.uint64(0)], np.cumsum(place_hash)])
                yield pa.record_batch(
                    [
                        batch["doc_id"][texts.first : texts.first + len(texts)],
                        pa.array((total[words.bounds[1:]] - total[words.bounds[:-1]]).view(np.int64)),
                        pa.array(np.diff(words.bounds)),
                        pa.ListArray.from_arrays(bounds, places),
                    ],
                    names=["doc_id", "content", "n_words", "places"],
                )

    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in benchmark items: one row for each row of ``documents``.

    Columns: doc_id, n_words, n_hit (words within any shared window), n_items and items_sha256 (the items
    with a shared window, by id), contaminated (n_hit > 0).  A window is ten consecutive words of an item,
    or the whole item if it is shorter.  Every shared window is found: each keeps the least of its
    five-word hashes as fingerprint, on both sides alike; fingerprints are joined, and a hit is extended
    to its window of words.

    Texts that are null or without words have no hits, and such items match nothing.  An item without id
    marks words as hit but isn't counted or named.  Rows that repeat an id keep a result each; an empty
    benchmark leaves every document clean.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = stage(items.mapInArrow(_item_windows, "item_id long, gram long, window long, length long"), "item-windows")
    short = [r["length"] for r in items.filter(F.col("length") < WINDOW).select("length").distinct().collect()]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _document_windows(bit_filter(items, F.col("gram")), sorted(short)),
        "doc_id long, content long, n_words long, places array<struct<gram:long,window:long,start:long,length:long>>",
    )
    texts = stage(texts, "document-windows")

    windows = items.groupBy("gram", "window", "length").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    places = texts.filter(F.size("places") > 0).select("doc_id", "content", F.inline("places"))
    hits = places.join(sized(windows), ["gram", "window", "length"]).groupBy("doc_id", "content").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("words"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["words"],
    )
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("content").alias("hit_content"), covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), names.alias("names"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("content") == F.col("hit_content"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return texts.select("doc_id", "content", "n_words").join(hits, same, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.sha2(F.coalesce("names", F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of the whole document table."""
    return benchmark_overlap(read_documents(spark, root), read_documents(spark, root, "benchmark"))
