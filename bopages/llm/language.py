"""Languages of texts and of the spans of mixed ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import read_documents

#: Slots for hashed runs of four bytes, the features of a word.
FEATURES = 1 << 16
#: Texts labelled at once; the search for switches takes a step for each word of the longest.
CHUNK_BYTES = 1 << 22
#: Texts of each language that the model is fitted on, at most; they are drawn by a hash of doc_id.
TEXTS_PER_LANGUAGE = 20_000
#: Natural logarithm of the odds that a change of language within a text costs.
SWITCH = 12.0
#: A language can be written in a script that has at least this share of its words.
SCRIPT_SHARE = 0.01
#: What a word in a script that a language isn't written in costs that language.
WRONG_SCRIPT = 20.0

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[97:123] = _LETTERS[128:] = True
_SCRIPT = np.zeros(256, dtype=np.int64)
for _i, _leads in enumerate(T.SCRIPTS.values()):
    _SCRIPT[_leads] = _i + 1
_N_SCRIPTS = len(T.SCRIPTS) + 1


def _features(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(features, first feature of each word, script of each word, bounds of each text's words).

    A word is a run of letters; its features are the hashed runs of four bytes that begin in it or at the
    space before it.
    """
    spaces = np.arange(len(texts) + 1)
    data = np.full(len(texts.data) + len(texts) + 4, 32, dtype=np.uint32)
    place = np.arange(len(texts.data)) + np.repeat(spaces[1:], np.diff(texts.bounds))
    letters = _LETTERS[texts.data]
    data[place] = np.where(letters, texts.data, 32)
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    codes = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)
    used = np.flatnonzero(inside[1:-2])  # begins in the word or just before it
    bounds = np.searchsorted(starts, texts.bounds + spaces)
    return codes[used].astype(np.int64), np.searchsorted(used, starts - 1), _SCRIPT[data[starts]], bounds


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(column, ""))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, feature, count) over all texts of a task; scripts follow the features."""
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        for texts in T.chunks(_lowered(batch["text"])):
            features, firsts, scripts, bounds = _features(texts)
            ends = np.append(firsts, len(features))[bounds]
            for i, lang in enumerate(batch["lang"][texts.first : texts.first + len(texts)].to_pylist()):
                total = seen.setdefault(lang, np.zeros(FEATURES + _N_SCRIPTS, dtype=np.int64))
                np.add.at(total, features[ends[i] : ends[i + 1]], 1)
                np.add.at(total, FEATURES + scripts[bounds[i] : bounds[i + 1]], 1)
    for lang, total in seen.items():
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "feature", "count"])


class LanguageModel:
    """Scores of words for each language: sums over features of log likelihoods, within the word's script."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        features, scripts = counts[:FEATURES] + 0.5, counts[FEATURES:]
        self.scores = np.log(features / features.sum(axis=0)).astype(np.float32)
        allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        allowed |= ~allowed.any(axis=1, keepdims=True)  # a script that no language has tells nothing
        self.penalty = np.where(allowed, 0, -WRONG_SCRIPT).astype(np.float32)

    def spans(self, texts: T.Texts) -> list[list[tuple[int, int]]]:
        """For each text, runs (language number, words) of the most likely labels under the switching penalty."""
        features, firsts, scripts, bounds = _features(texts)
        if not len(firsts):
            return [[] for _ in range(len(texts))]
        words = np.add.reduceat(self.scores[features], firsts, axis=0).astype(np.float64) + self.penalty[scripts]
        total = np.concatenate([np.zeros((1, words.shape[1])), np.cumsum(words, axis=0)])
        best = (total[bounds[1:]] - total[bounds[:-1]]).argmax(axis=1)

        # One language throughout is certain to be best if no other gains half a switch on any stretch of words.
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        gains = np.cumsum(words - words[np.arange(len(words)), best[text]][:, None], axis=0)
        before = np.concatenate([np.zeros((1, gains.shape[1])), gains[:-1]])
        apart = (np.ptp(gains) + 1) * text[:, None]  # keeps the running least of a text from the next
        mixed = np.zeros(len(texts), dtype=bool)
        mixed[text[(gains - apart - np.minimum.accumulate(before - apart, axis=0)).max(axis=1) > SWITCH / 2]] = True
        labels = best[text]
        self._viterbi(words, bounds[:-1][mixed], bounds[1:][mixed], labels)
        turns = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])]))
        runs: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        for i, lang, n in zip(text[turns].tolist(), labels[turns].tolist(), np.diff(turns, append=len(text)).tolist()):
            runs[i].append((lang, n))
        return runs

    def _viterbi(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> None:
        """Set the best labels of the texts with words ``starts`` to ``ends``, one word of each text at a time."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so those that go on stay in front
        starts, ends = starts[order], ends[order]
        going = np.searchsorted(starts - ends, -np.arange(int((ends - starts).max(initial=0))), side="left")
        come = np.empty(words.shape, dtype=np.int16)
        stay, score = np.arange(words.shape[1]), np.zeros((len(starts), words.shape[1]))
        for i, n in enumerate(going.tolist()):
            now = score[:n]
            switched = now.max(axis=1, keepdims=True) - SWITCH
            come[starts[:n] + i] = np.where(switched > now, now.argmax(axis=1)[:, None], stay)
            score[:n] = np.maximum(now, switched) + words[starts[:n] + i]
        label = score.argmax(axis=1)
        for i, n in enumerate(going.tolist()):
            at = ends[:n] - 1 - i
            labels[at] = label[:n]
            label[:n] = come[at, label[:n]]


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on ``labelled`` (doc_id, text, lang), at most ``TEXTS_PER_LANGUAGE`` texts of each; None without any."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(1.0)
    for lang, size in sizes.items():
        if size > TEXTS_PER_LANGUAGE:
            share = F.when(F.col("lang") == lang, TEXTS_PER_LANGUAGE / size).otherwise(share)
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text", "lang")
    counts = drawn.mapInArrow(_counts, "lang string, feature long, count long")
    counts = counts.groupBy("lang", "feature").agg(F.sum("count").alias("count")).toArrow()  # languages x features at most
    languages = sorted(sizes)
    table = np.zeros((FEATURES + _N_SCRIPTS, len(languages)), dtype=np.int64)
    column = np.array([languages.index(x) for x in counts["lang"].unique().to_pylist()], dtype=np.int64)
    number = counts["lang"].combine_chunks().dictionary_encode()
    if len(counts):
        table[counts["feature"].to_numpy(), column[np.asarray(number.indices)]] = counts["count"].to_numpy()
    return LanguageModel(languages, table)


def _labels(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in T.chunks(_lowered(batch["text"]), CHUNK_BYTES):
                rows = batch["text"][texts.first : texts.first + len(texts)]
                preds, scores, spans = [], [], []
                for i, runs in enumerate(model.spans(texts) if model else [[]] * len(texts)):
                    data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
                    letters = bool(((data >= 97) & (data < 123)).any()) or any(map(str.isalpha, rows[i].as_py() or ""))
                    words: Counter[int] = Counter()
                    for lang, n in runs if letters else []:
                        words[lang] += n
                    top = max(words, key=lambda lang: (words[lang], -lang), default=None)
                    preds.append("und" if top is None else model.languages[top])
                    scores.append(0.0 if top is None else words[top] / words.total())
                    spans.append([{"lang": model.languages[lang], "words": n} for lang, n in runs if letters])
                yield pa.record_batch(
                    [
                        batch["doc_id"][texts.first : texts.first + len(texts)],
                        pa.array(preds, pa.string()),
                        pa.array(scores, pa.float64()),
                        pa.array(spans, pa.list_(pa.struct({"lang": pa.string(), "words": pa.int64()}))),
                    ],
                    names=["doc_id", "lang_pred", "score", "spans"],
                )

    return run


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of ``documents`` (doc_id, text).

    ``spans`` are runs of words in one language; ``lang_pred`` has most words, and ``score`` is its share of
    them.  A text that is null or has no letter is ``und`` with score 0, as are all without a model.  Rows
    that repeat are judged alike; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_labels(model), "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:long>>")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model fitted on the labelled ones that aren't held out."""
    documents = read_documents(spark, root)
    model = fit_languages(documents.filter(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))))
    return identify_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
