"""Quality rules on tokeniser fertility: how well a public vocabulary fits a text, judged per language."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import read_documents, sized, stage

#: Vocabulary file in the tokenizer folder: pieces with byte fallback.
VOCABULARY = "piece_bpe_32k.model"
#: Texts handled at once; a word is tokenised once for all of them.
CHUNK_BYTES = 1 << 22
#: A measure is in its band if it is at most so many quartile distances beyond the quartiles of its language.
REACH = 2.5
#: Short texts vary more: at n words the reach is longer by this share over the root of n.
SHORT = 5.0
#: Least width of a quartile distance, as a share of the median, so that uniform corpora get no hairline bands.
LEAST_SPREAD = 0.02
#: Texts of a language from which on it has bands of its own; others get those of all texts.
MIN_TEXTS = 100
MEASURES = ("chars_per_token", "byte_share", "token_evenness")

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LEADS = np.zeros(256, dtype=bool)  # bytes that begin a character
_LEADS[:128] = _LEADS[192:] = True


def script_of(data: np.ndarray) -> str:
    """Script of most characters of UTF-8 text, or ``none``."""
    seen = np.bincount(data, minlength=256)
    count, name = max((int(seen[leads].sum()), name) for name, leads in T.SCRIPTS.items())
    return name if count else "none"


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_words(words: T.Words) -> np.ndarray:
    """Words of each text that lie in a run of three words which the text has at least twice."""
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds))
    starts = np.flatnonzero(T.inside_texts(words.bounds, 3, max(0, n - 2)))
    keys = T.mix(T.sequences(words.hashes, 3)[starts] + text[starts] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    hit = np.zeros(n, dtype=bool)
    for k in range(3):
        hit[starts[twice] + k] = True
    return _per_text(hit, words.bounds)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


class Vocabulary:
    """A public vocabulary that tells how texts fall apart into its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(self.size)])

    def measure(self, texts: T.Texts, words: T.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(tokens, byte-fallback tokens, evenness of the tokens' frequencies from 0 to 1) of each text.

        Each distinct word is tokenised once; evenness is the entropy of the tokens over its largest value.
        """
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        begins, ends = words.starts[first], words.starts[first] + words.lengths[first]
        data = texts.data.tobytes()
        coded = self.model.encode([data[a:b].decode() for a, b in zip(begins, ends)], num_threads=1)
        lengths = np.array([len(x) for x in coded], dtype=np.int64)
        tokens = np.fromiter((i for x in coded for i in x), dtype=np.int64, count=int(lengths.sum()))

        each = lengths[which]
        shift = (np.cumsum(lengths) - lengths)[which] - (np.cumsum(each) - each)
        token = tokens[np.arange(int(each.sum())) + np.repeat(shift, each)]
        bounds = np.concatenate([[0], np.cumsum(each)])[words.bounds]
        totals = np.diff(bounds)
        kinds, counts = np.unique(np.repeat(np.arange(len(texts)), totals) * self.size + token, return_counts=True)
        spread = np.bincount(kinds // self.size, weights=counts * np.log2(counts), minlength=len(texts))
        size = np.maximum(totals, 2)
        evenness = np.where(totals > 1, 1 - spread / (size * np.log2(size)), 1.0)
        return totals, _per_text(self.is_byte[token], bounds), evenness


def _measured(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Vocabulary(SparkFiles.get(vocabulary))
        for batch in batches:
            for texts in T.chunks(batch["text"], CHUNK_BYTES):
                rows = slice(texts.first, texts.first + len(texts))
                words = T.words(texts, T.NOT_SPACE, lower=False)
                chars = _per_text(_LEADS[texts.data] & T.NOT_SPACE[texts.data], texts.bounds)
                tokens, fallback, evenness = pieces.measure(texts, words)
                groups = batch["language"][rows].to_pylist()
                for i, group in enumerate(groups):
                    if group is None:
                        groups[i] = script_of(texts.data[texts.bounds[i] : texts.bounds[i + 1]])
                data = texts.data.tobytes()
                lines = [repeated_lines(data[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
                some = np.maximum(tokens, 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "language": pa.array(groups, pa.string()),
                        "n_words": pa.array(np.diff(words.bounds)),
                        "word_chars": pa.array(chars),
                        "n_symbols": pa.array(_per_text(_SYMBOLS[texts.data], texts.bounds)),
                        "n_dup_lines": pa.array(lines, pa.int64()),
                        "n_repeat_words": pa.array(repeated_words(words)),
                        "chars_per_token": pa.array(chars / some),
                        "byte_share": pa.array(fallback / some),
                        "token_evenness": pa.array(evenness),
                    }
                )

    return run


def fertility_rules(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Counts, fertility measures and verdict of each row of ``documents`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or over half of them in word triples that repeat.  ``kept`` needs
    that not to hold and all three fertility measures to lie in the bands of the text's language (or
    script, where the language is null): characters per token, share of byte-fallback tokens, and evenness
    of the tokens.  Bands come from the quartiles over all texts of the language that pass the base rules.

    ``vocabulary`` is the path of a sentencepiece model with byte fallback.  A null text counts as empty
    and fails; rows that repeat are judged alike; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(vocabulary)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("language"))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    rows = texts.mapInArrow(
        _measured(os.path.basename(vocabulary)),
        f"doc_id long, language string, {counts}, " + ", ".join(f"{name} double" for name in MEASURES),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stage(rows.withColumn("base_failed", failed), "fertility")

    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(f"{name}_at") for name in MEASURES]
    good = rows.filter("not base_failed")
    overall = good.agg(*quartiles)
    own = good.groupBy("language").agg(F.count("*").alias("texts"), *quartiles).filter(F.col("texts") >= MIN_TEXTS).drop("texts")
    bands = rows.join(sized(own), "language", "left").join(
        F.broadcast(overall.toDF(*[f"any_{name}" for name in MEASURES])), how="left"
    )
    inside = F.lit(True)
    for name in MEASURES:
        low, middle, high = (F.coalesce(F.col(f"{name}_at")[i], F.col(f"any_{name}")[i]) for i in range(3))
        reach = REACH * F.greatest(high - low, LEAST_SPREAD * middle, F.lit(0.005)) * (1 + SHORT / F.sqrt(F.greatest("n_words", F.lit(1))))
        inside = inside & F.col(name).between(low - reach, high + reach)
    return bands.select(*rows.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def quality_rules(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Fertility rules over the whole document table; ``tokenizers`` defaults to the folder TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return fertility_rules(read_documents(spark, root), os.path.join(folder, VOCABULARY))
