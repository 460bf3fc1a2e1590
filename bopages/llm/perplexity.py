"""Quality classifier: perplexity under an n-gram model of trusted text, judged per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import read_documents, sized, stage

#: Bytes of the longest n-grams. Those of up to ``LOW`` bytes are few enough (16.8 million at most) for every task.
ORDER = 5
LOW = 3
#: Longer n-grams that one task holds at a time; a larger model is split into shards of about this size.
SHARD_ROWS = 8_000_000
#: Bytes by which a short text is drawn towards the average of its language.
PRIOR_BYTES = 200
#: A text is rejected above the median of its language's trusted texts plus so many times the way from there
#: to their highest percentile.
REACH = 2.0
#: Trusted texts of a language from which on it has thresholds of its own.
MIN_TEXTS = 50

#: One in so many trusted texts is kept from the models, to learn how toxic a clean text seems that they don't know.
HELD_OUT = 4
#: Log odds from which on a word counts as toxic: it is about 20 times as likely in toxic texts as in trusted ones.
CLEAR = 3.0
#: A text is toxic above so many times the highest percentile of the held-out texts of its language.
MARGIN = 1.25

#: Model rows are numbered n-grams: probabilities under their length, back-off weights of contexts under eight more.
_BACKOFF = 8
#: Rows of the model of toxic texts have numbers that are higher by this.
_TOXIC = 16


def _grams(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``ORDER`` bytes that lie within a text, as numbers, with the text and the last byte of each."""
    total = max(0, len(texts.data) - ORDER + 1)
    grams = np.zeros(total, dtype=np.int64)
    for k in range(ORDER):
        grams = (grams << 8) | texts.data[k : k + total]
    inside = T.inside_texts(texts.bounds, ORDER, total)
    of_text = np.repeat(np.arange(len(texts)), np.maximum(np.diff(texts.bounds) - ORDER + 1, 0))
    return grams[inside], of_text, np.flatnonzero(inside) + ORDER - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, count) of each few megabytes of text."""
    for batch in batches:
        for texts in T.chunks(batch["text"], 1 << 22):
            grams, counts = np.unique(_grams(texts)[0], return_counts=True)
            yield pa.record_batch([pa.array(grams), pa.array(counts)], names=["gram", "count"])


def _suffix(gram: str, n: int) -> Column:
    """The last ``n`` bytes of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << 8 * n) - 1))


def kneser_ney(trusted: DataFrame) -> DataFrame:
    """(kind, gram, value): an interpolated modified Kneser-Ney model of the ``text`` of ``trusted``.

    Kind n holds log probabilities of the last byte of n-grams after the others, kind 8 + n the log back-off
    weights of contexts of n bytes.  The longest n-grams have their counts; shorter ones count how many
    different bytes come before them.  Each order is a join of its counts with those of its contexts and
    with the order below.
    """
    counts = trusted.select("text").mapInArrow(_count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    orders = {ORDER: stage(counts, "gram-counts")}
    for n in range(ORDER - 1, 0, -1):
        shorter = orders[n + 1].groupBy(_suffix("gram", n).alias("gram")).agg(F.count("*").alias("count"))
        orders[n] = stage(shorter, "gram-counts")

    model, below = None, None
    for n in range(1, ORDER + 1):
        rows = orders[n]
        few = rows.agg(*[F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)]).first()
        once, twice, thrice, four = (max(1, x) for x in few)
        scale = once / (once + 2 * twice)
        discounts = [min(max(k - (k + 1) * scale * more / less, 0.1), k - 0.1) for k, less, more in ((1, once, twice), (2, twice, thrice), (3, thrice, four))]
        discount = F.when(F.col("count") == 1, discounts[0]).when(F.col("count") == 2, discounts[1]).otherwise(discounts[2])
        rows = rows.withColumns({"discount": discount, "context": F.shiftright("gram", 8)})
        contexts = rows.groupBy("context").agg(F.sum("count").alias("total"), (F.sum("discount") / F.sum("count")).alias("backoff"))
        rows = rows.join(contexts, "context").withColumn("lower", _suffix("gram", n - 1) if n > 1 else F.lit(0).cast("long"))
        if below is None:
            rows = rows.withColumn("p_lower", F.lit(1 / 256))
        else:
            rows = rows.join(below.select(F.col("gram").alias("lower"), F.col("p").alias("p_lower")), "lower")
        p = (F.col("count") - F.col("discount")) / F.col("total") + F.col("backoff") * F.col("p_lower")
        below = stage(rows.select("gram", p.alias("p")), "gram-probabilities")
        found = below.select(F.lit(n).alias("kind"), "gram", F.log("p").alias("value")).union(
            contexts.select(F.lit(_BACKOFF + n - 1), "context", F.log("backoff"))
        )
        model = found if model is None else model.union(found)
    return stage(model, "language-model")


class Table:
    """Values by number, looked up for many numbers at once: a hash table, with the rare clashes in a sorted list."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(8, int(len(keys) * 4).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, dtype=np.int64), np.zeros(1 << self.bits, dtype=np.float32)
        slots = self._slots(keys)
        _, first = np.unique(slots, return_index=True)
        self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
        rest = np.setdiff1d(np.arange(len(keys)), first)
        rest = rest[np.argsort(keys[rest])]
        self.more, self.more_values = np.append(keys[rest], np.iinfo(np.int64).max), np.append(values[rest], 0).astype(np.float32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(value or 0, whether there is one) of each number."""
        slots = self._slots(keys)
        found = self.keys[slots] == keys
        values = np.where(found, self.values[slots], np.float32(0))
        left = np.flatnonzero(~found)
        at = np.searchsorted(self.more, keys[left])
        hit = self.more[at] == keys[left]
        values[left[hit]], found[left[hit]] = self.more_values[at[hit]], True
        return values, found


def _key(kind: int, grams: np.ndarray) -> np.ndarray:
    return grams | np.int64(kind << 48)


def _log_probabilities(table: Table, grams: np.ndarray, model: int = 0) -> np.ndarray:
    """Of the last byte of each n-gram, with the longest context that the model (0 or ``_TOXIC``) knows."""
    out = np.zeros(len(grams), dtype=np.float64)
    left = np.arange(len(grams))
    for n in range(ORDER, 0, -1):
        value, found = table.find(_key(model + n, grams))
        out[left[found]] += value[found]
        left, grams = left[~found], grams[~found]
        if not len(left):
            return out
        weight, _ = table.find(_key(model + _BACKOFF + n - 1, grams >> 8 if n > 1 else np.zeros_like(grams)))
        out[left] += weight
        grams = grams & ((1 << 8 * (n - 1)) - 1)
    out[left] += np.log(1 / 256)
    return out


def _word_numbers(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word that each byte belongs to, white space to the word before, and the first number of each text."""
    before = np.concatenate([[0], np.cumsum(~T.NOT_SPACE[texts.data])])
    return before[:-1] + np.repeat(np.arange(len(texts)), np.diff(texts.bounds)), before[texts.bounds] + np.arange(len(texts) + 1)


def _toxicity(odds: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Of each text, by the log odds of its words: what its toxic words add up to, against the length of the text."""
    sums = np.concatenate([[0], np.cumsum(np.maximum(odds - CLEAR, 0))])
    return np.diff(sums[firsts]) / np.sqrt(np.diff(firsts))


def _shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """Shard of n-grams of ``ORDER`` bytes: by the three bytes before the last, which all longer rows of them share."""
    return ((grams >> 8) & 0xFFFFFF) * 7919 % shards


_SCORED = "doc_id long, lang string, text string, loss double, n long, odds array<float>, toxicity double"


def _scores(low: tuple[np.ndarray, np.ndarray], high: tuple[np.ndarray, np.ndarray], shard: int, shards: int, toxic: bool):
    """Add to ``loss``, ``n`` and the ``odds`` of each word what the n-grams of one shard of the models tell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(*map(np.concatenate, zip(low, high)))
        for batch in batches:
            loss, n = batch["loss"].to_numpy().copy(), batch["n"].to_numpy().copy()
            toxicity, odds, sizes, done = np.zeros(len(batch)), [], [], 0
            so_far = batch["odds"].flatten().to_numpy()
            for texts in T.chunks(batch["text"]):
                grams, text, last = _grams(texts)
                if shards > 1:
                    own = _shard_of(grams, shards) == shard
                    grams, text, last = grams[own], text[own], last[own]
                rows = slice(texts.first, texts.first + len(texts))
                trusted = _log_probabilities(table, grams)
                loss[rows] -= np.bincount(text, weights=trusted, minlength=len(texts))
                n[rows] += np.bincount(text, minlength=len(texts))
                if not toxic:
                    continue
                words, firsts = _word_numbers(texts)
                found = np.bincount(words[last], weights=_log_probabilities(table, grams, _TOXIC) - trusted, minlength=firsts[-1])
                if shard:
                    found += so_far[done : done + firsts[-1]]
                    done += firsts[-1]
                if shard + 1 < shards:
                    odds.append(found.astype(np.float32))
                    sizes.append(np.diff(firsts))
                else:
                    toxicity[rows] = _toxicity(found, firsts)
            passed_on = pa.nulls(len(batch), pa.list_(pa.float32()))
            if odds:
                passed_on = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32()), pa.array(np.concatenate(odds)))
            text_column = batch["text"] if shard + 1 < shards else pa.nulls(len(batch), pa.string())
            columns = [batch["doc_id"], batch["lang"], text_column, pa.array(loss), pa.array(n), passed_on, pa.array(toxicity)]
            yield pa.record_batch(columns, names=["doc_id", "lang", "text", "loss", "n", "odds", "toxicity"])

    return run


def text_losses(documents: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, lang, loss, n, toxicity) of each row: the negative log likelihood of its text, over ``n`` bytes.

    If ``model`` holds a model of toxic texts too (kinds from ``_TOXIC`` on), ``toxicity`` is what the text's words of
    high odds under it add up to; else it is 0.
    """
    kind = F.col("kind") % _TOXIC
    is_low = F.when(kind >= _BACKOFF, kind - _BACKOFF < LOW).otherwise(kind <= LOW)
    toxic = model.filter(F.col("kind") >= _TOXIC).limit(1).count() > 0
    shards = model.filter(~is_low).count() // SHARD_ROWS + 1
    # The three bytes before the last are at the end of a context, and one byte further up in an n-gram.
    middle = F.when(kind >= _BACKOFF, F.col("gram")).otherwise(F.shiftright("gram", 8)).bitwiseAND(F.lit(0xFFFFFF))
    keyed = model.select((F.col("gram") + F.shiftleft(F.col("kind").cast("long"), 48)).alias("key"), F.col("value").cast("float").alias("value"), F.when(~is_low, middle * 7919 % shards).alias("shard"))

    def part(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = rows.select("key", "value").toArrow()
        return table["key"].to_numpy(), table["value"].to_numpy()

    low = part(keyed.filter("shard is null"))
    start = {"loss": "0D", "n": "0L", "odds": "cast(null as array<float>)", "toxicity": "0D"}
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text", *[F.expr(e).alias(c) for c, e in start.items()])
    for shard in range(shards):
        rows = rows.mapInArrow(_scores(low, part(keyed.filter(F.col("shard") == shard)), shard, shards, toxic), _SCORED)
    return rows.drop("text", "odds")


def quality_models(trusted: DataFrame, toxic: DataFrame) -> DataFrame:
    """The model of trusted texts, with that of toxic ones if there are any."""
    model = kneser_ney(trusted)
    if toxic.isEmpty():
        return model
    return model.union(kneser_ney(toxic).select(F.col("kind") + _TOXIC, "gram", "value"))


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept, toxicity, toxicity_limit) for every row of ``documents`` (doc_id, text, lang).

    The model learns from documents that ``labels`` (doc_id, quality, toxic) calls good and not toxic.
    ``perplexity`` is per byte, with short texts drawn towards their language's average; ``threshold`` comes
    from quantiles of the trusted texts of the language, or of all where it is null or has few.

    A few insults hardly move the average of a text.  So a second model learns from the texts labelled toxic, and
    ``toxicity`` sums the words that are far more likely under it; its limit comes from trusted texts that neither model has
    seen.  Without toxic labels it is 0 for all texts.

    Texts of fewer than five bytes, null ones among them, have no perplexity and are kept, since there is
    nothing to judge; without trusted text all documents are.
    Rows that repeat are judged alike; an empty table gives an empty result.
    """
    labels = labels.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")

    def labelled(condition: str) -> DataFrame:
        return documents.join(sized(stage(labels.filter(condition).select("doc_id").distinct(), "labelled")), "doc_id", "left_semi")

    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = labelled("quality = 1 and toxic = 0")
    model = quality_models(trusted.filter(~held_out), labelled("toxic = 1"))
    known = stage(text_losses(trusted, model), "trusted-losses").filter("n > 0")

    def drawn(average: Column) -> Column:
        return (F.col("loss") + PRIOR_BYTES * average) / (F.col("n") + PRIOR_BYTES)

    def limits(rows: DataFrame, *by: str) -> DataFrame:
        averages = rows.groupBy(*by).agg((F.sum("loss") / F.sum("n")).alias("average"), F.count("*").alias("texts"))
        rows = rows.join(F.broadcast(averages), list(by)) if by else rows.crossJoin(F.broadcast(averages))
        at = F.percentile_approx(drawn(F.col("average")), [0.5, 0.99], 10_000)
        toxic = F.percentile_approx(F.when(held_out, F.col("toxicity")), 0.99, 10_000)
        found = rows.groupBy(*by, "average", "texts").agg(at.alias("at"), (MARGIN * toxic).alias("toxic"))
        return found.select(*by, "average", "texts", (F.col("at")[0] + REACH * (F.col("at")[1] - F.col("at")[0])).alias("most"), "toxic")

    values = ["average", "most", "toxic"]
    own = {r["lang"]: r for r in limits(known.filter("lang is not null"), "lang").filter(F.col("texts") >= MIN_TEXTS).collect()}
    every = limits(known).first()
    limit = {c: F.lit(every[c] if every else None).cast("double") for c in values}
    for lang, found in own.items():
        limit = {c: F.when(F.col("lang") == lang, found[c]).otherwise(limit[c]) for c in values}
    judged = text_losses(documents, model) if every else documents.selectExpr("doc_id", "lang", "0D as loss", "0L as n", "0D as toxicity")
    loss = F.when(F.col("n") > 0, drawn(limit["average"]))
    kept = F.coalesce(loss <= limit["most"], F.lit(True)) & F.coalesce(F.col("toxicity") <= limit["toxic"], F.lit(True))
    return judged.select(
        "doc_id", "lang", F.exp(loss).alias("perplexity"), F.exp(limit["most"]).alias("threshold"), kept.alias("kept"), "toxicity", limit["toxic"].alias("toxicity_limit")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return classify_quality(read_documents(spark, root), read_documents(spark, root, "labels"))
