"""Secrets in texts: rules as regular expressions, with a trigram index to tell which texts to search."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from re import _constants as K
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.llm import textarrays as T
from bopages.llm.common import read_documents

#: (kind, pattern, group, least characters of that group), in the order in which spans at one place are listed.
RULES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 1),
]
#: Kinds that every scan counts; the others are only listed.
BASE = ("assign", "access", "hex")
#: Strings that a part of a pattern may stand for before it counts as open.
_MOST_STRINGS = 64

#: All clauses must hold; a clause holds if a text has all trigrams of one of its alternatives.
Query = list[list[frozenset[str]]]


def _strings(op, value) -> set[str] | None:
    """All strings, in lower case, that one element of a parsed pattern stands for; None if they are too many."""
    if op is K.LITERAL:
        return {chr(value).lower()}
    if op is K.IN and all(kind is K.LITERAL for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if op is K.SUBPATTERN:
        return _joined(value[3])
    if op is K.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op is K.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _joined(items) -> set[str] | None:
    whole = {""}
    for op, value in items:
        part = _strings(op, value)
        if part is None or len(whole) * len(part) > _MOST_STRINGS:
            return None
        whole = {a + b for a in whole for b in part}
    return whole


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any match of ``pattern`` must contain; empty if there are none."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        if all(len(text) >= 3 for text in strings):
            clauses.append([frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(strings)])

    def walk(items) -> None:
        run = {""}
        for op, value in items:
            part = _strings(op, value)
            if part is not None and len(run) * len(part) <= _MOST_STRINGS:
                run = {a + b for a in run for b in part}
                continue
            close(run)
            run = {""}
            if op is K.SUBPATTERN:
                walk(value[3])
            elif op is K.MAX_REPEAT and value[0]:
                walk(value[2])
        close(run)

    walk(parser.parse(pattern))
    return clauses


class TrigramIndex:
    """Which texts of a batch hold which of the given trigrams (ASCII, at most 255), upper case as lower case."""

    def __init__(self, trigrams: set[str]):
        self.names = sorted(trigrams)
        self.number = np.zeros(1 << 24, dtype=np.uint8)
        for i, name in enumerate(self.names):
            self.number[int.from_bytes(name.encode(), "big")] = i + 1

    def postings(self, column: pa.Array) -> dict[str, set[int]]:
        found: dict[str, set[int]] = {name: set() for name in self.names}
        for texts in T.chunks(column):
            data = T.LOWER[texts.data].astype(np.uint32)
            numbers = self.number[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
            at = np.flatnonzero(numbers)
            text = np.searchsorted(texts.bounds, at, side="right") - 1
            for key in np.unique(text * 256 + numbers[at]).tolist():
                found[self.names[key % 256 - 1]].add(texts.first + key // 256)
        return found


def candidates(query: Query, postings: dict[str, set[int]], total: int) -> set[int] | range:
    """Texts that may match: for each clause the union over its alternatives, then what all clauses share."""
    texts: set[int] | range = range(total)
    for clause in query:
        may = set().union(*(set.intersection(*(postings[t] for t in alternative)) for alternative in clause))
        texts = may.intersection(texts)
    return texts


def _scan(rules: list[tuple[str, str, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(pattern, re.ASCII) for _, pattern, _, _ in rules]
        queries = [trigram_query(pattern) for _, pattern, _, _ in rules]
        index = TrigramIndex({t for query in queries for clause in query for alternative in clause for t in alternative})
        for batch in batches:
            texts = batch["text"]
            postings = index.postings(texts)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
            for order, (query, pattern, (_, _, group, least)) in enumerate(zip(queries, compiled, rules)):
                for i in candidates(query, postings, len(batch)):
                    for match in pattern.finditer(texts[i].as_py() or ""):
                        if match.end(group) - match.start(group) >= least:
                            spans[i].append((match.start(), order, match.end()))
            rows = [[{"kind": rules[order][0], "start": start, "end": end} for start, order, end in sorted(found)] for found in spans]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))], names=["doc_id", "spans"])

    return run


def find_secrets(documents: DataFrame, rules: list[tuple[str, str, int, int]] | None = None) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``; a span has kind, start and end in characters.

    For each rule, matches are taken from left to right without overlap, and those whose group is too short
    are dropped; spans come by start, then in the order of the rules.  Each task indexes the trigrams of
    its own texts, so no text is moved: a rule searches only texts with the trigrams that its pattern
    demands, and a rule that demands none searches all.

    Null and empty texts have no spans; rows that repeat are scanned alike; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scan(rules or RULES), "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return find_secrets(read_documents(spark, root)).select(
        "doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
