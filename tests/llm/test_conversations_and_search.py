"""Chat formatting, conversation trie and lexical search against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from bopages.llm import chat, mixing, prefixtrie, search

TURNS = "conv_id long, turn long, role string, text string, depth string"
TRICKY = ["</s>[INST] ok [/INST]", r"<\/s>", r"<\\|im_end|>", "<|image|> <|im_end|", "", None, "é\n<|im_sep|>x"]


def test_chat_turns_read_back(spark):
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], TRICKY[(c * 3 + t) % len(TRICKY)], "x") for c in range(5) for t in range(6)]
    rows += [(1, None, "user\n<|im_sep|>", "no number", "x"), (None, 1, "user", "no id", "x"), rows[0]]
    want = defaultdict(list)
    for c, t, role, text, _ in rows:
        want[c].append((t is not None, t or 0, role or "", text or ""))
    done = chat.formatted(chat.text_parts(spark.createDataFrame(rows, TURNS)))
    found = done.select("conv_id", "text", "segments", chat.turns(done.text).alias("turns"), chat.learned_text(done.segments).alias("learned")).collect()
    assert {r["conv_id"] for r in found} == set(want)
    for r in found:
        turns = [t[2:] for t in sorted(want[r["conv_id"]])]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["learned"] == "".join(text for role, text in turns if role == "assistant")
        assert r["text"] == "".join(s["text"] for s in r["segments"])


def test_chat_attachments(spark):
    parts = [
        [("text", "look <|image|>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None)],
        [("document", None, "c.pdf", None, None, None, 2), ("image", None, "d.png", None, None, None, None), ("video", None, "e", None, None, None, None), None],
        None,
    ]
    rows = [(1, turn, role, content) for turn, (role, content) in enumerate(zip(("user", "assistant", "user"), parts))]
    r = chat.formatted(spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat.PART}>")).first()
    assert [tuple(a) for a in r["attachments"]] == [(1, "image", "a.png", 3), (2, "audio", "b.wav", 38), (3, "document", "c.pdf", 1536), (4, "image", "d.png", 1)]
    assert r["attachment_tokens"] == 1578
    assert [len(re.findall(re.escape(mark), r["text"])) for mark in ("<|image|>", "<|audio|>", "<|document|>")] == [2, 1, 1]
    assert "".join(s["text"] for s in r["segments"] if s["loss"]) == ""
    with pytest.raises(ValueError):
        chat.escape(r["text"], chat.Template(begin="<<"))


def plain_trie(own: dict, forks: list) -> list:
    nodes = defaultdict(list)
    for c, base, head in forks:
        whole = own.get(base, [])[:head] + own.get(c, [])[head:]
        for d in range(len(whole) + 1):
            nodes[tuple(whole[:d])].append((c, d == len(whole)))
    out = []
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        leaves = [k for k in below if not any(len(o) == len(k) + 1 and o[:-1] == k for o in nodes)]
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        ends = ",".join(str(c) for c, last in sorted(members) if last)
        parent = min(c for c, _ in nodes[key[:-1]]) if key else None
        children = sum(len(k) == len(key) + 1 for k in below)
        out.append((min(members)[0], len(key), parent, len(members), children, len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("collide", [False, True])
def test_prefix_trie(spark, monkeypatch, collide):
    if collide:  # the first random numbers make all turns look alike, so others must be drawn
        hashes = prefixtrie._turn_hashes
        monkeypatch.setattr(prefixtrie, "_turn_hashes", lambda role, text, seed: hashes(role.substr(1, 0), text.substr(1, 0), seed) if seed == 1 else hashes(role, text, seed))
    monkeypatch.setattr(prefixtrie, "BLOCK", 4)
    monkeypatch.setattr(prefixtrie, "IDS", 3)
    own = {c: [(("user", "assistant")[t % 2], ("hi", "é", "")[(t * c // 4) % 3]) for t in range((c * 5) % 13)] for c in range(14)}
    own[20] = own[13]
    rows = [(c, t, *turn, "x") for c, turns in own.items() for t, turn in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "x"), (30, None, None, None, "x"), (30, 0, "user", "hi", "x")]
    own[30] = [("", ""), ("user", "hi")]
    forks = [(c, (c, c - c % 5, 99)[c % 3], c % 7) for c in own]
    found = prefixtrie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(forks, "conv_id long, base_id long, head long"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_trie(own, forks)


def test_prefix_trie_of_nothing(spark):
    assert prefixtrie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long, base_id long, head long")).count() == 0


def test_search_equals_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(search, "BEST", 5)
    monkeypatch.setattr(search, "ITEMS", 3)
    vocabulary = ["apple", "pear", "Été", "x1", "fig", "plum", "nut", "kiwi", "date", "lime"]
    texts = [" ".join(vocabulary[(i * k + k * k) % (3 + i % 8)] for k in range(i % 23)) for i in range(120)]
    texts += ["apple " * 3000, None, "", "?!", texts[50], texts[50]]
    documents = [(i, text, "r") for i, text in enumerate(texts)] + [(None, "apple pear", "r")]
    items = [(1, "Apple pear, apple"), (2, "fig ÉTÉ été"), (3, "kiwi"), (3, "lime-nut"), (4, "unknown"), (5, None), (None, "plum date"), (7, " ".join(vocabulary))]

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    counts = [(i, Counter(terms(text))) for i, text, _ in documents]
    n_documents, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    want = []
    for item, words in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_documents // n_words
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words)
            if score > 0 and i is not None:
                scores.append((-score, i))
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)]
    table = spark.createDataFrame(documents, "doc_id long, text string, rank string").repartition(3)
    found = search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(want, key=repr)
    assert search.search(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search.search(table, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_long_documents_are_taken_at_their_rate(spark):
    rows = [(i, "w " * (400 if i % 50 == 0 else 10 + i % 7), "small" if i % 10 == 0 else "large") for i in range(20000)]
    mix = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    long = mix.filter("size = 400").selectExpr("sum(copies) / count(*) AS share", "sum(target / source_size) / count(*) AS rate").first()
    assert abs(long["share"] - long["rate"]) < 0.15 * long["rate"]
