"""Main text of web pages: the pages of a host agree on where it lies, then each is read there."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bopages.llm.common import read_documents, sized, stage

#: Share of a page's text that a container must hold to be taken for its article.
COVERAGE = 0.85
#: Paths of a host that its pages try before their own.
TEMPLATES = 8
#: Hosts up to which their paths are sent to every task.
BROADCAST_HOSTS = 100_000

#: Elements without text of the article, wherever they stand.
SKIPPED_TAGS = frozenset("nav footer aside form button select dialog menu iframe object svg canvas audio video map head".split())
#: Words of a class, id or role that mark such elements.
SKIPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay popup promo promotion related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Of these, what never wraps an article, however much text it has.
OWN_TEXT_WORDS = frozenset(
    "breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer newsletter notice notices replies reply".split()
)
OWN_TEXT_TAGS = frozenset("nav footer button select dialog menu iframe object svg canvas audio video map".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Containers by which a path tells a place; what lies deeper shares the path of the last one.
DEEPEST = 200
#: Elements within a line of text; all others end a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends if they are still open, up to the given containers.
SELF_ENDING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_ENDED_BY = {tag: frozenset(ended.split()) for tag, ended in SELF_ENDING.items()}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SCOPES = frozenset("article body div main ol section table td ul".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|xmp)\b(?>[^>]*)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_UNFINISHED = re.compile(r"<[a-z/!?]", re.IGNORECASE)
#: Classes that tell how a page is laid out, not what an element holds.
_LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+[-_](?:open|closed))(?!\S)")


def _words(attributes: str) -> set[str]:
    """Words of an element's class, id and role."""
    return {word for _, a, b, c in _NAMES.findall(attributes) for word in _WORD.findall(_LAYOUT.sub(" ", (a or b or c).lower()))}


def _is_doubtful(tag: str, words: set[str]) -> bool:
    """Whether all that a line element, paragraph or heading is called by names such parts (``share``, not ``lead share``)."""
    return bool(words) and (words <= OWN_TEXT_WORDS if tag in HEADINGS else words <= SKIPPED_WORDS)


def _step(tag: str, attributes: str) -> str:
    """Generalised step of a path."""
    names = [(a or b or c).lower() for name, a, b, c in _NAMES.findall(attributes) if name.lower() == "class"]
    return ".".join([tag, *sorted({re.sub(r"\d+", "#", part) for value in names for part in value.split()})])


@dataclass
class _Mark:
    """An element that looks like no part of an article, unless it turns out to wrap one."""

    outer: int  # the next mark around it, or -1
    may_wrap: bool
    size: int = 0


def _unmarked(found: list[tuple[tuple[str, ...], str, int, int, int]], marks: list[_Mark], articles: list[int]) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks outside marked elements; a mark does not count around the page's article or most of its text."""
    free, held = 0, [0] * len(articles)
    for _, _, size, mark, article in found:
        free += size if mark < 0 else 0
        if article >= 0 and mark == articles[article]:
            held[article] += size
        if mark >= 0:
            marks[mark].size += size
    for mark in reversed(marks):  # inner marks come last
        if mark.outer >= 0:
            marks[mark.outer].size += mark.size
    enough = COVERAGE * sum(size for _, _, size, _, _ in found)
    wraps = {k for k, mark in enumerate(marks) if mark.may_wrap and mark.size >= enough and mark.size}
    main = max(range(len(articles)), key=held.__getitem__, default=-1)
    if main >= 0 and held[main] > free:
        mark = articles[main]
        while mark >= 0:
            wraps.add(mark)
            mark = marks[mark].outer
    dropped: dict[int, bool] = {-1: False}
    for k, mark in enumerate(marks):  # outer marks come first
        dropped[k] = k not in wraps or dropped[mark.outer]
    return [(path, text, size) for path, text, size, mark, _ in found if not dropped[mark]]


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters outside links) of each block of text, without those that are no part of an article.

    A path names the containers of a block from the outside in, each by its tag and classes with numbers
    levelled, so that pages of one template share their paths.

    Line elements, paragraphs and headings go only if their whole block consists of doubtful ones; within other text they stay.
    """
    if _UNFINISHED.search(page, page.rfind(">") + 1):
        page += ">"  # every tag has an end then, and none is looked for in vain
    out: list[tuple[tuple[str, ...], str, int, int, int]] = []
    marks: list[_Mark] = []
    articles: list[int] = []  # the mark around each
    opened: list[tuple[str, tuple[str, ...], bool, int, int, bool]] = []  # tag, path, skipped, mark, article, doubtful
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    path: tuple[str, ...] = ()
    skipped, mark, article, doubtful, links, linked, certain = False, -1, -1, False, 0, 0, False

    def add(text: str) -> None:
        nonlocal linked, certain
        parts.append(text)
        linked += len(text) if links else 0
        certain = certain or not doubtful and not text.isspace()

    def end_block() -> None:
        nonlocal linked, certain
        text = " ".join("".join(parts).split())
        if text and certain:
            out.append((path, text, max(0, len(text) - linked), mark, article))
        parts.clear()
        linked, certain = 0, False

    def close(count: int) -> None:
        nonlocal path, skipped, mark, article, doubtful, links
        for tag, *_ in opened[len(opened) - count :]:
            open_tags[tag] -= 1
            if tag not in INLINE_TAGS:
                end_block()
            links -= tag == "a"
        del opened[len(opened) - count :]
        path, skipped, mark, article, doubtful = opened[-1][1:] if opened else ((), False, -1, -1, False)

    def close_until(tags: frozenset[str], scopes: frozenset[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return None
        for depth, (tag, *_) in enumerate(reversed(opened), 1):
            if tag in tags:
                return close(depth)
            if tag in scopes:
                return None

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not skipped:
            add(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if token[2]:
            close_until(frozenset([tag]), frozenset() if tag in _SCOPES else _SCOPES)
            continue
        if tag not in INLINE_TAGS:
            end_block()
        if tag in VOID_TAGS:
            continue
        if tag in _ENDS_P:
            close_until(frozenset("p"), _SCOPES)
        if tag in _ENDED_BY:
            close_until(_ENDED_BY[tag], _SCOPES - {"td"})
        hidden = skipped or bool(_HIDDEN.search(token[4]))
        words = _words(token[4]) if token[4] else set()
        marked = tag in SKIPPED_TAGS or tag not in HEADINGS and not words.isdisjoint(SKIPPED_WORDS)
        if tag in INLINE_TAGS or tag == "p":
            opened.append((tag, path, hidden or tag in SKIPPED_TAGS, mark, article, doubtful or _is_doubtful(tag, words)))
        else:
            within = mark, article
            if tag in ("article", "main"):
                if tag == "article" and not words.isdisjoint(OWN_TEXT_WORDS):  # a reader's comment, unless most text is in it
                    marks.append(_Mark(mark, True))
                    within = len(marks) - 1, article
                elif article < 0 and not marked:
                    articles.append(mark)
                    within = mark, len(articles) - 1
            elif tag not in ("html", "body") and (marked or tag == "header" and not any(name in ("article", "main") for name, *_ in opened)):
                marks.append(_Mark(mark, tag not in OWN_TEXT_TAGS and words.isdisjoint(OWN_TEXT_WORDS)))
                within = len(marks) - 1, article
            below = (*path, _step(tag, token[4])) if len(path) < DEEPEST else path
            opened.append((tag, below, hidden, *within, doubtful or tag in HEADINGS and _is_doubtful(tag, words)))
        open_tags[tag] += 1
        links += tag == "a"
        path, skipped, mark, article, doubtful = opened[-1][1:]
    if not skipped and at < len(page):
        add(html.unescape(page[at:]))
    end_block()
    return _unmarked(out, marks, articles)


def best_path(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The innermost path that still holds most of a page's text outside links."""
    held: Counter[tuple[str, ...]] = Counter()
    sizes: Counter[tuple[str, ...]] = Counter()
    for path, _, size in found:
        sizes[path] += size
    for path, size in sizes.items():
        for depth in range(len(path) + 1):
            held[path[:depth]] += size
    enough = COVERAGE * held[()]
    return max((path for path, size in held.items() if size >= enough), key=lambda path: (len(path), held[path], path), default=())


def _is_article(step: str) -> bool:
    return step.split(".")[0] == "article"


def text_at(found: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> str:
    """All text below a path, in page order; if the path leads to an article, that of the page's other articles too."""
    others = bool(path) and _is_article(path[-1])
    return " ".join(text for at, text, _ in found if at[: len(path)] == path or others and any(map(_is_article, at)))


def article_depth(path: tuple[str, ...]) -> int:
    """Steps of a path down to its innermost article or main element, 0 without one."""
    return max((depth for depth, step in enumerate(path, 1) if step.split(".")[0] in ("article", "main")), default=0)


def article_text(found: list[tuple[tuple[str, ...], str, int]], paths: list[tuple[tuple[str, ...], int]]) -> str:
    """The text around the first of a host's ``paths`` that holds most of the page's text outside links, else around its own.

    Each path comes with the number of its steps that lead to the container to be read.
    """
    whole = sum(size for _, _, size in found)
    for path, depth in paths:
        if 2 * sum(size for at, _, size in found if at[: len(path)] == path) > whole:
            return text_at(found, path[:depth])
    own = best_path(found)
    return text_at(found, own[: article_depth(own)])


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _around(found: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> list[dict[str, int]]:
    """Blocks outside a path, each with the steps that it shares with the path."""
    out = []
    for at, text, _ in found:
        shared = next((k for k, (a, b) in enumerate(zip(at, path)) if a != b), min(len(at), len(path)))
        if shared < len(path):
            out.append({"depth": shared, "block": _number(text), "chars": len(text)})
    return out


_AROUND = pa.list_(pa.struct([("depth", pa.int32()), ("block", pa.int64()), ("chars", pa.int64())]))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [blocks(page or "") for page in batch["html"].to_pylist()]
        paths = [best_path(page) for page in found]
        depths = [article_depth(path) for path in paths]
        columns = [
            batch["host"],
            pa.array([" ".join(path) for path in paths], pa.string()),
            pa.array([sum(size for _, _, size in page) for page in found], pa.int64()),
            pa.array(depths, pa.int32()),
            pa.array([_number(text_at(page, path)) for page, path in zip(found, paths)], pa.int64()),
            pa.array([[] if depth else _around(page, path) for page, path, depth in zip(found, paths, depths)], _AROUND),
        ]
        yield pa.record_batch(columns, names=["host", "path", "size", "depth", "body", "around"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, paths in zip(batch["html"].to_pylist(), batch["paths"].to_pylist()):
            texts.append(article_text(blocks(page or ""), [(tuple(x["path"].split()), x["depth"]) for x in paths or []]))
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _read_from(votes: DataFrame) -> DataFrame:
    """(host, path, from_depth) of paths around which text repeats: the outermost container without such text.

    A level of containers repeats if most of the text that it adds also stands beside other articles.
    """
    added = votes.select("host", "path", "body", F.inline("around"))
    added = added.groupBy("host", "path", "depth", "block").agg(F.sum("chars").alias("chars"), (F.min("body") != F.max("body")).alias("repeats"))
    levels = added.groupBy("host", "path", "depth").agg(F.sum("chars").alias("chars"), F.sum(F.when(F.col("repeats"), F.col("chars")).otherwise(0)).alias("repeated"))
    return levels.filter("2 * repeated > chars").groupBy("host", "path").agg((F.max("depth") + 1).alias("from_depth"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Each page proposes the path of tags and classes that holds most of its text.  A page is read at the path
    with most pages of its host that holds most of its text too, so each template of a host has its own.  A
    page without such a path, or without a host, is read at its own.  From there the text goes up to the article
    or main element around it, or else as far as no text is added that repeats across the host.  Blocks are joined by one space; nothing else is dropped but
    menus, forms, adverts, notices, comments and the like.

    Null and empty pages give an empty text; rows that repeat are read alike; an empty table gives an empty result.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    votes = pages.filter("host is not null").select("host", "html").mapInArrow(
        _votes, "host string, path string, size long, depth int, body long, around array<struct<depth:int,block:long,chars:long>>"
    )
    votes = stage(votes.filter("size > 0"), "page-paths")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("size").alias("size"), F.max("depth").alias("depth"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("size"), "path"))
    winners = counted.withColumn("place", place).filter(F.col("place") <= TEMPLATES)
    winners = winners.join(_read_from(votes), ["host", "path"], "left").withColumn("depth", F.coalesce("from_depth", "depth"))
    winners = winners.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path", "depth"))).alias("paths"))
    read = pages.join(sized(stage(winners, "host-paths"), BROADCAST_HOSTS), "host", "left")
    return read.select("page_id", "url", "html", "paths").mapInArrow(_extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(read_documents(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
