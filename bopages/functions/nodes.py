"""Selector helpers over the flat node struct made by ``bopages.operators.dom``.

A page's DOM is ``dom.nodes`` (elements in document order, ``i`` equal to the array index) and
``dom.pieces`` (its trimmed text nodes).  These helpers build Spark higher-order expressions that
select elements and read their text, so extraction rules run in the JVM, per page, without a
shuffle.  Supported selector forms are the ones the rules need: tag, class token, class substring,
attribute presence, attribute substring, their conjunctions, lists in document order and searches
within an element.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bopages.functions import arrays as A

Pred = Callable[[Column], Column]

DOM = "dom"
_NODE = "struct<i:int,e:int,p:int,tag:string,attrs:map<string,string>,ps:int,pe:int>"


def nodes(dom: str = DOM) -> Column:
    return F.col(dom)["nodes"]


def pieces(dom: str = DOM) -> Column:
    return F.col(dom)["pieces"]


def attr(n: Column, name: str) -> Column:
    return F.try_element_at(n["attrs"], F.lit(name))


def tag(name: str) -> Pred:
    return lambda n: n["tag"] == name


def tags(*names: str) -> Pred:
    return lambda n: n["tag"].isin(*names)


def has_class(token: str) -> Pred:
    """``.token``: the class attribute lists the token.  Only lists that contain its letters are split."""
    return lambda n: class_contains(token)(n) & F.array_contains(F.split(attr(n, "class"), r"[ \t\n\r\f]+"), F.lit(token))


def class_contains(sub: str) -> Pred:
    """``[class*=sub]``: the class attribute value contains the substring."""
    return lambda n: F.coalesce(attr(n, "class").contains(sub), F.lit(False))


def has_attr(name: str) -> Pred:
    return lambda n: F.map_contains_key(n["attrs"], F.lit(name))


def attr_contains(name: str, sub: str) -> Pred:
    return lambda n: F.coalesce(attr(n, name).contains(sub), F.lit(False))


def any_of(*preds: Pred) -> Pred:
    return lambda n: reduce(lambda a, b: a | b, [p(n) for p in preds])


def all_of(*preds: Pred) -> Pred:
    return lambda n: reduce(lambda a, b: a & b, [p(n) for p in preds])


def select(pred: Pred, dom: str = DOM) -> Column:
    """All matching elements, in document order."""
    return F.filter(nodes(dom), pred)


def first(pred: Pred, dom: str = DOM) -> Column:
    """First matching element in document order, or NULL."""
    return F.get(select(pred, dom), 0)


def descendants(x: Column, dom: str = DOM) -> Column:
    """Descendants of element ``x`` in document order.

    Nodes are stored in pre-order and ``e`` is the index of an element's last descendant, so its
    subtree is the slice ``[i + 1, e]``: the cost is the subtree's size, not the page's.
    """
    return F.when(x.isNotNull() & (x["e"] > x["i"]), F.slice(nodes(dom), x["i"] + 2, x["e"] - x["i"])).otherwise(
        F.array().cast("array<" + _NODE + ">")
    )


def within(x: Column, pred: Pred, dom: str = DOM) -> Column:
    """Descendants of element ``x`` that match, in document order."""
    return F.filter(descendants(x, dom), pred)


def first_within(x: Column, pred: Pred, dom: str = DOM) -> Column:
    return F.get(within(x, pred, dom), 0)


def parent(x: Column, dom: str = DOM) -> Column:
    return F.when(x["p"] >= 0, F.get(nodes(dom), x["p"]))


def text(x: Column, dom: str = DOM, sep: str = "") -> Column:
    """Text of an element: its trimmed text nodes joined by ``sep`` (NULL for a NULL element)."""
    return A.once(x, lambda n: F.when(n.isNotNull(), F.array_join(F.slice(pieces(dom), n["ps"] + 1, n["pe"] - n["ps"]), sep)))


def first_text(pred: Pred, dom: str = DOM) -> Column:
    """Text of the first element matching ``pred`` (empty text becomes NULL)."""
    return A.once(text(first(pred, dom), dom), lambda t: F.when(t != "", t))


def first_nonempty_text(preds: list[Pred], dom: str = DOM) -> Column:
    """Selectors tried in order: the first whose first match has non-empty text wins."""
    return F.coalesce(*[first_text(p, dom) for p in preds])
