"""Order-aware helpers over arrays of structs, used where a page's items need dictionary rules.

The neighbour tests pair each element with the one before it through ``zip_with`` rather than
indexing the array inside a lambda: Catalyst may inline the array's expression into the lambda
body, and an indexed read there would recompute the whole array once per element.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` reads it.

    An expression that is written twice is mostly evaluated twice: always inside lambda functions, and in branches.
    """
    return F.get(F.transform(F.array(value), use), 0)


def first_per_key(arr: Column, key: str) -> Column:
    """Keep the first element of each run of equal ``key`` values (the array is sorted by key)."""
    indexed = F.transform(arr, lambda x, i: F.struct(i.alias("_i"), x.alias("_x")))
    previous = F.concat(F.slice(arr, 1, 1), arr)
    kept = F.zip_with(
        indexed,
        previous,
        lambda a, p: F.when(a.isNotNull() & ((a["_i"] == 0) | ~p[key].eqNullSafe(a["_x"][key])), a["_x"]),
    )
    return F.filter(kept, lambda x: x.isNotNull())


def inline_rows(arr: Column, fields: list[str], pos: str | None = "pos") -> Column:
    """Generator of one row per element with the listed struct fields (and its 0-based position).

    The rows are assembled inside the array first, so nothing downstream extracts fields from
    the generator's output; extracting them afterwards lets the optimizer push one copy of the
    array expression per extracted field below the generator.
    """

    def row(x: Column, i: Column) -> Column:
        cols = ([i.alias(pos)] if pos else []) + [x[f].alias(f) for f in fields]
        return F.struct(*cols)

    return F.inline(F.transform(arr, row))
