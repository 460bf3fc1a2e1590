"""URL expressions for the link table: resolve against the site base, canonicalise, tag.

All of them are plain Spark column expressions, so the link jobs stay inside whole-stage
code generation; only the raw targets come out of the DOM pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import arrays as A
from bopages.functions import text as T

# scheme:, //authority, path, ?query, #fragment (the generic URI layout).
# A URL that is canonical as it stands, unless its path doubles a folder.
_PLAIN_URL = r"^[A-Za-z0-9:/=&.,_%+~\-]*(\?[A-Za-z0-9:/=&.,_%+~?\-]+)?\z"
_DOUBLED = ["/digi/digi/", "/com/com/"]
_URI = r"^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URI, group)


def remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments of a relative path; ``..`` above the root is discarded.

    The result always starts with ``/``; a trailing ``.`` or ``..`` leaves a trailing slash.
    """
    parts = F.split(path, "/")
    # Empty segments other than the last collapse, as in urljoin ("a//b" -> "/a/b").
    segments = F.filter(parts, lambda s, i: (s != "") | (i == F.size(parts) - 1))
    resolved = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(parts, -1)
    resolved = F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)
    return F.concat(F.lit("/"), F.array_join(resolved, "/"))


def is_dropped_target(target: Column) -> Column:
    """Targets that are not links: empty, fragment-only or script (tested before trimming)."""
    return target.isNull() | (target == "") | target.startswith("#") | target.startswith("javascript:")


def resolve(target: Column, base: str = rules.SITE_BASE) -> Column:
    """Absolute URL of a link target, made absolute against the site base (not the page URL).

    Absolute http(s) targets stay; ``//host`` gets the base scheme; ``/path`` gets the base;
    other schemes (``mailto:``) stay; anything else is a relative reference against the base
    itself, with dot segments removed.  NULL for dropped targets.
    """
    scheme = base.split("://", 1)[0]

    def relative(rel: Column) -> Column:
        rel_path = _part(rel, 3)
        # A reference holding only ?query or #fragment keeps the base path (which is empty).
        only_suffix = (rel_path == "") & (_part(rel, 1) == "") & (_part(rel, 2) == "")
        path = F.when(only_suffix, F.lit("")).otherwise(A.once(rel_path, remove_dot_segments))
        return F.concat(F.lit(base), path, _part(rel, 4), _part(rel, 5))

    def absolute(t: Column) -> Column:
        return (
            F.when(t.startswith("http://") | t.startswith("https://"), t)
            .when(t.startswith("//"), F.concat(F.lit(scheme + ":"), t))
            .when(t.startswith("/"), F.concat(F.lit(base), t))
            .when(t.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), t)
            # Relative references are joined the way URL parsers do it, which drops tabs and line breaks.
            .otherwise(A.once(F.regexp_replace(t, "[\t\r\n]", ""), relative))
        )

    return F.when(~is_dropped_target(target), A.once(T.strip(target), absolute))


def canonical(url: Column) -> Column:
    """Canonical form: doubled ``/digi/`` and ``/com/`` collapsed, ``;params`` dropped, empty ``?``/``#`` dropped.

    Tabs and line breaks are removed first, as URL parsers do.
    """
    return A.once(url, lambda u: F.when(u.rlike(_PLAIN_URL) & ~_contains_any(u, _DOUBLED), u).otherwise(_rebuilt(u)))


def _rebuilt(url: Column) -> Column:
    """The canonical form put together from the parts of any URL."""
    return A.once(F.regexp_replace(url, "[\t\r\n]", ""), _joined_parts)


def _joined_parts(url: Column) -> Column:
    scheme = _part(url, 1)
    authority = _part(url, 2)
    path = _part(url, 3)
    path = F.regexp_replace(path, ";[^/]*$", "")
    path = F.replace(path, F.lit("/digi/digi/"), F.lit("/digi/"))
    path = F.replace(path, F.lit("/com/com/"), F.lit("/com/"))
    query = _part(url, 4)
    fragment = _part(url, 5)
    return F.concat(
        scheme,
        authority,
        path,
        F.when(F.length(query) > 1, query).otherwise(F.lit("")),
        F.when(F.length(fragment) > 1, fragment).otherwise(F.lit("")),
    )


def _contains_any(c: Column, words: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [c.contains(w) for w in words])


def _ends_any(c: Column, suffixes: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [c.endswith(s) for s in suffixes])


def link_type(url: Column) -> Column:
    """First matching type on the lower-cased URL: tab, contact, vehicle, biz, doc, dangerous, other."""

    def first_of(low: Column) -> Column:
        out = F.when(_contains_any(low, rules.LINK_DANGEROUS_WORDS), F.lit("dangerous")).otherwise(F.lit("other"))
        out = F.when(_ends_any(low, rules.LINK_DOC_SUFFIXES), F.lit("doc")).otherwise(out)
        for name, words in reversed(rules.LINK_TYPES):
            out = F.when(_contains_any(low, words), F.lit(name)).otherwise(out)
        return out

    return A.once(F.lower(url), first_of)


def link_scope(url: Column) -> Column:

    def first_of(low: Column) -> Column:
        out = F.lit("other")
        for name, words in reversed(rules.LINK_SCOPES):
            out = F.when(_contains_any(low, words), F.lit(name)).otherwise(out)
        return out

    return A.once(F.lower(url), first_of)


def is_dangerous(url: Column) -> Column:
    return A.once(F.lower(url), lambda low: _contains_any(low, rules.DANGEROUS_ACTIONS))


def is_heavy(url: Column) -> Column:
    return A.once(F.lower(url), lambda low: _ends_any(low, rules.HEAVY_SUFFIXES))
