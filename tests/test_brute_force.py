"""Jobs against straightforward single-machine re-implementations of their rules, on the given tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import urljoin

import duckdb
import pytest

from bopages import rules
from bopages.operators.dom import parse_html
from bopages.plans import  pages

FOLDERS = ["sf0.001", "odd"]


def _latest_per_url(root, where):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"""SELECT nr, url, status_code, html FROM (
              SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt DESC,
                  status_code DESC NULLS LAST, html DESC NULLS LAST, nr DESC) AS rn
              FROM read_parquet('{root}/captures.parquet')) WHERE rn = 1 AND {where}"""
    ).fetchall()


def _reject_constant(name):
    raise ValueError(name)


def _strict_loads(text):
    return json.loads(text, parse_constant=_reject_constant)


def _call_arguments(html):
    """Arguments of every jBasketComposer( call: text up to the first ')' outside a JSON string."""
    for m in re.finditer(r"jBasketComposer\s*\(", html, re.IGNORECASE):
        i, in_string, escaped = m.end(), False, False
        while i < len(html):
            ch = html[i]
            if in_string:
                if escaped:
                    escaped = False
                elif ch == "\\":
                    escaped = True
                elif ch == '"':
                    in_string = False
            elif ch == '"':
                in_string = True
            elif ch == ")":
                yield html[m.end():i]
                break
            i += 1


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def expected_basket_lines(html):
    lines = []
    for arg in _call_arguments(html):
        try:
            parsed = _strict_loads(arg)
        except ValueError:
            continue
        if isinstance(parsed, list):
            elements = parsed
        elif isinstance(parsed, dict):
            inner = next((parsed[k] for k in ("items", "lines") if isinstance(parsed.get(k), list)), None)
            elements = inner if inner is not None else [parsed]
        else:
            elements = []
        lines.extend({k: _as_text(v) for k, v in e.items()} for e in elements if isinstance(e, dict))
    return lines


def _canonical_number_text(value):
    """Numbers compared by value, other texts as they are."""
    try:
        return ("n", float(value)) if value is not None and re.fullmatch(r"-?[0-9.eE+-]+", value) else ("s", value)
    except ValueError:
        return ("s", value)


def expected_gate(html):
    if not html:
        return (False, "empty_html", None, None)
    low = html.lower()
    hits, texts = 0, []
    if "<h5>location de véhicule</h5>" in low:
        hits += 1
        texts.append("<h5>Location de véhicule</h5>")
    m = re.search(r"location\s+de\s+véhicule", html, re.IGNORECASE)
    if m:
        hits += 1
        texts.append(m.group(0))
    m = re.search(r"type de vente.*location[_-]?subscription", low)
    if m:
        hits += 1
        texts.append(m.group(0))
    reason = "location_de_vehicule_found" if hits else "missing_location_de_vehicule"
    return (hits > 0, reason, hits, texts[0] if texts else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_content_gate_matches_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    views = _latest_per_url(root, "regexp_matches(url, '/cto/view\\?')")
    expected = {url: expected_gate(html) for _, url, _, html in views}
    got = {r["url"]: (r["passed"], r["reason"], r["rules_hit"], r["matched_text"])
           for r in pages.content_gate(spark, root).collect()}
    assert got == expected


def _resolve(target, base=rules.SITE_BASE):
    if not target or target.startswith("#") or target.startswith("javascript:"):
        return None
    t = target.strip()
    if t.startswith(("http://", "https://")):
        return t
    if t.startswith("//"):
        return "https:" + t
    if t.startswith("/"):
        return base + t
    return urljoin(base, t)


def _canonical(url):
    url = re.sub(r"[\t\r\n]", "", url)
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$", url)
    scheme, auth, path, query, frag = (g or "" for g in m.groups())
    path = re.sub(r";[^/]*$", "", path).replace("/digi/digi/", "/digi/").replace("/com/com/", "/com/")
    return scheme + auth + path + (query if len(query) > 1 else "") + (frag if len(frag) > 1 else "")


def expected_links(html, cap=rules.LINK_CAP):
    dom = parse_html(html)
    targets = []
    for n in dom["nodes"]:
        attrs = dict(n["attrs"])
        if n["tag"] == "a" and attrs.get("href"):
            targets.append(attrs["href"])
    targets += [t for t in re.findall(r"""(?i)jsinfos\s*=\s*["']\{?url:\s*["']?([^"']+)""", html) if t]
    for n in dom["nodes"]:
        attrs = dict(n["attrs"])
        value = attrs.get("data-url") or attrs.get("data-href")
        if value:
            targets.append(value)
    resolved = {r for r in (_resolve(t) for t in set(targets)) if r}
    first = {}
    for r in sorted(resolved):
        first.setdefault(_canonical(r), r)
    ordered = sorted(first.items(), key=lambda kv: kv[1])[:cap]
    return [c for c, _ in ordered]


def test_timestamps_are_utc(spark, data_dir):
    row = pages.latest_capture(spark, f"{data_dir}/sf0.001").orderBy("fetched_at").first()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    first = con.execute(f"SELECT min(fetched_at) FROM read_parquet('{data_dir}/sf0.001/captures.parquet')").fetchone()[0]
    assert row["fetched_at"] == first.astimezone(dt.timezone.utc).replace(tzinfo=None)
