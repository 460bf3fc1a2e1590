"""The page parser reads plain markup in one go, with the same result as tag by tag."""

from __future__ import annotations

import random
from html.parser import HTMLParser

from bopages.operators import dom

#: Made-up pieces of markup, whole and broken.
PIECES = [
    "<", "</", ">", "/>", "=", '"', "'", " ", "\n", "\x0b", "x", "é", "&", "&amp;", "&lt", "1", "-", "<!--", "-->", "<![x[", "]]>", "<?",
    "td", "script", "<b>", "</b>", '<p class="a b">', "<img src='x'>", "<a href='?a=1&amp;b=2' id>", "<br/>", "<li>", "<TR>", "<td>", "</td >",
    "<script>", "</SCRIPT>", "<textarea>", "</textarea>", "<title>",
]


def test_plain_markup_is_read_as_tag_by_tag(monkeypatch):
    choose = random.Random(5)
    pages = ["".join(choose.choices(PIECES, k=choose.randint(1, 20))) for _ in range(5000)]
    quick = [dom.parse_html(page) for page in pages]
    monkeypatch.setattr(dom._Builder, "parse_starttag", HTMLParser.parse_starttag)
    assert quick == [dom.parse_html(page) for page in pages]


def test_plain_tags_need_no_tolerant_parsing(monkeypatch):
    tolerant = []
    check = HTMLParser.check_for_whole_start_tag
    monkeypatch.setattr(HTMLParser, "check_for_whole_start_tag", lambda self, i: tolerant.append(i) or check(self, i))
    page = dom.parse_html('<body>' + '<p class="a">text <b id=\'x\'>bold</b></p>' * 50 + "</body>")
    assert len(page["nodes"]) == 101 and not tolerant
