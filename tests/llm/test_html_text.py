from __future__ import annotations

import pytest

from flightlens.llm import html_text
from flightlens.llm.html_text import _Page, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="ad">Buy now</div>
<div class="page page-{0}"><div class="post"><h1>Head {0}</h1><p>First &amp;   <b>bo</b>ld<br>text {1}<p>Second&nbsp;part
</div><aside>More</aside><form>Name <input name=x></form><div id="comments"><p>{2}</p></div></div><footer>&copy; me</footer></body>"""


def test_article_only_even_below_a_long_comment(spark):
    pages = [(i, f"https://a.example/{i}", PAGE.format(i, "words " * 60, "I say"), "x") for i in range(6)]
    pages.append((6, "https://a.example/6", PAGE.format(6, "", "Comment " * 400), "x"))
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert texts[6] == "Head 6 First & bold text Second part"
    assert texts[2] == f"Head 2 First & bold text {'words ' * 60}Second part"


def test_the_host_decides_where_a_page_alone_would_err(spark):
    body = '<body><div class="story"><p>{}</p></div><div class="extra"><p>{}</p></div>'
    pages = [(i, "//b.example/", body.format("story " * 30, "extra")) for i in range(5)] + [(5, "//b.example/", body.format("tale", "extra " * 50))]
    pages.append((6, None, body.format("tale", "extra " * 50)))
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts[5] == "tale" and texts[6].startswith("extra")


@pytest.mark.parametrize("frequent", [1, 1000])
def test_a_host_with_many_templates(spark, monkeypatch, frequent):
    monkeypatch.setattr(html_text, "FREQUENT", frequent)
    body = '<body><div class="{0}"><p>{1}</p></div><div class="extra-{0}"><p>{2}</p></div>'
    names = ["story", "essay", "report", "review", "letter", "recipe", "travel", "column"]
    pages = [(10 * k + i, "//d.example/", body.format(name, "tale " * 30, "extra")) for k, name in enumerate(names) for i in range(3)]
    pages += [(10 * k + 9, "//d.example/", body.format(name, name, "extra " * 25)) for k, name in enumerate(names)]
    texts = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [texts[10 * k + 9] for k in range(len(names))] == names


def test_wrappers_named_for_their_layout(spark):
    body = (
        '<body class="has-sidebar"><div class="site-header">Site</div><div class="{0}"><article><header class="entry-header">'
        '<h1>Title</h1><p>By me</p></header><p>{1}</p></article><div class="sidebar"><p>Elsewhere</p></div>'
        '<div id="comments" class="comments"><h2>Replies</h2><p>{2}</p></div></div></body>'
    )
    names = ["has-sidebar", "no-sidebar", "comments-open", "content left-sidebar", "plain"]
    pages = [(i, f"//{i}.example/", body.format(name, "story " * 20, "me too " * 90)) for i, name in enumerate(names)]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in rows} == {"Title By me" + " story" * 20}


def test_deep_nesting_takes_little_memory():
    import tracemalloc

    tracemalloc.start()
    page = _Page('<div class="a-long-class-name">' * 100_000 + "text")
    size = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page.blocks[0][1] == "text" and size < 100 << 20


def test_odd_pages(spark):
    pages = [(1, None, None), (2, "http://c.example", ""), (3, "http://c.example", "plain  text"), (4, "x", "<p>open <b>tag"),
             (5, "http://c.example", "<script>only()</script>"), (5, "http://c.example", "<script>only()</script>")]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == [
        (1, "", 0), (2, "", 0), (3, "plain text", 10), (4, "open tag", 8), (5, "", 0), (5, "", 0)]
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
