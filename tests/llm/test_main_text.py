"""Articles come out whole and alone."""

from __future__ import annotations

import pytest

from tessera.llm.main_text import main_text, page_articles

LONG = "A sentence, with commas, that goes on for a while, as articles do."
MENU = '<nav><ul><li><a href="/a">One</a></li></ul></nav>'


def test_unclosed_paragraphs_and_surroundings():
    html = (
        f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>{MENU}'
        '<!-- ad --><div class="ad">Buy, buy, buy.</div><article><h1>Title &amp; more</h1><p><b>First\n  part.<br><p>Second&nbsp;one<br>here</p>'
        '<div class="comments"><p>Me too</p></div></article><footer>&copy; x</footer></body></html>'
    )
    assert main_text(html) == "Title & more\n\nFirst part.\n\nSecond one here"
    assert main_text(html[: html.index("here")]) == "Title & more\n\nFirst part.\n\nSecond one"


def test_container_without_article_tag():
    html = (
        f'<body><div id="top">{MENU}<a href="/">Home</a></div><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p><ul><li>Item</li></ul></div>'
        f'<div class="sidebar"><p>{LONG}</p></div><div><a href="x">{LONG}</a></div><form>Search <input></form></body>'
    )
    assert main_text(html) == f"Head\n\n{LONG}\n\n{LONG}\n\nItem"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<script>x") == main_text(MENU) == ""
    assert main_text("plain text &lt;b&gt;") == "plain text <b>"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 10) == "deep"
    assert main_text("<p>" + "long, " * 50_000) == ("long, " * 50_000).strip()


def test_table(spark, scratch):
    rows = [(1, "u", f"<article><p>{LONG}</article>", "x"), (1, "u", f"<article><p>{LONG}</article>", "x"), (None, None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted(page_articles(spark, scratch).collect(), key=str)
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, LONG, len(LONG))] * 2 + [(None, "", 0)]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/none/pages.parquet")
    assert page_articles(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("wrapper", [
    '<div class="content with-sidebar">{}</div>', '<div class="post no-comments">{}</div>', '<form action="/">{}</form>',
    '<div class="page has-sidebar"><article>{}</article></div>',
])
def test_layouts_named_after_what_lies_beside(wrapper):
    article = "".join(f"<p>Sentence {i} of the article, which goes on, and on, for a while.</p>" for i in range(6))
    beside = '<div class="sidebar"><p>Latest posts, tags, and more of them.</p></div><div class="ad">Buy now, cheap, today!</div>'
    found = main_text(f"<html><body>{wrapper.format(article + beside)}</body></html>")
    assert found.startswith("Sentence 0") and found.count("Sentence") == 6 and "Buy" not in found and "Latest" not in found
