"""The main text of made-up pages: what stays, what goes, and broken markup."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from vigie.llm.main_text import extract_main_text, main_text

LONG = "A paragraph that goes on for long enough to look like an article, with a second clause and a third."
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t = "</p><p>no";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="cookie-notice"><p>{LONG}</p></div><div class="ad">Buy now, and buy a lot of it today.</div>
%s
<aside><p>{LONG}</p></aside><form><label>Mail</label><input><p>Subscribe to all of our letters.</p></form>
<section id="comments"><h3>Comments</h3><p>{LONG}</p></section><footer>&copy; Site</footer></body></html>"""
STORY = f"<h1>The  headline</h1><p>{LONG}<p>Short &amp; sweet.</p><ul><li>One<li>Two</ul><p>a<br>b&nbsp; c <b>d</b>e</p>"
TEXT = ["The headline", LONG, "Short & sweet.", "One", "Two", "a b c de"]


@pytest.mark.parametrize("wrapper", ["<article>%s</article>", "<main><div>%s</div></main>", '<div class="post">%s</div>', "%s"])
def test_only_the_article_stays(wrapper):
    assert main_text(PAGE % (wrapper % STORY)).split("\n\n") == TEXT


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), (" \n ", ""), ("just text", "just text"), (PAGE % "", ""),
    ("<p>unclosed <b>bold<p>next", "unclosed bold\n\nnext"),
    ("<article><p>Tiny.</p></article><p>" + LONG, "Tiny."),
    ("<p>before</p><!-- never closed <p>after</p>", "before"),
    ("<p>cut off</p><a href='x", "cut off"),
    ("<![odd[ x ]]><p>marked &#x41;&#0;</p>", "marked A�"),
    (f"<article><p>{LONG}</p><article><p>A reader's comment.</p></article></article>", LONG),
    (f"<form id=page><main><p>{LONG}</p></main><label>Find</label></form>", LONG),
    (f'<div class="has-sidebar"><p>{LONG}</p><p hidden>No</p><p style="display: none">No</p></div>', LONG),
    (f"<p>{LONG} <span class=ad>Buy</span> More.</p>", f"{LONG} More."),
    (f'<article><h1>T</h1><div class="shareButtons">Tell a friend</div><p>{LONG}</p></article>', f"T\n\n{LONG}"),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_menus_without_marks_have_too_many_tags():
    menu = "<div>" + "".join(f"<div><a href=/{i}><b>Topic</b></a></div>" for i in range(12)) + "</div>"
    assert main_text(f"<body>{menu}<div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></body>").split("\n\n") == [LONG, "Short.", LONG]


def test_very_long_and_deep_pages_take_linear_time():
    started = time.monotonic()
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000).count(LONG) == 20_000
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<p>x</p>" + "<!-- " * 100_000) == "x"
    assert main_text("<p>x</p>" + "<a " * 100_000) == "x"
    assert time.monotonic() - started < 60


def test_columns_of_pages(spark):
    pages = spark.createDataFrame([(1, STORY, "t"), (1, STORY, "t"), (None, None, None)], "page_id long, html string, text string")
    found = pages.select("*", extract_main_text(F.col("html")).alias("main")).collect()
    assert [r.main for r in found] == ["\n\n".join(TEXT)] * 2 + [""]
    assert pages.limit(0).select(extract_main_text(F.col("html"))).collect() == []
