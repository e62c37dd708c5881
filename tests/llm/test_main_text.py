"""Minimum cuts against all labellings, and pages with every kind of boilerplate.

The pages are made up for the test.
"""

import itertools
import random

import pytest

from sitelens.llm import main_text as mt

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var x = "</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a> <p>A slogan that is quite long and reads like a sentence of prose.</p></header>
<nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice"><p>We use cookies to make this site better for all of our readers, as they say.</p></div>
<article><header><h1>A  heading&nbsp;&amp; more</h1></header><p>First <b>bold<br>line</b> with a <a href="/x">link</a>.
<p>Short.</p><div class="ad"><p>Buy this now, it is the best thing you will ever own, they say.</p></div>
<ul><li>Point one</li><li>Point &lt;two&gt;</li></ul>
<form><input name="q"><p>Sign up for our letter to get all of the news each day.</p></form>
<section id="comments"><article><p>A reader writes a rather long comment about the article above this line.</p></article></section>
</article><aside><p>Other articles that you may like to read, with a long description.</p></aside>
<footer><p>All rights reserved by the people who made this page for the test.</p></footer></body></html>"""


def test_only_the_article_is_left():
    assert mt.main_text(PAGE) == "A heading & more\nFirst bold line with a link.\nShort.\nPoint one\nPoint <two>"


def test_page_without_an_article_element():
    prose = "This is a paragraph of plain prose that is long enough to look like the text of a page, and it goes on."
    menu = "".join(f'<div><a href="/{i}">Entry {i}</a></div>' for i in range(8))
    html = f"<body><div>{menu}</div><div><h2>Heading</h2><div>{prose}</div><div>Yes.</div><div>{prose}</div></div><div>{menu}</div>"
    assert mt.main_text(html) == f"Heading\n{prose}\nYes.\n{prose}"


ARTICLE = """<p>This is the text of the article, long enough to look like a sentence of prose.</p><p>Short.</p>
<p><a href="/x">All of it a link</a></p><p>It ends with another sentence that is long enough.</p>"""
LINES = [
    "This is the text of the article, long enough to look like a sentence of prose.", "Short.", "All of it a link",
    "It ends with another sentence that is long enough.",
]


@pytest.mark.parametrize("page", [
    '<main class="site-main has-sidebar">{}</main>',
    '<article class="post comments-open">{}</article>',
    '<div class="wrap header-fixed"><article>{}</article></div>',
    '<form id="page"><nav><a href="/">Home</a></nav><article>{}</article><footer>All rights reserved by those who made this.</footer></form>',
])
def test_outer_elements_do_not_hide_an_article(page):
    assert mt.main_text(page.format(ARTICLE)).split("\n") == LINES


def test_the_cut_overrules_the_classifier():
    weights = {text: weight for text, weight, _ in mt.blocks(f"<form><article>{ARTICLE}</article></form>")}
    # A line of links in a page-wide form looks like a menu, but it stands between sentences.
    assert weights["All of it a link"] < 0
    assert mt.main_text(f"<form><article>{ARTICLE}</article></form>").split("\n") == LINES


def test_minimum_cut_equals_enumeration():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randint(1, 9)
        weights = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}

        def cost(kept):
            split = sum(c for (a, b), c in edges.items() if kept[a] != kept[b])
            return split + sum(abs(w) for w, k in zip(weights, kept) if (w > 0) != k)

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(mt.cut(weights, edges)) - best) < 1e-6


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "<article><p>a < b</article>"), (5, "<script>"), (6, "<p" + "<" * 5000), (4, "<article><p>a < b</article>")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, html string, text string")
    rows = mt.with_main_text(df).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows)[:3] == [(1, "", 0), (2, "", 0), (3, "", 0)]
    assert [r.text for r in rows if r.page_id == 4] == ["a < b"] * 2
    assert mt.with_main_text(df.limit(0)).count() == 0
