"""Tests for main-text extraction on synthetic sites and malformed HTML."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from objectframe.llm import jobs
from objectframe.llm.html_tree import Page
from objectframe.llm.main_text import main_text
from objectframe.llm.site_templates import extract_main_text
from tests.llm.support import (
    random_text,
    read_rows,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_text_from_markup(markup: str) -> str:
    return main_text(Page(markup), set(), set())


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b<b>c</b>&nbsp;d</p><p></p><DIV>e<br>f</div>g", "a bc d\ne\nf\ng"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2",
            "<p> &amp; é😀 &bogus; 1 < 2",
        ),
        ("<p><b>a<p>b</b> c<ul><li>d<li>e</ul></span></p>f", "a\nb c\nd\ne\nf"),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a",
            "a",
        ),
        ("<p title='>'>a<img alt=\"<p>\"><svg/>b<script>never closed", "ab"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>a</p><aside>s</aside><footer>f",
            "a",
        ),
        (
            "<div class='cookieNotice'>c</div><div id=ad-2>d</div><p class='read loaded'>a",
            "a",
        ),
        (
            "<p>a<form><label>Mail</label><button>Go</button></form><p hidden>h<p>b",
            "a\nb",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div><p>See <a href=/y>it</a>",
            "See it",
        ),
        ("<p>out<article><header><h1>T</h1></header><p>a<div class=comments>c", "T\na"),
        (
            "<article><h1>T</h1><p>a</article><section><article>a long comment</article>",
            "T\na",
        ),
        (
            "<h1>T</h1><p>the story</p><div><article>box</article></div>",
            "T\nthe story\nbox",
        ),
        (
            "<form><div class='sidebar-left'><main><p>a</main><aside>s</aside></div></form>",
            "a",
        ),
        ("<div class='has-sidebar'><h2 id=share-prices>Shares</h2></div>", "Shares"),
        (
            "<div>hi</div><div><h1>Title</h1><p>the whole story</div>",
            "Title\nthe whole story",
        ),
        (
            "<div class=x><h1>T</h1><p>first part<p>second part</div>"
            "<div class=y><div><p>I liked it</div><div><p>So did I</div></div>",
            "T\nfirst part\nsecond part",
        ),
        (
            "<section><h1>T</h1><p>a long start</section><section><p>end",
            "T\na long start\nend",
        ),
        (
            "<div><h1>T</h1></div><div><p>the body<table><tr><td>1<td>2",
            "T\nthe body\n1\n2",
        ),
        (
            "<div>a long first block</div><h2>then</h2><div>more",
            "a long first block\nthen\nmore",
        ),
        (
            "<table><tr><td>side<td><h1>T</h1><p>the story<tr><td>imprint",
            "T\nthe story",
        ),
        ("<pre>x = 1 <span class=hljs-comment># one</span></pre>", "x = 1 # one"),
        ("<nav>only a menu</nav>", ""),
        ("plain text", "plain text"),
    ],
)
def test_extracts_main_text_from_markup(markup, text):
    assert extract_text_from_markup(markup) == text


@pytest.mark.parametrize(
    "mark",
    "class=commentlist class=usercomments id=sitefooter class=topnav id=leftsidebar class=adslot "
    "id=cookiebar class=sharebuttons class=relatedposts itemprop=comment".split(),
)
def test_detects_boilerplate_keywords_in_compound_attribute_values(mark):
    assert (
        extract_text_from_markup(
            f"<article><h1>T</h1><p>the story</p><div {mark}><p>x</div>"
        )
        == "T\nthe story"
    )


@pytest.mark.parametrize(
    "name", "commentary shareholders naval address lead subhead".split()
)
def test_ignores_boilerplate_keywords_inside_unrelated_words(name):
    assert (
        extract_text_from_markup(
            f"<article><h1>T</h1><div class={name}><p>the story</div>"
        )
        == "T\nthe story"
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<a x='", "<!--", "<li>", "<article>", "<"]
)
def test_large_malformed_markup_is_parsed_in_one_pass(piece):
    assert extract_text_from_markup(
        "<p>start&#" + "9" * 5000 + piece * 50_000
    ).startswith("start")


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(
            "< > / p li td a article nav script = ' ! -- & x".split() + [" "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_text_from_markup("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line.strip()
    )


@pytest.mark.parametrize(
    "plans", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "salted"]
)
def test_removes_recurring_subtrees_per_host(spark, frame, plans):
    slogan, cases = "Read by millions", []
    for n in range(12):
        story = random_text(n, 8)
        generic_html = (
            f"<div class=c{n}>\n<i>{slogan}</i></div><p>{story} <b>said</b></p>"
        )
        cases.append((f"https://u@A.example:80/{n}", generic_html, f"{story} said"))
        quote = f"<p>{slogan}" * (n % 3 == 0)
        article_html = f"<article><p>{story}{quote}<p>Subscribe now</article>"
        cases.append(
            (f"//b.example?{n}", article_html, story + f"\n{slogan}" * (n % 3 == 0))
        )
        cases.append(
            (f"http://copies.example/{n}", f"<!-- {n} --><p>Same story", "Same story")
        )
        report = story if n % 3 else "A reprint"
        cases.append(
            (f"//c.example/{n}", f"<nav>{n}</nav><div><main><p>{report}", report)
        )
        cases.append((None, generic_html, f"{slogan}\n{story} said"))
    cases.append(("http://other.example/", cases[0][1], f"{slogan}\n{cases[0][2]}"))
    pages_df = frame(
        PAGE_SCHEMA, *((n, url, markup) for n, (url, markup, _) in enumerate(cases))
    )
    with settings(spark, plans):
        result_df = extract_main_text(pages_df).select("page_id", "text")
        assert_rows(result_df, [(n, text) for n, (*_, text) in enumerate(cases)])


def test_handles_edge_case_pages(frame):
    long_text = random_text(1, 200_000)
    pages = [
        (1, "http://a/", None),
        (None, "no url", ""),
        *[(2, "http://a/", f"<p>{long_text}")] * 2,
    ]
    pages_df = with_conflicting_columns(frame(PAGE_SCHEMA, *pages)).selectExpr(
        "*", "1 AS text"
    )
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text", "host"),
        [(1, "", "extra"), (None, "", "extra"), *[(2, long_text, "extra")] * 2],
    )
    assert rows(extract_main_text(frame(PAGE_SCHEMA))) == []


def test_job_extracts_article_text_from_sample_corpus(spark, export):
    expected = []
    for page_id, url, markup in read_rows(export, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.html_main_text(spark, export), expected)
