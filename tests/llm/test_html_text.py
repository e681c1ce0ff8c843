"""Test main-text extraction on synthetic pages with known article text."""

import re
from html import unescape
from time import process_time

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal
from vitalpanel.llm.html_text import (
    extract_main_text,
    gaussian_smoothing,
    extract_article_text,
    two_means_threshold,
)
from vitalpanel.llm.queries import page_texts
from vitalpanel.sources.tables import create_small_table

A = generate_text(1, 70)
B = generate_text(2, 90)
C = generate_text(3, 40)
ARTICLE = f"<h1>Title</h1><p>{A}</p><p>Short.</p><h2>Part</h2><p>{B}</p><p>End.</p>"
TEXT = f"Title {A} Short. Part {B} End."
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 60)}</p></div>" for n in range(10, 15)
)

LAYOUTS = {
    "semantic": f"""<header>{C}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside>{C}</aside><footer>{C}</footer>""",
    "classes": f"""<div class="cookieNotice">{C}</div><div class="page has-sidebar">
        <div class="post tag-cookies">{ARTICLE}</div><div class="side sidebar-left">{B}</div></div>
        <ol class="comment-list"><li>{COMMENTS_HTML}</ol><div role="contentinfo">{C}</div>""",
    "nameless": f"""<div>{LINKS}</div><div>We use cookies.</div><div>{ARTICLE}</div>
        <div><h3>More</h3>{LINKS}</div><div>{COMMENTS_HTML}</div><div>All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Buy now<tr><td>Imprint</table>",
    "interrupted": f"""<article><h1>Title</h1><p>{A}</p><div class="ad">{C}</div><p>Short.</p>
        <form><p>{C}<input></form><h2>Part</h2>{LINKS}<p>{B}<span class="share">Share</span></p>
        <p hidden>{C}</p><script>x = "<p>{C}</p>"</script>
        <p>End.<button><div>Like</div></button>""",
    "split": f"""{LINKS}<h1>Title</h1><div class="k"><p>{A}</p><p>Short.</p></div><div id="ad-2">Buy
        </div><div class="k"><h2>Part</h2><p>{B}</p><p>End.</p></div>
        <div class="z">Imprint</div>""",
    "nameless_advert": f"<div>{ARTICLE.replace('<h2>', '<div><p>Buy now</div><h2>')}</div>{LINKS}",
    "boxed_paragraphs": f"""<div class="a">We use cookies.</div><div><h1>Title</h1></div>
        <div class="p">{A}</div><div class="p">Short.</div><h2>Part</h2><div class="p">{B}</div>
        <div class="p">End.</div><div class="z">All rights reserved.</div>""",
    "article_header": f"""<header><h1>Site</h1></header><article><header><h1>Title</h1>
        <p>By a writer</header>{ARTICLE.removeprefix("<h1>Title</h1>")}</article>""",
    "misnamed_wrapper": f"""<form><div class="sidebar-layout"><div>{ARTICLE}</div>
        <div class="sidebar">{C}</div></div></form>""",
    "nested_comments": f"""<main><h1>Title</h1><article>{ARTICLE.removeprefix("<h1>Title</h1>")}
        <section><article><p>{C}</article><article><p>{B}</article></section></article></main>""",
    "in_a_form": f"<form>{LINKS}<div role='main'>{ARTICLE}</div><div>{C}</div></form>",
    "wrapped_parts": f"""{LINKS}<div><section><div class="t"><h1>Title</h1><p>{A}</p><p>Short.</p>
        </div></section><div class="z">Buy now</div><section><div class="t"><h2>Part</h2>
        <p>{B}</p><p>End.</p></div></section></div><div>All rights reserved.</div>""",
    "headed_comments": f"""<article>{ARTICLE}<section><h3>5 <b>Comments</b></h3>{COMMENTS_HTML}</section>
        <div><h2>Related posts</h2><p>{C}</p></div></article>""",
    "run_together_names": f"""<article>{ARTICLE}<ol class="commentlist"><li>{C}</ol>
        <div class="adbox">{C}</div><div id="cookiebar">{C}</div>
        <div itemprop="comment">{C}</div></article>""",
    "form_without_headline": f"<form>{LINKS}<div>{ARTICLE.replace('h1>', 'h2>')}</div></form>",
    "site_headline": f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap">
        <article>{ARTICLE.replace("h1>", "h2>")}</article><div class="sidebar">{C}</div></div>""",
    "line_breaks": f"{LINKS}<div>Title<br>{A}<br><br>Short.<br>Part<br>{B}<br>End.</div>",
}
FRAGMENTS = (
    """<p> </p> <div> </div> <li> <a_href> </a> <b> </b> <br> <article> </article> <nav>
    <td> <tr> <button> </button> <p_hidden> <script> </script> <!-- --> <![x <? & &# <
    word""".split()
)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p {}</style><body class='nav-up'>"
    assert extract_article_text(head + LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"{LINKS}<form><p>{A}</p></form><footer>Imprint</footer>",
        f"{LINKS}<div class='sidebar'><article>{A}</article><article>{B}</article></div>",
        f"<section id='comments'><article>{A}</article></section>",
    ],
    ids=["form", "teasers", "comment"],
)
def test_boilerplate_only_page_yields_empty_text(page):
    assert extract_article_text(page) == ""


def test_comments_heading_does_not_truncate_article():
    page = f"<article><p>{A}</p><h2>Comments</h2><p>{B}</p></article>"
    assert extract_article_text(page) == f"{A} Comments {B}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> A &amp;\n\t B &lt;b&gt; caf&eacute; &#x1F600; un<i>br</i><a href>ok</a>en<p>Hi"
    assert extract_article_text(page) == "A & B <b> café 😀 unbroken Hi"


def test_prefers_short_article_over_long_notice():
    assert (
        extract_article_text(f"<div>{C}</div><article><p>A few words.</article>")
        == "A few words."
    )


def test_smoothing_and_clustering():
    smoothed = gaussian_smoothing(np.array([0.0] * 6 + [1.0] + [0.0] * 6), 1.0)
    assert smoothed[5] / smoothed[6] == pytest.approx(np.exp(-0.5))
    np.testing.assert_allclose(gaussian_smoothing(np.full(2, 3.0), 4.0), 3.0)
    assert two_means_threshold(np.array([9.0, 1, 2, 3, 11])) == 6


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_malformed_html_does_not_raise(fragments):
    text = extract_article_text("".join(fragments).replace("_", " "))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>Cut off <a href='/ne", "Cut off"),
        ("<p>Before <!-- never <b>closed", "Before"),
        ('<p>One <img src="x.png> two<p>three', "One two three"),
        ("<p>1 < 2 &amp", "1 < 2 &"),
    ],
)
def test_strips_unterminated_markup(page, text):
    assert extract_article_text(page) == text


# Deliberately malformed pages, each paired with its expected visible word count.
MALFORMED_PAGES = {
    "nested_quotes": ("<blockquote>word " * 40_000, 40_000),
    "stray_ends": ("<b><p>" + "<i>word " * 40_000 + "</b>" * 40_000, 40_000),
    "open_tags": ("word " + "<a " * 40_000, 1),
    "open_comments": ("word " + "<!--x>" * 40_000, 1),
}


@pytest.mark.parametrize("name", MALFORMED_PAGES)
def test_parses_malformed_pages_in_linear_time(name):
    page, n_words = MALFORMED_PAGES[name]
    start_time = process_time()
    assert extract_article_text(page).split() == ["word"] * n_words
    assert process_time() - start_time < 5


def test_extracts_text_from_sample_pages(spark, medium_data):
    expected = []
    for page_id, url, html in pd.read_parquet(
        f"{medium_data}/pages.parquet"
    ).to_numpy():
        article = re.search("(?s)<article>(.*)</article>", html)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, medium_data), expected)


def test_handles_edge_case_rows(spark):
    pages = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "no markup": "no markup",
        f"<p>a &#{'9' * 5000}; b": "a \ufffd b",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{C}" * 10_000: " ".join([C] * 10_000),
    }
    rows = [(html, "old") for html in pages] * 2
    result = extract_main_text(
        with_conflicting_columns(
            create_small_table(spark, rows, "html string, text string")
        )
    )
    assert_rows_equal(result.select("html", "text"), [*pages.items()] * 2)
