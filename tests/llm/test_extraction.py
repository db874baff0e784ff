from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm.extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)
from tillhouse.operators.frames import literal_frame

FIRST, SECOND, OTHER = (
    generate_text(Random(seed), num_words)
    for seed, num_words in ((1, 70), (2, 50), (3, 25))
)
ARTICLE = (
    f"<h1>Title</h1><p>{FIRST}</p><p>So.</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
)
EXPECTED_TEXT = f"Title {FIRST} So. Part {SECOND} End."
MENU = "<ul>" + "<li><a href='/x'>Somewhere</a></li>" * 6 + "</ul>"
COMMENTS_HTML = (
    f"<div class='k'><div><b>someone</b> wrote</div><p>{OTHER}</p></div>" * 3
)

LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{MENU}</nav><main><article>{ARTICLE}</article><aside><p>{OTHER * 9}</p>"
    f"</aside><section id='comments'><p>{OTHER * 9}</p></section></main><footer>{OTHER}</footer>",
    "named": f"<div class='cookieNotice'>{OTHER}</div><div class='page has-sidebar'><div class='post'>{ARTICLE}</div>"
    f"<div id='side_bar'>{OTHER * 9}</div></div><form><label>{OTHER}</label></form>",
    "nameless": f"<div><div>{MENU}</div><div>Buy now</div><div>{ARTICLE}</div><div>{COMMENTS_HTML}</div><div>{MENU}</div>"
    f"<div>{OTHER}</div></div>",
    "flat": f"<div>Site</div>{MENU}{ARTICLE}{MENU}<div><i>(c)</i> <i>us</i></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{OTHER}</table>",
    "interrupted": f"<article>{ARTICLE}</article>".replace(
        "<h2>", f"<div class='ad-slot'>{OTHER}</div>{MENU}<h2>"
    ),
    "sections": f"{MENU}<div><h1>Title</h1><div class='t'><p>{FIRST}<p>So.</div><h2>Part</h2>"
    f"<div class='t'><p>{SECOND}<p>End.</div></div>",
    "own header": f"<article><header><h1>Title</h1><p>by someone</p></header>{ARTICLE[14:]}<article>{OTHER}</article>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div></form>",
    "misleading wrapper": f"<div class='layout-sidebar'><div>{ARTICLE}</div><div class='sidebar'>{OTHER}</div></div>",
    "site name as h1": f"<header><h1>Site</h1></header><div id='top'>{MENU}</div><div>{ARTICLE}</div><p>{OTHER}</p>",
    "nameless remarks inside": f"<div>{ARTICLE}<div><h3>Replies</h3>{COMMENTS_HTML}</div></div>",
    "divs for paragraphs": f"{MENU}<div>{ARTICLE.replace('p>', 'div>')}</div><div>{MENU}{OTHER}</div>",
    "line breaks": f"{MENU}<div><h1>Title</h1>{FIRST}<br><br>So.<br><b>Part</b><br>{SECOND}<br>End.</div>{MENU}",
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}",
    "hidden": f"<div style='display: none'>{OTHER * 9}</div><p hidden>{OTHER}</p><div>{ARTICLE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>var t='</p><p>code';</script></head>"
    assert (
        extract_page_text(
            f"<html>{head}<body><!-- <p>remark -->{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><p>a&amp;b &lt;p&gt; &#x1F600;&eacute;\n\t c<br>d<b>e</b>f<p>g</article>",
            "a&b <p> 😀é c def g",
        ),
        (
            f"<article><h1>A</h1><p>B</p></article><div class='ad'>{OTHER}</div><div>{OTHER}</div>",
            "A B",
        ),
        (
            f"<article><p>{FIRST} <a href='/'>source</a></p><ul><li>one<li>two</ul></article>",
            f"{FIRST} source one two",
        ),
        ("just  text", "just text"),
        (f"<nav>{MENU}</nav>", ""),
    ],
)
def test_text_is_decoded_and_joined(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize("between", ["", MENU, f"<div class='ad'>{OTHER}</div>"])
@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("repeats", [1, 20])
def test_extracts_full_article_across_sibling_blocks(between, tag, repeats):
    intro = f"<{tag} class='intro'><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></{tag}>"
    story = (
        "<div class='story'>"
        + f"<p>{SECOND}</p><p>{FIRST}</p>" * repeats
        + "<p>End.</p></div>"
    )
    expected = f"Title {FIRST} {SECOND} " + f"{SECOND} {FIRST} " * repeats + "End."
    assert (
        extract_page_text(
            f"<body>{MENU}{intro}{between}{story}<div>{COMMENTS_HTML}</div>{MENU}</body>"
        )
        == expected
    )


def test_smoothing_and_clustering_isolate_dense_region():
    smoothed = gaussian_smooth(
        np.array([0.0, 1, 0, 0, 0, 9, 9, 1, 9, 9, 0, 0, 1]), sigma=1
    )
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


# Deliberately malformed markup.
TAGS = "p div a nav article h1 form main td li script body svg".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += ["<![x", "<!--", "<", "&#" + "9" * 5000, "word", "<i class=ad>"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.just("some words"), max_size=25))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_html = f"<article>{'<p>many words here</p>' * 20_000}</article>"
    nested_html = "<div>" * 5000 + "deep"
    pages = literal_frame(
        spark,
        [(None, None), (1, ""), (2, long_html), (3, nested_html), (3, nested_html)],
        "page_id long, html string",
    )
    assert values(
        extract_main_text(with_conflicting_columns(pages)), "page_id", "text"
    ) == [
        (None, ""),
        (1, ""),
        (2, " ".join(["many words here"] * 20_000)),
        (3, "deep"),
        (3, "deep"),
    ]
    assert values(extract_main_text(pages.limit(0))) == []
