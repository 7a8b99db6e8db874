"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import pytest

from tallyhouse.llm.main_text import extract_main_text, main_text
from tests.comparison import collect_tuples
from tests.frames import make_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields were gone. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Repairs will take weeks. The bridge, built in 1921, is closed; a ferry runs instead, twice an hour."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href='/x'>Another story, with a long title.</a>" * 12 + "</ul>"
USER_COMMENTS = (
    "<p>I saw it myself, honestly. It was worse than they say, much worse, believe me, all of you.</p>"
    * 9
)

BOILERPLATE = [
    f"<nav>{LINKS}</nav>",
    "<header><h1>The Daily</h1><p>News, views, and more.</p></header>",
    "<div class='ad-slot'>Buy boots, now!</div>",
    f"<aside>{USER_COMMENTS}</aside>",
    f"<section id='comments'><article>{USER_COMMENTS}</article></section>",
    "<div role='dialog'>We use cookies. Accept them, please.</div>",
    "<form><label>Your name, please:</label><input><button>Send</button></form>",
    "<div style='display: none'>Hidden, for now.</div>",
    "<script>var end = '</p><p>Not text, at all.';</script><style>p > b {}</style><!-- <p>Old.</p> -->",
    f"<div>{LINKS}</div>",
    "<footer>&copy; The Daily. All rights reserved.</footer>",
]


@pytest.mark.parametrize("wrapper", ["article", "main", "div", "td"])
def test_removes_boilerplate_around_and_inside_article(wrapper):
    outer_boilerplate = "".join(BOILERPLATE)
    inner_boilerplate = "".join(BOILERPLATE[2:])
    page = f"<html><title>Flood, etc.</title><body>{outer_boilerplate}<{wrapper}><h1>Flood</h1>{BODY}{inner_boilerplate}</{wrapper}>{outer_boilerplate}"
    assert main_text(page) == ARTICLE
    assert main_text(outer_boilerplate) == ""


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Home | News</div><div><h1>Flood</h1>{BODY}</div><div><p>Sunny today, they say.</p></div>",
        f"<div class=w><div class=a><h1>Flood</h1><div class=b>{BODY}</div></div><div class=c><p>Buy now!</div></div>",
        f"<form><div class='has-sidebar'><h1><a href='/'>Flood</a></h1>{BODY}</div></form>",
        f"<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</section><div><div>{SECOND_PARAGRAPH}</div></article>",
        f"<div class='sidebar-left'><article class='comments-open'><h1>Flood</h1>{BODY}</article></div>",
        f"<div class=a><h1>Flood</h1>{BODY}</div><div class=b>{f'<div class=c><p>{FIRST_PARAGRAPH[:50]}</div>' * 6}</div>",
        f"<H1 title='a > b'>Flood</H1><P><B>{FIRST_PARAGRAPH}<BR><P>{SECOND_PARAGRAPH}</i></div>",
    ],
)
def test_density_heuristics_find_article_across_layouts(page):
    assert main_text(page) == ARTICLE


def test_keeps_short_blocks_between_paragraphs_in_order():
    page = f"<div><p>{FIRST_PARAGRAPH}<h2>Needed</h2><ul><li>sand<li>bags</ul><table><tr><td>1<td>2</table><p>{SECOND_PARAGRAPH}</div>"
    assert (
        main_text(page) == f"{FIRST_PARAGRAPH} Needed sand bags 1 2 {SECOND_PARAGRAPH}"
    )


def test_decodes_entities_strips_inline_tags_and_normalizes_whitespace():
    page = "<p> Fish &amp;\n\tchips &lt;b&gt; &#233;t&eacute;,"
    page += " un<b>broken</b> 1 < 2<button>x</button>, <a href=#>too</a>."
    assert main_text(page) == "Fish & chips <b> été, unbroken 1 < 2, too."


@pytest.mark.parametrize(
    "filler",
    ["<div>", "<a b='", "<", "</p>", "<!--", "<script ", "<p a=b ", "<form><h1>"],
)
def test_parses_large_malformed_pages_in_one_pass(filler):
    assert (
        main_text(f"<article><h1>Flood</h1>{BODY}</article><nav>{filler * 50_000}")
        == ARTICLE
    )


def test_returns_non_null_text_for_every_row(spark):
    rows = [
        (1, None, "old"),
        (2, ""),
        (3, BODY * 5000),
        (4, BODY),
        (4, BODY),
        (None, "bare text"),
    ]
    pages_df = make_df(spark, "page_id bigint, html string, text string", rows)
    body_text = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    expected = [
        (None, "bare text"),
        (1, ""),
        (2, ""),
        (3, " ".join([body_text] * 5000)),
        (4, body_text),
        (4, body_text),
    ]
    assert collect_tuples(extract_main_text(pages_df), "page_id", "text") == expected
    assert collect_tuples(extract_main_text(pages_df.limit(0))) == []
