"""Tests for main-text extraction from synthetic HTML pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import generate_prose, sort_rows

ONE, TWO, THREE = (
    generate_prose(seed, 40).replace(". ", ", ", 2) for seed in (1, 2, 3)
)
OTHER_TEXT = generate_prose(4, 300).replace(". ", ", ")
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{index}">{generate_prose(index, 8)}</a>' for index in range(12)
    )
    + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}<p>{TWO}</p><h2>More</h2><ul><li>Short<li>{THREE}</ul>"
)
EXPECTED_TEXT = "\n".join(["Title", ONE, TWO, "More", "Short", THREE])
FRAGMENTS = "< > / = \" ' <!-- <p> </p> <li> <div> </div> <a_href> <td> <form> <h1> <article> x , &"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside><p>{OTHER_TEXT}</aside><footer>{ONE}</footer>""",
    "plain divs": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{LINKS_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: fine</table>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="commentList"><article><p>{OTHER_TEXT}</p></article></div>',
    "comments under a heading": f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><p>{OTHER_TEXT}<p>{OTHER_TEXT}</div>",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div><div>{f'<div><div>Kim, 3 May</div><p>{OTHER_TEXT}</div>' * 3}</div>",
    "title in a header": f"<main>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}</main>",
    "furniture inside": f"""<main>{ARTICLE_HTML}<div class="ad">{OTHER_TEXT}</div><form><p>{ONE}</form>{LINKS_HTML}
        <p hidden>x<p><span class="share">Share</span></main>""",
    "wrapped in a form": f"""<form><div class="page has-sidebar"><article>{ARTICLE_HTML}</article>
        <div class="sidebar">{OTHER_TEXT}</div></div></form>""",
    "form without landmarks": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "wrapper named for its sidebar": f"""<div class="with-sidebar"><div>{ARTICLE_HTML}</div>
        <div class="sidebar">{OTHER_TEXT}</div></div>""",
    "split by an advert": f"""<h1>Title</h1><div class="part"><p>{ONE}<p>{TWO}</div><div class="advert">{ONE}</div>
        <div class="part"><h2>More</h2><p>Short<p>{THREE}</div>""",
    "sections": f"""<article><header><h1>Title</h1></header><section><p>{ONE}<p>{TWO}</section>
        <h2>More</h2><div><p>Short<p>{THREE}</div></article><p>{ONE}""",
    "scripts": f"""<title>{ONE}</title><SCRIPT>x = "</p><p>{OTHER_TEXT}"</SCRIPT><style>p {{}}</style>
        <!-- <p>{OTHER_TEXT} --><div title="a > b">{ARTICLE_HTML}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == EXPECTED_TEXT


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p>\n a&amp;b &lt;i&gt;\t&#233;<b>t</b>&eacute; <a href=x>1 < 2</a>&nbsp;!<br>next</article>"
    assert main_text(page) == "a&b <i> été 1 < 2 !\nnext"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        LINKS_HTML,
        f"<nav>{ONE}</nav><footer>{TWO}</footer>",
        "<script>open",
        "<!-- open",
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert main_text(page) == ""


@pytest.mark.parametrize(
    "clutter",
    ["<div>" * 30_000, "</div>" * 30_000, "<b>" * 30_000, "<i " + "a= " * 30_000 + ">"],
)
def test_handles_deeply_nested_or_malformed_html(clutter):
    assert main_text(f"{clutter}<p>{ONE}") == ONE


@given(st.lists(st.sampled_from(FRAGMENTS.split())))
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    lines = main_text("".join(fragments).replace("_", " ")).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_returns_one_row_per_input_row(table):
    long_page = f"<article>{f'<p>{ONE}' * 5000}</article>"
    rows = [
        (1, ARTICLE_HTML, 5),
        (1, ARTICLE_HTML, 5),
        (None, None, 5),
        (2, "", None),
        (3, long_page, 5),
    ]
    result_df = extract_main_text(
        table("page_id long, html string, text int", rows)
    ).drop("html")
    expected = [
        (1, EXPECTED_TEXT),
        (1, EXPECTED_TEXT),
        (None, ""),
        (2, ""),
        (3, "\n".join([ONE] * 5000)),
    ]
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)
    assert extract_main_text(table("html string", [])).collect() == []
