"""Tests for main-text extraction from synthetic HTML pages in various layouts."""

import html
import re

import pytest

from pulsemart.llm import queries
from pulsemart.llm.html_text import extract_main_text, extract_article
from tests.llm.support import (
    make_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows

A, B, C, OTHER = (
    generate_text(seed, size) for seed, size in enumerate((60, 45, 8, 30))
)
ARTICLE = f"<h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a>' for n in range(30))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(n, 90)}</p></div>' for n in range(9)
)
LAYOUTS = {
    "semantic": f"<header><p>{OTHER}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{OTHER}</aside></main><footer><p>{OTHER}</footer>",
    "named divisions": f'<div class="cookie-notice"><p>{OTHER}</div><div id="content">{ARTICLE}</div>'
    f'<div id="sideBar"><p>{OTHER}</div><div class="comments">{COMMENTS_HTML}</div>',
    "no hints": f'<div class="x1">{LINKS}</div><div class="x2">{ARTICLE}</div><div class="x3"><p>{OTHER}</div>',
    "comments under a heading": f"<div>{ARTICLE}</div><section><h3>9 Comments</h3>{COMMENTS_HTML}</section>",
    "longer comments without hints": f'<div class="x1">{ARTICLE}</div><div class="x2">{COMMENTS_HTML}</div>',
    "comments as inner articles": f"<article>{ARTICLE}<article><p>{generate_text(9, 400)}</article></article>",
    "divisions as paragraphs": f"<div>{LINKS}</div><div><h1>Title</h1><div>{A}</div><div>{B}</div><div>{C}</div></div>",
    "body with a misleading class": f'<div><h1>Title</h1><div class="post-body ad-supported"><p>{A}<p>{B}<p>{C}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{OTHER}</table>",
    "split by an advert": f'<div><div class="part"><h1>Title</h1><p>{A}<p>{B}</div><div class="ad">{OTHER}</div>'
    f'<div class="part"><p>{C}</div></div>',
    "sections": f"<article><header><h1>Title</h1><p>by someone</header><section><p>{A}<p>{B}</section>"
    f"<div><blockquote>{C}</blockquote></div><footer>{OTHER}</footer></article>",
    "headline apart": f"<div><div><h1>Title</h1></div></div><div><div><p>{A}<p>{B}<p>{C}</div><div>{LINKS}</div></div>",
    "furniture inside": f"<article><h1>Title</h1><p>{A}<span class='ad'><b>Buy</b></span></p><form><p>{OTHER}</form>"
    f"<p hidden>{OTHER}<p>{B}<script>x = '</p>'</script></p>"
    f"<div>{LINKS}</div><p>{C}</p><style>p {{}}</style></article>",
    "all in a form": f'<form><div class="page sidebar-left"><div>{ARTICLE}</div>'
    f'<div class="sidebar">{OTHER}</div></div>',
    "line breaks": f"<div>{LINKS}</div><div><b>Title</b><br><br>{A}<br>\n<br>{B}<br/><br/>{C}</div>",
    "cut off": f"<![bogus]><div><h1>Title</h1><p><b>{A}<br><p><i>{B}</span><p>{C}<a hre",
    "very deep": "<div>" * 5_000 + ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Site, name</title></head><body>{LAYOUTS[layout]}"
    assert extract_article(page).split("\n") == ["Title", A, B, C]


def test_keeps_long_sibling_with_different_class_and_drops_short_one():
    sibling_text = generate_text(7, 110)
    page = f'<div class="x1">{ARTICLE}</div><div class="x2"><p>{sibling_text}</div><div class="x3"><p>{OTHER}</div>'
    assert extract_article(page).split("\n") == ["Title", A, B, C, sibling_text]


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><p>  Fish &amp; chips,\n\t&lt;b&gt; caf&eacute;&#33; un<em>usual</em>
        <a href="/">link</a><br>next
        <ul><li>one<li> two </ul><!-- <p>gone</p> --><pre>a\n  b</pre><p> </p><p>&amp;amp; &#x1F642;</article>"""
    assert (
        extract_article(page)
        == "Fish & chips, <b> café! unusual link next\none\ntwo\na b\n&amp; 🙂"
    )


def test_selects_first_article_on_tie():
    assert (
        extract_article(
            "<article><p>first</p></article><article><p>other</p></article>"
        )
        == "first"
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(9, 50_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (
            3,
            f"<nav>{LINKS}</nav><div class='ad'>{OTHER}</div><article></article><footer>{OTHER}</footer>",
            "",
        ),
        (None, "bare 🙂 text", "bare 🙂 text"),
        (5, f"<p>{long_text}", long_text),
        (6, f"<p>x&#{'9' * 5_000};", "x�"),
    ] * 2
    pages = with_extra_columns(
        make_df(spark, [case[:2] for case in cases], "page_id bigint, html string"),
        "text",
        "N_CHARS",
    )
    assert_same_rows(
        extract_main_text(pages), [(*case, len(case[2])) for case in cases]
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, samples):
    expected = []
    for page_id, url, page in read_sample_rows(
        samples / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(samples / "sf0.1")), expected)
