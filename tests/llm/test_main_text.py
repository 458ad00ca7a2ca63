"""Tests for main text extraction from pages with and without semantic markup. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generated, generate_text
from tests.support import collect_sorted_rows
from tierwise.llm.main_text import composite_density, main_text
from tierwise.llm.queries import page_main_texts

BLOCKS = [
    "The title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 40),
    generate_text(3, 50),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
ARTICLE_HTML = "".join(PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 3)}</a>' for i in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(('reader', i), 70)}</p></div>" for i in range(6)
)
BLURB_HTML = f"<div>{generate_text('blurb', 15)}</div>"

LAYOUTS = {
    "no labels": f"<div>{LINKS_HTML}</div>{BLURB_HTML}<div><div>{TITLE}{ARTICLE_HTML}</div><div>{LINKS_HTML}{BLURB_HTML}</div></div>{BLURB_HTML}",
    "a layout table": f"<table><tr><td>{LINKS_HTML}<td>{TITLE}{ARTICLE_HTML}<td>{BLURB_HTML}</table>",
    "long comments": f"<article>{TITLE}{ARTICLE_HTML}<section id='readerComments'>{COMMENTS_HTML}</section></article>",
    "unlabelled comments": f"<main><article>{TITLE}{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div></main>",
    "links inside": f"<div>{TITLE}{PARAGRAPHS[0]}{LINKS_HTML}{''.join(PARAGRAPHS[1:])}</div>",
    "a page-wide form": f"<form><nav>{LINKS_HTML}</nav><div class='has-sidebar'>{TITLE}{ARTICLE_HTML}</div></form>",
    "a layout class": f"<div class='with-sidebar'><div><h2>{BLOCKS[0]}</h2>{ARTICLE_HTML}</div><p id=sidebar>Other</div>",
    "two headers": f"<header><h1>Site</h1></header><article><header>{TITLE}</header>{ARTICLE_HTML}<footer>By x</footer>",
    "the title outside": f"<div>{TITLE}<div>{ARTICLE_HTML}</div><div hidden>{COMMENTS_HTML}</div></div><aside>{COMMENTS_HTML}</aside>",
    "split by an advert": (
        f"<div class=part>{TITLE}{PARAGRAPHS[0]}</div><div class='ad-slot'>{BLURB_HTML}</div>"
        f"<div class=part>{''.join(PARAGRAPHS[1:])}</div><div role=dialog>{BLURB_HTML}</div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    assert main_text(
        f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    ) == "\n\n".join(BLOCKS)


def test_strips_markup_and_decodes_entities():
    page = """<article><P title="a > b">one <B>bo</b>ld<br>line\n\t&amp;lt; &#x41;&eacute; 1 < 2<!-- <p>no -->
        <script>let s = "</p>"</script><STYLE>p {}</STYLE><p>open <a href=x>link</a></span><p> </p>tail<svg><text>no"""
    assert main_text(page) == "one bold line &lt; Aé 1 < 2\n\nopen link\n\ntail"
    assert main_text(f"&#{'9' * 5000}; &#{'0' * 5000}65;") == "\ufffd A"


def test_links_and_tags_lower_text_density():
    baseline = composite_density(200, 2, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(200, 2, 50, 1, 0.2)
        > composite_density(200, 2, 200, 2, 0.2)
        == 0
    )
    assert baseline > composite_density(200, 20, 0, 0, 0.2)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href=' > < </ <li> <ul> <main> <nav> <article> <h1> <!-- x &#".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_extracts_exact_article_text_from_generated_pages(spark, corpora):
    expected = []
    for page_id, url, page_html in sorted(generated("pages", "page_id", "url", "html")):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        words_per_block = (
            html.unescape(re.sub("<br?>", "", block)).split() for block in blocks
        )
        text = "\n\n".join(
            " ".join(block_words) for block_words in words_per_block if block_words
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_main_texts(spark, corpora["generated"])) == expected
