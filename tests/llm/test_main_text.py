"""Tests for main-text extraction. The pages defined here are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import assert_extra_columns_preserved, table
from zonemarts.llm.main_text import (
    decode_tree,
    default_extractor,
    extract_main_text,
    extract_main_text_batch,
)
from zonemarts.llm.page_layouts import generate_labelled_pages
from zonemarts.llm.queries import page_texts

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday, after engineers had cleared the channel of silt. "
    * 3
)
SECOND_PARAGRAPH = (
    "Ferries will run twice a day, the operator said, and more often in summer. " * 2
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1>\n<p>{FIRST_PARAGRAPH}</p>\n<h2>Next steps</h2>\n<p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">World</a><li><a href="/b">Sport</a></ul>'
COMMENT_TEXT = (
    "I have lived here for thirty years, and nobody asked me about any of this. " * 4
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Tide</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under ports</footer></article><section id="comments"><h2>2 comments</h2>
        <article><p>{COMMENT_TEXT}</p></article><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "named boxes": f"""<div class="cookie-bar">We use cookies. <button>Fine</button></div>
        <div id="page"><div id="mainNav">{MENU_HTML}</div><div class="entry-content">{ARTICLE_HTML}
        <div class="ad-slot"><p>Buy a boat today, and pay later.</p></div></div>
        <div class="comment-list"><div class="comment-body"><p>{COMMENT_TEXT * 3}</p></div></div>
        <div class="sidebar"><h3>About</h3><p>{COMMENT_TEXT}</p></div></div>
        <div id="footer">Imprint</div>""",
    "bare boxes": f"""<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div>
        <div>Imprint</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</tr></table><p>Imprint</p>",
    "inside a form": f"""<form><nav>{MENU_HTML}</nav><div role="main">{ARTICLE_HTML}</div></form>
        <form><label>Your address</label><input><button>Send</button></form>""",
}


def extract_text(page: str) -> str:
    return extract_main_text_batch([page], default_extractor())[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    blocks = [
        "Harbour reopens",
        FIRST_PARAGRAPH.strip(),
        "Next steps",
        SECOND_PARAGRAPH.strip(),
    ]
    assert extract_text(f"<html><body>{LAYOUTS[layout]}</body></html>") == "\n\n".join(
        blocks
    )


def test_handles_markup_inside_article():
    page = f"""<!DOCTYPE html><TITLE>Tab</TITLE>
        <ARTICLE><h1>Fish &amp; ch<b>i</b>ps</h1><!-- <p>no -->
        <p title="a > b">One<br>two\n\t&lt;three&gt; &#x1F600; 1 < 2, <a href=x>a link</a> and more.
        <script>let end = "</p>";</script>
        <p>{FIRST_PARAGRAPH}<span class="ad">Buy!</span>End<style>p{{}}</style>
        <ul><li>First item<li>Second item</ul></span></div></ARTICLE>"""
    blocks = [
        "Fish & chips",
        "One two <three> 😀 1 < 2, a link and more.",
        f"{FIRST_PARAGRAPH}End",
    ]
    assert extract_text(page).split("\n\n") == [*blocks, "First item", "Second item"]


def test_accuracy_on_held_out_layouts():
    pages, expected_texts = zip(*generate_labelled_pages(300, seed=1))
    extracted_text = "".join(extract_main_text_batch(pages, default_extractor()))
    assert extracted_text.count("a") > 0.99 * "".join(expected_texts).count("a")
    assert extracted_text.count("z") < 0.01 * extracted_text.count("a")


def test_decode_tree_returns_highest_scoring_consistent_labelling():
    rng = random.Random(0)
    for _ in range(100):
        parents = [rng.randrange(node + 1) for node in range(8)]
        scores = [rng.gauss(0, 1) for _ in parents]
        masks = product([False, True], repeat=len(parents))
        valid_masks = [
            mask
            for mask in masks
            if all(mask[p] >= selected for p, selected in zip(parents, mask))
        ]
        best_mask = max(
            valid_masks,
            key=lambda mask: sum(
                score * selected for score, selected in zip(scores, mask)
            ),
        )
        assert tuple(decode_tree(parents, scores)) == best_mask


def test_handles_edge_case_rows(spark):
    text = FIRST_PARAGRAPH.strip()
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{MENU_HTML}</nav>", ""),
        (3, f"<article><p>{text}", text),
        (3, f"<article><p>{text}", text),
        (4, text, text),
        (5, f"<article>{f'<p>{text}' * 5000}</article>", "\n\n".join([text] * 5000)),
        (6, f"{'<div>' * 20_000}<article><p>{text}", text),
        (7, '<a href="' * 20_000 + "<!--" * 20_000, ""),
    ]
    result = extract_main_text(
        table(spark, [c[:2] for c in cases], "page_id long, html string")
    )
    assert_extra_columns_preserved(result)
    expected = [
        (page_id, expected_text, len(expected_text))
        for page_id, _, expected_text in cases
    ]
    assert_rows(result.select("page_id", "text", "n_chars"), expected)
    assert extract_main_text(table(spark, [], "html string, text int")).isEmpty()


def test_page_texts_query_extracts_article_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)
