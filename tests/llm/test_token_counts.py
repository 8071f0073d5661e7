"""Tests for incremental token counts, checked against re-tokenizing the full edited text."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import assert_extra_columns_preserved, generate_text, table
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS
from zonemarts.llm import token_counts
from zonemarts.llm.token_counts import CountedText, Segmenter, apply_edits, count_tokens

EDITS_SCHEMA = "doc_id long, edit_no int, start long, length int, replacement string"


@pytest.mark.parametrize("segment_chars", [1, 5, 40])
def test_token_count_matches_reference_after_random_edits(
    tokenizer, library, monkeypatch, segment_chars
):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", segment_chars)
    rng = random.Random(segment_chars)
    segmenter = Segmenter(tokenizer.value)
    for _ in range(30):
        counted = CountedText.of(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(80))), segmenter
        )
        for _ in range(30):
            start = rng.randint(-2, len(counted.text) + 2)
            length = rng.choice([0, 1, 3, 20, 900])
            replacement = "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 2, 60]))
            )
            counted.edit(start, length, replacement, segmenter)
            assert counted.n_tokens == len(library.encode(counted.text).ids)
            assert counted.chars[1] == len(counted.text)


def test_edit_to_long_text_retokenizes_only_nearby_segments(tokenizer, library):
    segmenter = Segmenter(tokenizer.value)
    counted = CountedText.of(generate_text(random.Random(0), 50_000), segmenter)
    counted.edit(100_000, 7, "unheard-of", segmenter)
    assert counted.n_tokens == len(library.encode(counted.text).ids)
    assert counted.encoded_chars < 3 * token_counts.SEGMENT_CHARS


def test_handles_edge_case_documents_and_edits(spark, tokenizer, library):
    long_text = "word " * 200_000
    texts = [
        (1, None),
        (2, "ab"),
        (2, "cd"),
        (None, "e"),
        (None, "e"),
        (3, ""),
        (4, long_text),
    ]
    edits = [(1, 2, 1, 0, "y"), (1, 1, 9, 9, "xz"), *[(2, None, -5, None, "_")] * 2]
    edits += [
        (3, 1, None, 1, "no"),
        (None, 1, 0, 1, "no"),
        (9, 1, 0, 1, "no"),
        (4, 1, 0, 5, None),
    ]
    counted = count_tokens(table(spark, texts), tokenizer)
    assert_extra_columns_preserved(counted)
    cases = zip(texts, ["xyz", "__ab", "__cd", "e", "e", "", long_text[5:]])

    def get_token_count(text: str | None) -> int:
        return len(library.encode(text or "").ids)

    edited = apply_edits(counted, table(spark, edits, EDITS_SCHEMA), tokenizer)
    assert_rows(
        edited.select("doc_id", "text", "n_tokens", "token_change"),
        [
            (
                key,
                new,
                get_token_count(new),
                get_token_count(new) - get_token_count(old),
            )
            for (key, old), new in cases
        ],
    )
    empty_df = count_tokens(table(spark, []), tokenizer)
    assert apply_edits(empty_df, table(spark, edits, EDITS_SCHEMA), tokenizer).isEmpty()
