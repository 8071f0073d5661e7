"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import assert_rows, connect
from tests.llm import corpus
from tests.llm.corpus import (
    apply_random_edits,
    brute_force_components,
    is_similar,
    generate_text,
    table,
)
from zonemarts.llm import jaccard_join, queries, queries_sql, region_join
from zonemarts.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_near_duplicate_chains(seed: int) -> list[str]:
    """Generate transitive chains of near-duplicates, plus documents that only share a passage."""
    rng = random.Random(seed)
    passage, texts = generate_text(rng, 60), []
    for size in (1, 2, 2, 5, 20, 60, 120):
        variants = [generate_text(rng, rng.choice([50, 150]))]
        while len(variants) < size:
            parent = rng.choice(variants[-6:])
            variant = apply_random_edits(rng, parent, rng.choice([0, 1, 1, 2, 3]))
            variants.append(variant + rng.choice(["", " x"]))
        texts += variants
    texts += [
        f"{passage} {generate_text(rng, rng.choice([4, 8, 12, 100]))}"
        for _ in range(40)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("radius", "part_sets"), [(0.4, 256), (0.0, 2), (1.0, 8)])
def test_groups_match_brute_force_across_region_settings(
    spark, monkeypatch, radius, part_sets
):
    monkeypatch.setattr(jaccard_join, "REGION_RADIUS", radius)
    monkeypatch.setattr(jaccard_join, "PART_SETS", part_sets)
    texts = make_near_duplicate_chains(part_sets)
    sets = list(map(shingles, texts))
    groups_df = near_duplicate_groups(table(spark, list(enumerate(texts))))
    expected = zip(
        range(len(texts)), map(len, sets), brute_force_components(sets, is_similar)
    )
    assert_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_recursive_splitting_preserves_connected_components(monkeypatch, percent):
    monkeypatch.setattr(region_join, "LEAF_SETS", 4)
    sets = [
        set(map(hash, shingles(text))) for text in make_near_duplicate_chains(percent)
    ]
    edges = region_join.find_spanning_edges(
        [np.sort(list(hashes)) for hashes in sets], percent
    )
    edges = set(map(frozenset, edges))
    expected = brute_force_components(
        sets, lambda left, right: is_similar(left, right, percent)
    )
    assert (
        brute_force_components(range(len(sets)), lambda *pair: frozenset(pair) in edges)
        == expected
    )
    assert len(edges) == len(sets) - len(set(expected))


def test_handles_edge_case_rows_and_threshold_boundary(spark, everything_is_hot):
    long_text = " ".join(map(str, range(100_004)))
    cases = [
        (1, None, 0, 1),
        (2, " \t\n", 0, 2),
        (3, "", 0, 3),
        (4, "Two WORDS", 1, 4),
        (None, "\x0btwo\r\nwords ", 1, 4),
        (5, "two\xa0words", 1, 5),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (7, "é", 1, 7),
        (8, "a b c d e f g h", 4, 8),
        (9, "a b c d e f g h i", 5, 8),
        (10, "a b c d e f g", 3, 10),
        (12, long_text, 100_000, 11),
        (11, f"{long_text} more", 100_001, 11),
    ]
    groups_df = near_duplicate_groups(table(spark, [case[:2] for case in cases]))
    expected = [(doc_id, *result) for doc_id, _, *result in cases]
    assert_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, "same"),
        *[(1, "SAME")] * 2,
        (None, "same"),
        (3, None),
        (4, None),
        (None, "x"),
    ]
    deduped_df = drop_near_duplicates(table(spark, rows))
    corpus.assert_extra_columns_preserved(deduped_df)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "SAME"), (3, None), (4, None), (None, "x")],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with connect(sample_dir) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert_rows(queries.near_duplicate_components(spark, sample_dir), expected)
