"""Test I-Match fingerprints against term sets computed in Python."""

from __future__ import annotations

import math
import random
from collections import Counter

from tests.compare import collect_rows
from tests.llm.corpus import apply_random_edits, generate_text, table
from zonemarts.llm.fingerprints import build_lexicon, fingerprint, likeness


def test_first_hashes_match_iff_lexicon_terms_match(spark, jvm_only):
    rng = random.Random(0)
    texts = [generate_text(rng, 5, vocabulary=300) for _ in range(300)]
    for text in texts[:5]:
        texts.append(" ".join(reversed(text.upper().split())) + f", unique{len(text)}!")
    word_sets = [
        set(text.lower().replace(",", "").replace("!", "").split()) for text in texts
    ]
    doc_freqs = Counter(word for words in word_sets for word in words)
    scale = len(texts) + 1
    lexicon = {
        word
        for word, n in doc_freqs.items()
        if 0.2 <= math.log(scale / n, scale) <= 0.8
    }
    expected = [
        frozenset(words & lexicon) or text for words, text in zip(word_sets, texts)
    ]

    docs_df = table(spark, list(enumerate(texts)))
    assert (lexicon_df := build_lexicon(docs_df)).count() == len(lexicon)
    actual = dict(collect_rows(jvm_only(fingerprint(docs_df, lexicon_df))))
    pairs = {
        (actual[doc_id].split("-")[0], terms) for doc_id, terms in enumerate(expected)
    }
    assert (
        len(pairs)
        == len(set(expected))
        == len({digest for digest, _ in pairs})
        < len(texts)
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(60)]
    rows = [
        (doc_id, n_edits, apply_random_edits(rng, text, n_edits))
        for doc_id, text in enumerate(originals)
        for n_edits in (0, 4, 200, 5000)
    ]
    lexicon_df = build_lexicon(table(spark, list(enumerate(originals))))
    versions_df = table(spark, rows, "doc_id long, term int, text string")
    hashes_df = fingerprint(versions_df, lexicon_df, ["doc_id", "term"])
    pairs_df = hashes_df.join(
        hashes_df.filter("term = 0").toDF("doc_id", "zero", "original"), "doc_id"
    )
    similarity_df = pairs_df.select(
        "term", likeness("fingerprint", "original").alias("likeness")
    )
    means = dict(collect_rows(similarity_df.groupBy("term").avg("likeness")))
    assert means[0] == 1 > means[4] > 0.85 > means[200] > 0.15 and means[5000] < 0.01


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "?"),
        *[(3, "twice")] * 2,
        (4, long_text),
        (5, long_text),
    ]
    docs_df = table(spark, rows)
    actual = collect_rows(fingerprint(docs_df, build_lexicon(docs_df)))
    fingerprints = dict(actual)
    assert len(actual) == 6 and len(set(fingerprints.values())) == 4
    assert fingerprints[1] == fingerprints[2] and fingerprints[4] == fingerprints[5]
    assert fingerprint(table(spark, []), build_lexicon(table(spark, []))).isEmpty()
