"""Tests for the quality classifier and its site priors. The low-quality text here is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, generate_text, table
from zonemarts.llm import quality, tables
from zonemarts.llm.quality import (
    drop_rejected,
    score_quality,
    parse_host_and_path,
    train_quality_model,
)
from zonemarts.llm.queries import score_documents

LABELS_SCHEMA = "doc_id long, junk int"


def test_accuracy_on_held_out_labels(spark, large_sample_dir):
    labels = tables.labels(spark, large_sample_dir)
    documents = tables.documents(spark, large_sample_dir)
    scores = score_documents(documents, labels.filter("doc_id % 3 > 0"))
    grouped_scores = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").groupBy(
        "quality", "toxic"
    )
    rate_rows = collect_rows(grouped_scores.agg(F.expr("avg(int(keep))")))
    keep_rates = {(is_good, is_toxic): rate for is_good, is_toxic, rate in rate_rows}
    assert keep_rates.pop((1, 0)) > 0.98
    assert max(keep_rates.values()) < 0.05


def test_site_prior_resolves_ambiguous_text_only_with_enough_documents(spark):
    rng, rows = random.Random(0), []
    text_generators = {
        "good": lambda: generate_text(rng, 80),
        "junk": lambda: generate_text(rng, 80).replace(" ", "$$$ "),
        "unclear": lambda: generate_text(rng, 80).upper(),
    }
    sites = {
        "good.example/news": (150, 3),
        "spam.example/offers": (3, 150),
        "mixed.example/wiki": (100, 2),
        "mixed.example/tags": (2, 100),
        "spam.example/new": (0, 0),
        "tiny.example/only": (0, 1),
    }
    for site, (n_good, n_junk) in sites.items():
        kinds = (
            ["good"] * n_good + ["junk"] * n_junk + ["unclear"] * (100 if n_good else 1)
        )
        rows += [
            (text_generators[kind](), f"https://{site}/page", kind) for kind in kinds
        ]
    rows = [(key, *row) for key, row in enumerate(rows)]
    labels = [
        (key, {"good": 0, "junk": 1}.get(kind, key % 2)) for key, *_, kind in rows
    ]
    documents = table(spark, rows, "doc_id long, text string, url string, kind string")
    model = train_quality_model(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = score_quality(documents, model, *parse_host_and_path("url"))
    grouped_scores = scores.join(
        documents.select("doc_id", "url", "kind"), "doc_id"
    ).groupBy("url", "kind")
    means = grouped_scores.agg(F.expr("avg(int(keep))"), F.avg("path_prior"))
    keep_rates, priors = (
        {(r[0][8:-5], r[1]): r[index] for r in collect_rows(means)} for index in (2, 3)
    )

    assert all(
        rate == (kind == "good")
        for (_, kind), rate in keep_rates.items()
        if kind != "unclear"
    )
    assert (
        min(
            keep_rates["good.example/news", "unclear"],
            keep_rates["mixed.example/wiki", "unclear"],
        )
        > 0.8
    )
    assert (
        max(
            keep_rates["spam.example/offers", "unclear"],
            keep_rates["mixed.example/tags", "unclear"],
        )
        < 0.2
    )
    assert (
        priors["spam.example/offers", "junk"]
        < 0.25
        > priors["spam.example/new", "unclear"]
    )
    # High variance between sites selects the minimum prior strength, weighted against one junk document.
    strength = quality.PRIOR_STRENGTHS[0]
    global_mean = scores.agg(F.avg("text_score")).first()[0]
    expected_prior = strength * global_mean / (strength + 1)
    assert priors["tiny.example/only", "unclear"] == pytest.approx(
        expected_prior, abs=0.01
    )


def test_estimates_prior_strength_from_site_counts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    good_counts = rng.binomial(sizes, rng.beta(0.7 * 30, 0.3 * 30, len(sizes)))
    groups = spark.createDataFrame(
        zip(sizes.tolist(), good_counts.tolist()), "n long, good long"
    )
    strength = quality._estimate_prior_strength(
        groups.withColumn("expected", F.lit(0.7))
    )
    assert strength == pytest.approx(30, rel=0.15)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (key, generate_text(rng, 50).replace(" ", "!! " if key % 2 else " "))
        for key in range(10, 90)
    ]
    labels = [(key, key % 2) for key, _ in rows] + [
        (None, 1),
        (1, None),
        (11, 0),
        (999, 1),
    ]
    duplicate = (3, generate_text(rng, 50))
    edge_cases = [
        (1, None),
        (2, " "),
        duplicate,
        duplicate,
        (None, generate_text(rng, 50)),
        (4, generate_text(rng, 200_000)),
    ]
    documents = table(spark, rows + edge_cases)
    model = train_quality_model(documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    result = drop_rejected(
        documents, score_quality(documents, model, F.lit(None), "path")
    )
    assert_extra_columns_preserved(result)
    assert_rows(result.select("doc_id"), zip([3, 3, None, 4, *range(10, 90, 2)]))


def test_handles_empty_labels_and_documents(spark):
    model = train_quality_model(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(table(spark, []), model, "host", "path").isEmpty()
    assert (
        score_quality(table(spark, [(1, "any text")]), model, "host", "path")
        .first()
        .keep
    )
