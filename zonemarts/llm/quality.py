"""Document quality scoring from text and site-level priors (hierarchical empirical Bayes).

A classifier predicts the probability that each text is good. The probabilities are summed per path
and host, and each level is shrunk towards its parent: path to host, host to corpus. The shrinkage
strength is estimated from the variance between sites at that level. A document's prior is its
path's leave-one-out posterior, which is then updated with the likelihood ratio of its own text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName, as_column
from zonemarts.llm.batches import replace_column
from zonemarts.llm.frames import document_key, materialize_lookup, pack, unpack
from zonemarts.llm.text_classifier import FaultModel, TextFeatures
from zonemarts.operators.joins import broadcast_if_small
from zonemarts.sources.scratch import materialize, materialize_and_count

# Minimum and maximum strength of a level's prior, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 10_000.0)
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """One classifier per fault (``None`` for single-class labels) and the rate of good samples."""

    faults: dict[str, FaultModel | None]
    good_rate: float


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 10_000
) -> QualityModel:
    """Train on at most ``max_labels`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and one column per fault: 1 if the document has it, 0 if not, null if
    unknown. Conflicting labels resolve to 1. Near-duplicates in the sample count once. A fault
    without both positive and negative labels is never predicted.
    """
    fault_names = labels.drop("doc_id").columns
    sample = (
        labels.groupBy("doc_id")
        .agg(
            F.array(*(F.max(name).cast("double") for name in fault_names)).alias(
                "labels"
            )
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )

    def extract_features(texts: pa.Array) -> list:
        features = TextFeatures.of(texts)
        words = np.split(
            features.words.astype(np.int32), features.n_distinct.cumsum()[:-1]
        )
        return [list(features.shapes), words, features.family]

    sample = broadcast_if_small(sample, max_labels)
    texts = documents.select("doc_id", "text").join(sample, "doc_id")
    schema = "shapes array<double>, words array<int>, family long"
    training_data = (
        replace_column(texts, "text", extract_features, schema)
        .groupBy("family")
        .agg(F.expr("min((doc_id, shapes, words, labels)) AS first"))
        .select("family", "first.*")
        .orderBy("family")
        .limit(max_labels)
        .toArrow()
    )
    return _fit(training_data, fault_names)


def _fit(sample: pa.Table, fault_names: list[str]) -> QualityModel:
    if not len(sample):
        return QualityModel(dict.fromkeys(fault_names), 0.5)

    def flatten(column: str) -> np.ndarray:
        return sample[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    shapes, labels = (
        flatten(column).reshape(len(sample), -1) for column in ("shapes", "labels")
    )
    n_distinct = sample["words"].combine_chunks().value_lengths().to_numpy()
    features = TextFeatures(
        shapes, flatten("words"), n_distinct, sample["family"].to_numpy()
    )
    fault_models = {
        name: (
            FaultModel.fit(features, targets) if 0 in targets and 1 in targets else None
        )
        for name, targets in zip(fault_names, labels.T)
    }
    n_good = (~(labels == 1).any(axis=1)).sum()
    return QualityModel(fault_models, float(n_good + 1) / (len(sample) + 2))


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, or nulls if it cannot be parsed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, keep, score, text_score, host_prior, path_prior, doc_key`` per input row.

    One ``FAULT_chance`` column per fault follows. Text that is null or has no words scores 0 and is
    excluded from the site priors. A null host or path is treated as a site of its own. Duplicate
    rows are each scored and each count towards their site. Other columns are dropped, and empty
    input produces no rows. The ``min_score`` threshold is inclusive.
    """
    scored = materialize(
        _score_texts(documents, model, as_column(host), as_column(path))
    )
    sites, host_prior, path_prior = _compute_site_priors(
        scored.filter("text_score > 0")
    )
    good = f"text_score * path_prior / {model.good_rate}D"
    bad = f"(1 - text_score) * (1 - path_prior) / {1 - model.good_rate}D"
    return (
        scored.join(sites, ["host", "path"], "left")
        .withColumns({"host_prior": host_prior, "path_prior": path_prior})
        .selectExpr("*", f"IF(text_score > 0, {good} / ({good} + {bad}), 0) AS score")
        .withColumn("keep", F.col("score") >= min_score)
        .select(
            *(
                "doc_id",
                "keep",
                "score",
                "text_score",
                "host_prior",
                "path_prior",
                "doc_key",
            ),
            *(f"{name}_chance" for name in model.faults),
        )
    )


def drop_rejected(documents: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out the documents rejected by ``score_quality``, preserving all columns."""
    rejected = materialize_lookup(scores.filter("NOT keep").select("doc_key"))
    return unpack(
        pack(documents, doc_key=document_key()).join(rejected, "doc_key", "left_anti")
    )


def _score_texts(
    documents: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    models_bc = documents.sparkSession.sparkContext.broadcast(
        list(model.faults.values())
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = TextFeatures.of(texts)
        p_faults = [
            m.chances(features) if m else np.zeros(len(texts)) for m in models_bc.value
        ]
        p_good = np.prod(1 - np.array(p_faults), axis=0).clip(
            _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
        return [p_good * (features.n_distinct > 0), *p_faults]

    texts = documents.select(
        "doc_id", document_key(), F.xxhash64(host), F.xxhash64(path), "text"
    )
    schema = ", ".join(
        ["text_score double", *(f"{name}_chance double" for name in model.faults)]
    )
    texts = texts.toDF("doc_id", "doc_key", "host", "path", "text")
    return replace_column(texts, "text", score_batch, schema)


def _compute_site_priors(scored: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return per-site aggregates, and host and path prior expressions for rows joined to them."""
    paths, n_paths = materialize_and_count(
        scored.groupBy("host", "path").agg(
            F.expr("count(*) AS n"), F.expr("sum(text_score) AS good")
        )
    )
    hosts = materialize(
        paths.groupBy("host").agg(F.expr("sum(n) AS n"), F.expr("sum(good) AS good"))
    )
    corpus_rate = hosts.agg(F.expr("(sum(good) + 1) / (sum(n) + 2)")).first()[0] or 0.5
    host_strength = _estimate_prior_strength(
        hosts.withColumn("expected", F.lit(corpus_rate))
    )

    def host_rate_excluding(score_sum: Column, n: Column) -> Column:
        return (F.col("host_good") - score_sum + host_strength * corpus_rate) / (
            F.col("host_n") - n + host_strength
        )

    hosts = broadcast_if_small(hosts.toDF("host", "host_n", "host_good"), n_paths)
    sites = paths.join(hosts, "host")
    sites = sites.withColumn("expected", host_rate_excluding(F.col("good"), F.col("n")))
    path_strength = _estimate_prior_strength(sites)
    doc_score = F.col("text_score")
    doc_count = F.expr("int(text_score > 0)")
    path_prior = (F.col("good") - doc_score + path_strength * F.col("expected")) / (
        F.col("n") - doc_count + path_strength
    )
    return (
        broadcast_if_small(sites, n_paths),
        host_rate_excluding(doc_score, doc_count),
        path_prior,
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate a beta prior's strength, in documents, by the method of moments, using the
    overdispersion of ``good / n`` around ``expected``."""
    variance = "expected * (1 - expected)"
    excess = f"sum(n * pow(good / n - expected, 2) - {variance})"
    correlation = groups.agg(
        F.expr(f"try_divide({excess}, sum((n - 1) * {variance}))")
    ).first()[0]
    min_strength, max_strength = PRIOR_STRENGTHS
    return max(1 / max(correlation or 0.0, 1 / (1 + max_strength)) - 1, min_strength)
