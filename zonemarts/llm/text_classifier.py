"""A classifier that detects faults, such as low quality or toxicity, from text alone.

Each fault has a logistic regression model over two kinds of features: text statistics, and the
presence of marker words, which almost always co-occur with the fault in the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonemarts.llm.batches import EncodedWords, distinct, hash_strings

WORD_BITS = 20
# Prior probability that a word is a marker, and the positive rate of documents containing one.
MARKER_SHARE = 1e-3
MARKER_PRECISION = 0.97

# Lower and upper bounds on each feature's L2 penalty.
_RIDGE_PENALTIES = (0.1, 1000.0)
_KNOT_QUANTILES = (0.0, 0.03, 0.15, 0.5, 0.85, 0.97)
_NEWTON_STEPS = 30


class TextFeatures(NamedTuple):
    """Features for a batch of texts.

    ``shapes`` has one row of statistics per text, and ``words`` concatenates each text's distinct
    word hashes. ``family`` is one MinHash value per text, which near-duplicates are likely to share.
    """

    shapes: np.ndarray
    words: np.ndarray
    n_distinct: np.ndarray
    family: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextFeatures:
        words = EncodedWords.of(texts)
        vocabulary = words.vocabulary
        text_indices = words.owners
        n_words = np.maximum(words.counts, 1)

        def mean_per_text(word_values: pa.Array) -> np.ndarray:
            values = word_values.cast(pa.float64()).to_numpy()[words.codes]
            return np.bincount(text_indices, values, len(texts)) / n_words

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+", ""
        )
        buckets = (hash_strings(normalized) >> np.uint64(64 - WORD_BITS)).astype(
            np.int64
        )
        text_word_keys = distinct(text_indices << WORD_BITS | buckets[words.codes])
        n_distinct = np.bincount(text_word_keys >> WORD_BITS, minlength=len(texts))
        trigram_sets = words.shingle_sets(3)
        text_stats = [
            np.log(n_words),
            np.log1p(n_distinct) / np.log1p(n_words),
            np.array([len(trigrams) for trigrams in trigram_sets])
            / np.maximum(n_words - 2, 1),
            np.log1p(pc.count_substring(texts, "\n").fill_null(0).to_numpy() / n_words),
            np.log1p(mean_per_text(pc.utf8_length(vocabulary))),
            mean_per_text(pc.less_equal(pc.utf8_length(vocabulary), 3)),
            mean_per_text(pc.utf8_is_upper(vocabulary)),
            mean_per_text(pc.equal(normalized, "")),
            mean_per_text(pc.match_substring_regex(vocabulary, r"\pN")),
            mean_per_text(pc.match_substring_regex(vocabulary, r"[^\pL\pM\pN.,]")),
            mean_per_text(pc.ends_with(vocabulary, ".")),
        ]
        minhashes = np.array(
            [trigrams[0] if len(trigrams) else 0 for trigrams in trigram_sets], np.int64
        )
        return cls(
            np.column_stack(text_stats),
            text_word_keys & (2**WORD_BITS - 1),
            n_distinct,
            minhashes,
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.shapes)), self.n_distinct)

    def with_markers(self, marker_probs: np.ndarray) -> np.ndarray:
        """Return ``shapes`` plus each text's maximum and log-scaled total marker probability."""
        text_indices = self.owners
        max_probs = np.zeros(len(self.shapes))
        np.maximum.at(max_probs, text_indices, marker_probs)
        expected_counts = np.bincount(text_indices, marker_probs, len(self.shapes))
        return np.column_stack([self.shapes, max_probs, np.log1p(expected_counts)])


@dataclass(frozen=True)
class FaultModel:
    """Models the log-odds of one fault as a sum of piecewise linear functions of the features."""

    marker_chances: np.ndarray
    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: TextFeatures, labels: np.ndarray) -> FaultModel:
        """Fit to ``labels`` of 1 (fault), 0 (no fault) or NaN (unlabelled). Requires both classes."""
        is_labelled = ~np.isnan(labels)
        labelled = is_labelled[texts.owners]
        positive = (labels == 1)[texts.owners]
        n_labelled, n_positive = (
            np.bincount(texts.words, mask, 2**WORD_BITS)
            for mask in (labelled, positive)
        )
        base_rate = labels[is_labelled].mean()
        # Use leave-one-out counts to avoid target leakage: new texts won't contribute a label either.
        held_out_counts = (
            n_positive[texts.words] - positive,
            n_labelled[texts.words] - labelled,
        )
        held_out_probs = _marker_probabilities(*held_out_counts, base_rate)
        features = texts.with_markers(held_out_probs)[is_labelled]
        knots = np.quantile(features, (*_KNOT_QUANTILES, 1.0), axis=0)
        scales = np.maximum(features.std(axis=0), 0.05)
        weights = _fit_logistic_weights(
            _build_design_matrix(features, knots, scales), labels[is_labelled]
        )
        marker_probs = _marker_probabilities(n_positive, n_labelled, base_rate).astype(
            np.float32
        )
        return cls(marker_probs, knots, scales, weights)

    def chances(self, texts: TextFeatures) -> np.ndarray:
        features = texts.with_markers(self.marker_chances[texts.words].astype(float))
        return sigmoid(
            _build_design_matrix(features, self.knots, self.scales) @ self.weights
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _marker_probabilities(
    n_positive: np.ndarray, n_labelled: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each word's posterior probability of being a marker, by Bayes' rule.

    Documents containing a non-marker word are assumed to be positive at ``base_rate``.
    """
    positive_llr, negative_llr = np.log(
        [MARKER_PRECISION / base_rate, (1 - MARKER_PRECISION) / (1 - base_rate)]
    )
    return sigmoid(
        np.log(MARKER_SHARE)
        + n_positive * positive_llr
        + (n_labelled - n_positive) * negative_llr
    )


def _build_design_matrix(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Build an intercept and one hinge term per feature and knot, clipped to the training range."""
    hinges = [
        (np.clip(features, knot, knots[-1]) - knot) / scales for knot in knots[:-1]
    ]
    return np.column_stack([np.ones(len(features)), *hinges])


def _fit_logistic_weights(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with Newton's method.

    Each feature's ridge penalty is tuned by evidence maximisation to suppress irrelevant features.
    """
    weights, penalties = np.zeros(design.shape[1]), np.ones(design.shape[1])
    penalties[0] = 1e-3
    for step in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs) + 1e-4)) @ design + np.diag(
            penalties
        )
        covariance = np.linalg.inv(hessian)
        weights -= covariance @ (design.T @ (probs - labels) + penalties * weights)
        if step >= _NEWTON_STEPS // 4:
            effective_dof, squared_norms = (
                values[1:].reshape(len(_KNOT_QUANTILES), -1).sum(axis=0)
                for values in (1 - penalties * covariance.diagonal(), weights**2)
            )
            feature_penalties = np.clip(
                (effective_dof + 1e-9) / (squared_norms + 1e-12), *_RIDGE_PENALTIES
            )
            penalties[1:] = np.tile(feature_penalties, len(_KNOT_QUANTILES))
    return weights
