"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text.

It minimises the non-negative risk of Kiryo et al., "Positive-unlabeled learning with non-negative
risk estimator" (NeurIPS 2017), for a linear model with the logistic loss::

    prior * loss(trusted, y=1) + max(0, loss(all, y=0) - prior * loss(trusted, y=0))

The class ``prior``, the fraction of high-quality documents in the corpus, uses the best bin
estimator of Garg et al., "Mixture proportion estimation and PU learning" (NeurIPS 2021): rank
documents by similarity to the trusted set, then compare the trusted and unlabelled fractions in
the best bin.

Features describe text structure rather than vocabulary, so one model works for any language with
word separators. They are computed once. The prior and the risk use all documents; a bounded sample
only provides a warm start, which avoids most full passes.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_if, floor, tanh, xxhash64

from cinestrata.llm import arrays
from cinestrata.llm.corpus import (
    with_derived_columns,
    flag_trusted,
    once,
    apply_session_defaults,
)
from cinestrata.runtime.scratch import materialise, release

THRESHOLD = 0.3
WARM_START_ROWS = 50_000

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "one_byte_words",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "brevity",
    "constant",
)

_L2_PENALTY = 1e-5
_TOLERANCE = 1e-4
_RANKING_PRIOR = 0.25
_PRIOR_BINS = 1000
_PRIOR_ERROR_RATE = 0.1

# Maps weights to the ``_loss_sums`` of the trusted rows and of the unlabelled rows.
_LossEvaluator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """One weight per entry in ``FEATURES``, and the estimated positive class prior."""

    weights: tuple[float, ...]
    prior: float


def fit(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    warm_start_rows: int = WARM_START_ROWS,
) -> QualityModel:
    """Train with the ``doc_id`` values in ``trusted`` as positives and all documents as unlabelled.

    Collects at most ``warm_start_rows`` feature vectors from each set. Duplicate rows each count,
    and null or duplicate ids in ``trusted`` are ignored. With no trusted documents, training is
    skipped and the model scores every text as 0.5.
    """
    features_df = apply_session_defaults(docs).select(
        "doc_id", _features_column().alias("features")
    )
    table = materialise(flag_trusted(features_df, trusted))
    weights = np.zeros(len(FEATURES))
    positives = _sample_features(table.filter("trusted"), warm_start_rows)
    if len(positives):
        evaluate_sample = partial(
            _evaluate_on_sample, positives, _sample_features(table, warm_start_rows)
        )
        if prior is None:
            # A conservative prior ranks documents well enough to estimate the true prior.
            prior = _estimate_prior(
                table, _minimise_risk(evaluate_sample, weights, _RANKING_PRIOR)
            )
        weights = _minimise_risk(evaluate_sample, weights, prior)
        weights = _minimise_risk(partial(_evaluate_on_table, table), weights, prior)
    release(table)
    return QualityModel(tuple(weights.tolist()), 0.5 if prior is None else prior)


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on the text. Null text is scored as an empty string.
    """
    return with_derived_columns(
        docs,
        once(_features_column(), partial(_predict_probability, weights=model.weights)),
        lambda score: {"score": score, "predicted": (score >= threshold).cast("int")},
    )


def _features_column() -> Column:
    # Marked nondeterministic to block pushdown of score filters, which would run the UDF twice.
    return arrow_udf(_extract_features, "array<float>").asNondeterministic()("text")


def _extract_features(texts: pa.Array) -> pa.Array:
    """Compute frequency features, square-rooted so rare and common ones have similar variance."""
    words = arrays.Words(texts)
    hashes = words.hashes()
    sizes = words.ends - words.starts
    doc_idx = arrays.parent_indices(words.bounds)
    class_membership = np.zeros((256, len(_BYTE_CLASSES)))
    for index, chars in enumerate(_BYTE_CLASSES.values()):
        class_membership[list(chars.encode()), index] = 1
    spans = zip(words.text_bounds, words.text_bounds[1:])
    byte_counts = [
        np.bincount(words.data[start:end], minlength=256) @ class_membership
        for start, end in spans
    ]
    byte_fractions = np.reshape(byte_counts, (len(texts), -1)).T / np.diff(
        words.text_bounds
    ).clip(1)

    def word_fraction(match_doc_idx: np.ndarray) -> np.ndarray:
        return np.bincount(match_doc_idx, minlength=len(texts)) / words.counts.clip(1)

    def find_repeated_ngrams(n: int) -> np.ndarray:
        """Return the document index of each n-gram that occurs earlier in the same document."""
        ngram_hashes = arrays.window_hashes(hashes, n)
        start_doc_idx = doc_idx[: len(ngram_hashes)]
        keys = np.sort(
            (start_doc_idx << 40 | (ngram_hashes >> 24).view(np.int64))[
                start_doc_idx == doc_idx[n - 1 :]
            ]
        )
        return keys[~arrays.changes(keys)] >> 40

    fractions = [
        *byte_fractions,
        word_fraction(doc_idx[sizes == 1]),
        word_fraction(doc_idx[(sizes == 2) | (sizes == 3)]),
        word_fraction(doc_idx[sizes > 12]),
        word_fraction(doc_idx[~arrays.changes(doc_idx, hashes)]),
        word_fraction(find_repeated_ngrams(1)),
        word_fraction(find_repeated_ngrams(3)),
        1 / (words.counts + 1),
        np.ones(len(texts)),
    ]
    return arrays.matrix_to_lists(
        np.sqrt(np.column_stack(fractions)).astype(np.float32)
    )


def _predict_probability(features: Column, weights: tuple[float, ...]) -> Column:
    margin = sum(
        features[index] * float(weight) for index, weight in enumerate(weights)
    )
    return (1 + tanh(margin / 2)) / 2


def _sample_features(table: DataFrame, max_rows: int) -> np.ndarray:
    sample = (
        table.orderBy(xxhash64("doc_id", "features")).limit(max_rows).select("features")
    )
    return arrays.lists_to_matrix(sample.toArrow()["features"], len(FEATURES)).astype(
        float
    )


def _estimate_prior(table: DataFrame, ranking_weights: np.ndarray) -> float:
    score_bin = floor(
        _predict_probability(col("features"), ranking_weights) * _PRIOR_BINS
    )
    bins = sorted(
        table.groupBy(score_bin).agg(count_if("trusted"), count("*")).collect()
    )
    return _best_bin_ratio(np.array(bins[::-1])[:, 1:])


def _best_bin_ratio(counts: np.ndarray) -> float:
    """Return the cumulative unlabelled-to-trusted ratio with the lowest upper confidence bound.

    ``counts`` holds the trusted and unlabelled row counts per bin, in descending score order.

    The result is lowered by two standard errors. Overestimating the prior admits low-quality text,
    whereas a small underestimate only slightly lowers the scores of good documents. With only a few
    hundred trusted documents it can be up to 0.2 too low, which rejects about 1% of good documents.
    """
    totals = counts.sum(axis=0)
    trusted, unlabelled = (counts.cumsum(axis=0) / totals).T
    error_bound = np.sqrt(math.log(4 / _PRIOR_ERROR_RATE) / (2 * totals)).sum()
    trusted, unlabelled = trusted[trusted > 0], unlabelled[trusted > 0]
    best_bin = ((unlabelled + error_bound) / trusted).argmin()
    ratio = min(1.0, unlabelled[best_bin] / trusted[best_bin])
    return float(ratio / (1 + 2 * math.sqrt((1 - ratio) / totals[0])))


def _loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, loss, feature sums, gradient and Hessian, treating rows as negative."""
    margin = features @ weights
    probs = (1 + np.tanh(margin / 2)) / 2
    hessian = features.T * (probs * (1 - probs)) @ features
    totals = [len(features), np.logaddexp(0, margin).sum()]
    return np.concatenate(
        [totals, features.sum(axis=0), probs @ features, hessian.ravel()]
    )


def _evaluate_on_sample(
    positives: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.stack([_loss_sums(positives, weights), _loss_sums(unlabelled, weights)])


def _evaluate_on_table(table: DataFrame, weights: np.ndarray) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = arrays.lists_to_matrix(batch["features"], len(weights)).astype(
                float
            )
            sums = _evaluate_on_sample(
                features[np.asarray(batch["trusted"])], features, weights
            ).ravel()
            yield pa.record_batch({"index": np.arange(len(sums)), "value": sums})

    partial_sums = table.mapInArrow(compute_partial_sums, "index bigint, value double")
    sums = partial_sums.groupBy("index").sum("value")
    return np.array(sorted(sums.collect()))[:, 1].reshape(2, -1)


class _NonNegativeRisk:
    """A local approximation of the risk, expressed as the maximum of two convex functions.

    One is the unbiased risk. The other is its positive-class term alone, which applies when the
    negative-class risk estimate would fall below zero.
    """

    def __init__(self, sums: np.ndarray, weights: np.ndarray, prior: float) -> None:
        n_features = len(weights)
        stats = [
            np.split(row[1:] / row[0], [1, 1 + n_features, 1 + 2 * n_features])
            for row in sums
        ]
        (loss_p, mean_p, grad_p, hessian_p), (loss_u, _, grad_u, hessian_u) = stats
        # loss(y=1) = loss(y=0) - margin, so the two functions differ in only one term.
        common_term = _L2_PENALTY * weights @ weights / 2 - prior * mean_p @ weights
        self.weights = weights
        self._values = np.concatenate([loss_u, prior * loss_p]) + common_term
        self._slopes = (
            np.stack([grad_u, prior * grad_p]) + _L2_PENALTY * weights - prior * mean_p
        )
        self._curves = np.reshape(
            [hessian_u, prior * hessian_p], (2, n_features, n_features)
        )
        self._curves += _L2_PENALTY * np.eye(n_features)
        self.value = self._values.max()

    def newton_step(self) -> tuple[np.ndarray, float]:
        """Return the minimax step for the two quadratic models and its predicted risk reduction."""
        low, high = 0.0, 1.0
        while high - low > 1e-9:
            coeffs = np.array([low + high, 2 - low - high]) / 2
            step = -np.linalg.solve(
                np.tensordot(coeffs, self._curves, 1), coeffs @ self._slopes
            )
            predicted = (
                self._values + self._slopes @ step + self._curves @ step @ step / 2
            )
            low, high = (
                (coeffs[0], high) if predicted[0] > predicted[1] else (low, coeffs[0])
            )
        return step, self.value - predicted.max()


def _minimise_risk(
    evaluate: _LossEvaluator, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Take damped Newton steps while the predicted risk reduction exceeds the tolerance."""
    risk = _NonNegativeRisk(evaluate(weights), weights, prior)
    step, reduction = risk.newton_step()
    while reduction > _TOLERANCE:
        trial = _NonNegativeRisk(
            evaluate(risk.weights + step), risk.weights + step, prior
        )
        if trial.value < risk.value - reduction / 10:
            risk = trial
            step, reduction = risk.newton_step()
        else:
            step, reduction = step / 2, reduction / 2
    return risk.weights
