"""Variational Bayes E-step for the LDA topic model, vectorised across titles.

Batches hold each title's word buckets as ``indices`` and their counts as ``values``. Titles are on
the last array axis, so a single NumPy call processes thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# A title has converged once the mean absolute change in its topic counts is at most this value.
TOLERANCE = 1e-3

_UPDATES_PER_CHECK = 8
_BATCHES_TOGETHER = 8
_WORDS_IN_CACHE = 16_384
_TINY = 1e-30
# float32 cannot resolve a change below this fraction of a title's word count.
_RESOLUTION = 1e-6


def compute_word_likelihoods(weights: np.ndarray) -> np.ndarray:
    """Return each bucket's expected likelihood per topic, scaled by its maximum across topics."""
    expected = _exp_digamma(weights) / _exp_digamma(weights.sum(axis=1, keepdims=True))
    return (expected / np.maximum(expected.max(axis=0), np.finfo(float).tiny)).astype(
        np.float32
    )


def expected_counts(
    likelihoods: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per topic (``theme``) with its expected word count per bucket (``weights``)."""
    totals = np.zeros(likelihoods.shape)
    for _, buckets, counts in _batch_by_length(batches):
        topic_weights = _exp_digamma(
            _infer_dirichlet_params(likelihoods, buckets, counts)
        )
        normaliser = sum(
            row[buckets] * topic_weight
            for row, topic_weight in zip(likelihoods, topic_weights)
        )
        scaled_counts = counts / (normaliser + _TINY)
        for total, topic_weight in zip(totals, topic_weights):
            total += np.bincount(
                buckets.ravel(), (scaled_counts * topic_weight).ravel(), len(total)
            )
    weights = _matrix_to_lists(totals * likelihoods)
    yield pa.record_batch(
        {"theme": np.arange(len(totals), dtype=np.int32), "weights": weights}
    )


def add_up(parts: pa.Table) -> pa.Table:
    """Sum one topic's partial results from ``expected_counts`` into a single row."""
    total = sum(weights.values.to_numpy() for weights in parts["weights"])
    return pa.table(
        {"theme": parts["theme"][:1], "weights": _matrix_to_lists(total[None])}
    )


def shares(
    likelihoods: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each title's ``id`` and topic distribution (``shares``), which sums to 1."""
    for titles, buckets, counts in _batch_by_length(batches):
        gamma = _infer_dirichlet_params(likelihoods, buckets, counts).astype(float)
        distributions = _matrix_to_lists((gamma / gamma.sum(axis=0)).T)
        yield from pa.table({"id": titles["id"], "shares": distributions}).to_batches()


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _batch_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Group titles by number of buckets and yield each group with its bucket and count matrices."""
    while chunk := list(islice(batches, _BATCHES_TOGETHER)):
        table = pa.Table.from_batches(chunk).combine_chunks()
        lengths = table["indices"].combine_chunks().value_lengths().to_numpy()
        for length in np.unique(lengths):
            titles = table.take(np.flatnonzero(lengths == length))
            buckets, counts = (
                titles[name]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(titles), length)
                .T
                for name in ("indices", "values")
            )
            yield titles, buckets.astype(np.intp, "C"), counts.astype(np.float32, "C")


def _infer_dirichlet_params(
    likelihoods: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Infer each title's Dirichlet parameters, refilling the active set as titles converge."""
    num_topics, (length, num_titles) = len(likelihoods), buckets.shape
    gamma = np.ones((num_topics, num_titles), np.float32)
    tolerances = np.maximum(TOLERANCE, _RESOLUTION * counts.sum(axis=0))
    max_active = 1 + _WORDS_IN_CACHE // (length + 1)
    active, pending = np.split(np.arange(num_titles), [max_active])
    while active.size:
        word_likelihoods = likelihoods.take(buckets.take(active, axis=1), axis=1)
        active_counts = counts.take(active, axis=1)
        active_gamma = gamma.take(active, axis=1)
        for _ in range(_UPDATES_PER_CHECK):
            prev_gamma = active_gamma
            topic_weights = _exp_digamma(active_gamma)
            scaled_counts = active_counts / (
                np.einsum("kwt,kt->wt", word_likelihoods, topic_weights) + _TINY
            )
            active_gamma = (
                np.einsum("kwt,wt->kt", word_likelihoods, scaled_counts) * topic_weights
                + 1 / num_topics
            )
        gamma[:, active] = active_gamma
        active = active[
            np.abs(active_gamma - prev_gamma).mean(axis=0) > tolerances[active]
        ]
        newly_active, pending = np.split(pending, [max_active - active.size])
        active = np.concatenate([active, newly_active])
    return gamma


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) by its asymptotic series at x + 3 and three recurrence steps."""
    shifted = x + 2.5
    series = shifted + (1 / 24 - (37 / 5760) / (shifted * shifted + 0.5)) / shifted
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))
