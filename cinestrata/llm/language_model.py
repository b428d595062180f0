"""Score documents with a Kneser-Ney n-gram model represented as a weighted backoff automaton.

A state is a context, an arc is an observed n-gram, and a failure arc drops the context's first word
and applies its backoff weight (Allauzen, Mohri and Roark, ACL 2003). The model keeps every training
n-gram and so is larger than the corpus; it is never loaded on a single machine. Each block of
documents (``shelf``) receives only the states and arcs that its own texts can reach.

Counting takes one pass per order, from the longest n-grams down. A block sends its distinct n-grams
to their hash buckets and receives their global counts in request order. One requesting block is
marked as the n-gram's *owner*, and in the next pass counts it towards its prefix and suffix. This
turns distinct neighbour counts into plain sums and avoids collecting all successors of a frequent
word in one task.

Words are identified by a 64-bit hash, and longer n-grams by their bucket and 48 hash bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cinestrata.llm import arrays
from cinestrata.llm.corpus import DOCUMENT_KEY, annotate, select_keyed_text
from cinestrata.llm.shelves import (
    BLOCK_BYTES,
    group_by_destination,
    sender,
    partition_into_blocks,
)
from cinestrata.runtime.scratch import materialise, release

ORDER = 3
BASE_PSEUDOCOUNT = 0.1

_START, _END = np.uint64(1), np.uint64(2)
_CHUNK_TOKENS = 64
_OVERFLOW_MARKER = 255

# Indices into an n-gram's count vector. ``_COUNT`` is its frequency at the highest order and its
# number of distinct left neighbours at lower orders. As a context it has ``_ARCS`` outgoing arcs,
# whose counts sum to ``_MASS``. Only unigrams have ``_OCCURRENCES``.
_COUNT, _ARCS, _MASS, _OCCURRENCES = range(4)

_REQUEST_SCHEMA = (
    "bucket bigint, shelf bigint, grams binary, small binary, large binary"
)
_RESPONSE_SCHEMA = "bucket bigint, shelf bigint, n bigint, small binary, large binary"
_STATS_SCHEMA = (
    "n bigint, once bigint, twice bigint, kinds bigint, mass bigint, tokens bigint"
)
_SCORE_SCHEMA = "id bigint, variant bigint, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class _ModelSummary:
    """Global model statistics shared by all blocks."""

    order: int
    discounts: dict[int, float]
    vocabulary: int
    root_mass: int
    tokens: int


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    shelf_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score all documents with a model trained on the rows where ``training`` is true.

    Tokens are the ASCII-lowercased words plus an end marker. Adds ``score``, the text's log10
    probability; ``base_score``, the same under a unigram model with additive smoothing;
    ``n_tokens``; ``n_known``, the number of tokens seen in training; and ``train_tokens``. Unknown
    words share one vocabulary entry, and each order's discount is Ney's estimate from the n-grams
    seen once and twice.

    A null or empty text is just the end marker. Duplicate rows count in training once per
    occurrence. With no training data, every token is unknown and every score is 0.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    blocks = partition_into_blocks(
        select_keyed_text(docs, training=training.eqNullSafe(True)), shelf_bytes
    )

    replies: list[DataFrame] = []
    for n in range(order, 0, -1):
        build_requests = partial(
            _build_count_requests, n=n, order=order, buckets=blocks.count
        )
        if replies:
            requests = blocks.joined(replies[-1], build_requests, _REQUEST_SCHEMA)
        else:
            requests = blocks.each(
                partial(build_requests, longer=None), _REQUEST_SCHEMA
            )
        responses = requests.groupBy("bucket").applyInArrow(
            _make_count_aggregator(n, order), _RESPONSE_SCHEMA
        )
        replies.append(materialise(responses))

    model = reduce(DataFrame.unionByName, replies)
    summary = _summarise_model(model, order)
    scores = materialise(
        blocks.joined(model, partial(_score_block, summary=summary), _SCORE_SCHEMA)
    )
    release(*replies)
    return annotate(
        docs,
        scores,
        lambda result: {
            "n_tokens": result["n_tokens"],
            "n_known": result["n_known"],
            "train_tokens": lit(summary.tokens).cast("long"),
            "base_score": result["base_score"],
            "score": result["score"],
        },
    )


class _TokenizedBlock:
    """A block's concatenated token hashes, with start and end markers around each document."""

    def __init__(self, shelf: pa.Table) -> None:
        words = arrays.Words(pc.ascii_lower(shelf["text"]))
        self.sizes = words.counts + 2
        self.starts = arrays.sizes_to_offsets(self.sizes)[:-1]
        self.hashes = np.full(self.sizes.sum(), _END)
        self.hashes[self.starts] = _START
        self.hashes[arrays.concat_ranges(self.starts + 1, words.counts)] = (
            words.hashes()
        )

    def grams(self, n: int) -> arrays.UniqueValues:
        """Return the n-gram ending at each position, left-padded with start markers."""
        hashes = self.hashes
        for _ in range(n - 1):
            hashes = arrays.mix64(
                np.roll(hashes, 1) * arrays.GOLDEN_GAMMA + self.hashes
            )
            hashes[self.starts] = _START
        return arrays.distinct(hashes)

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each document, excluding start markers."""
        values[self.starts] = 0
        return np.add.reduceat(values, self.starts)


def _count_vector_width(n: int, order: int) -> int:
    return 1 + (_COUNT if n == order else _MASS if n > 1 else _OCCURRENCES)


def _key_bytes(n: int) -> int:
    return 8 if n == 1 else 6


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count in one byte, with eight extra bytes for the few that overflow."""
    flat = counts.ravel()
    offsets = offsets * counts.shape[1]
    overflow_idx = np.flatnonzero(flat >= _OVERFLOW_MARKER)
    return {
        "small": arrays.pack_binary(
            np.minimum(flat, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": arrays.pack_binary(
            flat[overflow_idx], np.searchsorted(overflow_idx, offsets)
        ),
    }


def _unpack_counts(packed: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    flat = arrays.unpack_binary(packed["small"])[0].astype(np.int64)
    flat[flat == _OVERFLOW_MARKER] = arrays.unpack_binary(packed["large"])[0].view(
        np.int64
    )
    return flat.reshape(-1, width)


def _read_count_responses(
    replies: pa.Table | pa.RecordBatch, n: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global counts of the requested n-grams and their ownership mask."""
    order_replies = replies.filter(pc.equal(replies["n"], n)).sort_by("bucket")
    counts = _unpack_counts(order_replies, _count_vector_width(n, order))
    is_owned = (counts[:, _COUNT] & 1).astype(bool)
    counts[:, _COUNT] >>= 1
    return counts, is_owned & (counts[:, _COUNT] > 0)


def _build_count_requests(
    shelf: pa.Table, longer: pa.Table | None, n: int, order: int, buckets: int
) -> pa.Table:
    """Build per-bucket requests with a block's distinct n-grams and their partial counts."""
    tokens = _TokenizedBlock(shelf)
    ngrams = tokens.grams(n)
    count_by_ngram = partial(np.bincount, minlength=len(ngrams.values))
    partial_counts = []
    if n < order:
        counts, is_owned = _read_count_responses(longer, n + 1, order)
        end_positions = tokens.grams(n + 1).at[is_owned]
        prefix = ngrams.of[end_positions - 1]
        suffix = ngrams.of[end_positions]
        partial_counts += [
            count_by_ngram(suffix),
            count_by_ngram(prefix),
            count_by_ngram(prefix, counts[is_owned, _COUNT]),
        ]
    if n in (1, order):
        weights = (
            pc.if_else(shelf["training"], shelf["copies"], 0)
            .to_numpy()
            .repeat(tokens.sizes)
        )
        weights[tokens.starts] = 0
        partial_counts.append(count_by_ngram(ngrams.of, weights))

    bucket_ids, offsets = group_by_destination(
        (ngrams.values >> 32) * np.uint64(buckets) >> 32
    )
    keys = ngrams.values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _key_bytes(n)]
    return pa.table(
        {
            "bucket": bucket_ids,
            "shelf": sender(shelf, "shelf", len(bucket_ids)),
            "grams": arrays.pack_binary(keys, offsets),
            **_pack_counts(np.column_stack(partial_counts).astype(np.int64), offsets),
        }
    )


def _make_count_aggregator(n: int, order: int) -> Callable[[pa.Table], pa.Table]:
    def aggregate_counts(requests: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts. A count's lowest bit marks the first requester as owner."""
        requests = requests.sort_by("shelf")
        data, byte_offsets = arrays.unpack_binary(requests["grams"])
        key_size = _key_bytes(n)
        keys = np.zeros((len(data) // key_size, 8), np.uint8)
        keys[:, :key_size] = data.reshape(-1, key_size)
        ngrams = arrays.distinct(keys.view("<u8").ravel())

        partial_counts = _unpack_counts(requests, _count_vector_width(n, order))
        totals = np.column_stack(
            [np.bincount(ngrams.of, column) for column in partial_counts.T]
        )
        counts = totals.astype(np.int64).take(ngrams.of, axis=0)
        owner_idx = ngrams.at.copy()
        np.minimum.at(owner_idx, ngrams.of, np.arange(len(keys)))
        counts[:, _COUNT] <<= 1
        counts[owner_idx, _COUNT] |= 1
        return pa.table(
            {
                "bucket": requests["bucket"],
                "shelf": requests["shelf"],
                "n": np.full(len(requests), n),
                **_pack_counts(counts, byte_offsets // key_size),
            }
        )

    return aggregate_counts


def _summarise_model(model: DataFrame, order: int) -> _ModelSummary:
    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((order, 5), np.int64)
        for batch in batches:
            for n in range(1, order + 1):
                counts, is_owned = _read_count_responses(batch, n, order)
                owned_counts = counts[is_owned, _COUNT]
                num_tokens = counts[is_owned, _OCCURRENCES].sum() if n == 1 else 0
                counts_of_counts = [
                    (owned_counts == frequency).sum() for frequency in (1, 2)
                ]
                stats[n - 1] += [
                    *counts_of_counts,
                    len(owned_counts),
                    owned_counts.sum(),
                    num_tokens,
                ]
        names = ["n", "once", "twice", "kinds", "mass", "tokens"]
        yield pa.record_batch([np.arange(1, order + 1), *stats.T.copy()], names)

    partition_stats = model.mapInArrow(compute_partition_stats, _STATS_SCHEMA)
    totals = partition_stats.groupBy("n").agg(
        *(F.sum(name).alias(name) for name in partition_stats.columns[1:])
    )
    stats_by_order = {row.n: row for row in totals.collect()}
    discounts = {
        n: (row.once + 1) / (row.once + 2 * row.twice + 2)
        for n, row in stats_by_order.items()
    }
    unigram_stats = stats_by_order.get(1)
    sizes = (
        (unigram_stats.kinds, unigram_stats.mass, unigram_stats.tokens)
        if unigram_stats
        else (0, 0, 0)
    )
    return _ModelSummary(order, discounts, *sizes)


class _Automaton:
    """The states and arcs reachable from one block. State 0 is the empty context."""

    def __init__(
        self,
        tokens: _TokenizedBlock,
        counts: dict[int, np.ndarray],
        summary: _ModelSummary,
    ) -> None:
        lower_ngrams = tokens.grams(1)
        self._run_up = summary.order - 1
        self.labels = lower_ngrams.of
        self._alphabet = len(lower_ngrams.values)
        probability = self._word_probabilities(counts[1][:, _COUNT], summary)
        state_offset = 1
        word_ids = np.arange(self._alphabet)
        arcs = [(word_ids, np.log10(probability), state_offset + word_ids)]
        failure_arcs = [(np.zeros(1, np.int64), np.zeros(1))]
        backoff_states = np.zeros(self._alphabet, np.int64)

        for n in range(2, summary.order + 1):
            contexts = counts[n - 1]
            count = counts[n][:, _COUNT]
            discount = summary.discounts[n]
            mass = np.maximum(contexts[:, _MASS], 1)
            backoff = np.where(
                contexts[:, _ARCS] > 0, discount * contexts[:, _ARCS] / mass, 1.0
            )
            failure_arcs.append((backoff_states, np.log10(backoff)))
            start_state = state_offset + lower_ngrams.of[0]

            ngrams = tokens.grams(n)
            prefix = lower_ngrams.of[ngrams.at - 1]
            suffix = lower_ngrams.of[ngrams.at]
            discounted_probability = np.maximum(count - discount, 0) / mass[prefix]
            probability = discounted_probability + backoff[prefix] * probability[suffix]
            seen_idx = np.flatnonzero(count)
            keys = (state_offset + prefix[seen_idx]) * self._alphabet + self.labels[
                ngrams.at[seen_idx]
            ]
            backoff_states = state_offset + suffix
            state_offset += len(contexts)
            targets = (
                state_offset + seen_idx
                if n < summary.order
                else backoff_states[seen_idx]
            )
            arcs.append((keys, np.log10(probability[seen_idx]), targets))
            lower_ngrams = ngrams

        keys, self._weight, self._target = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._target[self.labels[0]] = start_state
        self._failure, self._failure_weight = map(np.concatenate, zip(*failure_arcs))

    @staticmethod
    def _word_probabilities(counts: np.ndarray, summary: _ModelSummary) -> np.ndarray:
        if not summary.root_mass:
            return np.ones(len(counts))
        discount = summary.discounts[1]
        uniform_mass = discount * summary.vocabulary / (summary.vocabulary + 1)
        return (np.maximum(counts - discount, 0) + uniform_mass) / summary.root_mass

    def traverse(self) -> np.ndarray:
        """Scan the block from left to right and return the log10 probability of each token.

        Tokens are split into chunks that are processed in lockstep. A state depends only on the
        last ``order - 1`` tokens, so each chunk finds its initial state by replaying those before it.
        """
        context_length = self._run_up
        chunk_starts = np.arange(0, len(self.labels), _CHUNK_TOKENS)
        state = np.zeros(len(chunk_starts), np.int64)
        weights = np.zeros((context_length + _CHUNK_TOKENS, len(chunk_starts)))
        for step, weight in enumerate(weights):
            label = self.labels.take(
                chunk_starts + (step - context_length), mode="clip"
            )
            pending = np.arange(len(chunk_starts))
            while len(pending):
                arc = self._arcs.get_indexer(
                    state[pending] * self._alphabet + label[pending]
                )
                matched = pending[arc >= 0]
                pending = pending[arc < 0]
                arc = arc[arc >= 0]
                weight[matched] += self._weight[arc]
                state[matched] = self._target[arc]
                weight[pending] += self._failure_weight[state[pending]]
                state[pending] = self._failure[state[pending]]
        return weights[context_length:].T.ravel()[: len(self.labels)]


def _score_block(
    shelf: pa.Table, replies: pa.Table, summary: _ModelSummary
) -> pa.Table:
    tokens = _TokenizedBlock(shelf)
    order = summary.order
    counts = {
        n: _read_count_responses(replies, n, order)[0] for n in range(1, order + 1)
    }
    automaton = _Automaton(tokens, counts, summary)
    occurrences = counts[1][:, _OCCURRENCES]
    smoothed_total = summary.tokens + BASE_PSEUDOCOUNT * (summary.vocabulary + 1)
    base_log_probs = np.log10((occurrences + BASE_PSEUDOCOUNT) / smoothed_total)
    return pa.table(
        {
            **{name: shelf[name] for name in DOCUMENT_KEY},
            "n_tokens": tokens.sizes - 1,
            "n_known": tokens.sum_by_document(np.sign(occurrences)[automaton.labels]),
            "base_score": tokens.sum_by_document(base_log_probs[automaton.labels]),
            "score": tokens.sum_by_document(automaton.traverse()),
        }
    )
