"""Compute word shingle (n-gram) sets, MinHash LSH bands and overlaps for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cinestrata.llm import arrays

DIGEST_COLUMNS = ["high", "low"]
SKETCH_SCHEMA = "high bigint, low bigint, bands array<bigint>"

_COLUMNS_PER_PRODUCT = 2048
_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings, including the recall required at the threshold."""

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows) that meets ``recall`` within ``max_hashes``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (
                    math.pow(1 - self.threshold**rows_per_band, n_bands)
                    <= 1 - self.recall
                ):
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def sketch(texts: pa.Array, ngram: int, n_bands: int, rows_per_band: int) -> pa.Array:
    """Return a digest of each text's words, plus its LSH band hashes if it has any n-grams."""
    words = arrays.Words(texts)
    shingles, offsets = _hash_shingles(words, ngram)
    has_shingles = np.diff(offsets) > 0
    minhashes = _compute_minhashes(
        shingles.astype(np.uint32), np.unique(offsets), n_bands * rows_per_band
    )
    band_hashes = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None]
    for row in minhashes.reshape(rows_per_band, n_bands, has_shingles.sum()):
        band_hashes = arrays.mix64(band_hashes * arrays.GOLDEN_GAMMA + row)
    high, low = words.digests(words.bounds[:-1], words.bounds[1:]).T
    band_offsets = arrays.sizes_to_offsets(has_shingles * n_bands)
    band_lists = arrays.to_list_array(
        band_hashes.T.ravel().view(np.int64), band_offsets
    )
    return pa.StructArray.from_arrays(
        [pa.array(high), pa.array(low), band_lists], [*DIGEST_COLUMNS, "bands"]
    )


def build_shingle_sets(
    texts: pa.ChunkedArray, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes and sorted (shingle index, text index) membership pairs."""
    shingles, offsets = _hash_shingles(arrays.Words(texts), ngram)
    vocabulary = arrays.distinct(shingles)
    pair_keys = np.sort(vocabulary.of * len(texts) + arrays.parent_indices(offsets))
    return vocabulary.values, *np.divmod(
        pair_keys[arrays.changes(pair_keys)], len(texts)
    )


def count_overlaps(
    texts: pa.ChunkedArray, ngram: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and the intersection size of every left-right pair."""
    n_texts = len(texts)
    _, shingle_idx, text_idx = build_shingle_sets(texts, ngram)
    set_sizes = np.bincount(text_idx, minlength=n_texts)

    is_shared = np.bincount(shingle_idx)[shingle_idx] > 1
    col_idx = arrays.changes(shingle_idx[is_shared]).cumsum() - 1
    text_idx = text_idx[is_shared]
    overlaps = np.zeros((len(left), len(right)))
    batch_starts = np.flatnonzero(arrays.changes(col_idx // _COLUMNS_PER_PRODUCT))
    for start, end in zip(batch_starts, [*batch_starts[1:], len(col_idx)]):
        batch_col_idx = col_idx[start:end] - col_idx[start]
        membership = np.zeros((n_texts, batch_col_idx[-1] + 1), np.float32)
        membership[text_idx[start:end], batch_col_idx] = 1
        overlaps += membership[left] @ membership[right].T
    return set_sizes, overlaps


def _hash_shingles(words: arrays.Words, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams and their per-text offsets."""
    counts = np.maximum(words.counts - ngram + 1, 0)
    hashes = arrays.window_hashes(words.hashes(), ngram)
    return hashes[
        arrays.concat_ranges(words.bounds[:-1], counts)
    ], arrays.sizes_to_offsets(counts)


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values per text, in batches small enough for the CPU cache."""
    multipliers = (
        arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.empty((n_hashes, len(offsets) - 1), np.uint32)
    batch_starts = np.flatnonzero(arrays.changes(offsets[:-1] // _SHINGLES_IN_CACHE))
    for start, end in zip(batch_starts, [*batch_starts[1:], len(offsets) - 1]):
        batch = shingles[offsets[start] : offsets[end]]
        text_starts = offsets[start:end] - offsets[start]
        for index, multiplier in enumerate(multipliers):
            minhashes[index, start:end] = np.minimum.reduceat(
                batch * multiplier, text_starts
            )
    return minhashes
