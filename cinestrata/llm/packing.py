"""Pack documents into training sequences using exact fits first, then best-fit decreasing.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, which
has at most ``capacity`` entries regardless of corpus size. The plan is a list of patterns, each
with the number of sequences that use it. A single range sort then assigns row numbers by length,
and a chunk's row number determines its sequence and offset. Packing is global, so no capacity is
wasted at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    shiftright,
    sort_array,
    struct,
    when,
)

from cinestrata.functions.rounding import floor_divide
from cinestrata.llm import arrays, bpe
from cinestrata.llm.corpus import spare_name, apply_session_defaults
from cinestrata.operators.ordering import add_row_numbers
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.scratch import materialise, release

CAPACITY = 2048
SEPARATOR_ID = 0

# The chunk count per length in one sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[Counter[int], int]

_SLOT_SCHEMA = "length bigint, first bigint, end bigint, sequence bigint, offset bigint, each bigint"


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each document, append ``separator``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens`` (token ids as little-endian
    unsigned 32-bit integers). Only a document's first chunk can be shorter than ``capacity``. Null
    or empty text yields just the separator. Rows with null or duplicate ids are also chunked.
    """
    chunk_fn = partial(_encode_and_chunk, capacity=capacity, separator=separator)
    udf = bpe.codec_udf(
        docs, tokenizer, "array<struct<start: bigint, tokens: binary>>", chunk_fn
    )
    # An outer explode stops the optimiser from adding an empty-array filter that reruns the UDF.
    exploded = docs.select(
        "doc_id", posexplode_outer(udf(col("text"))).alias("piece", "cut")
    )
    length = shiftright(octet_length("cut.tokens"), 2).cast("long")
    return exploded.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.tokens"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    tie_break: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to rows with a ``length``.

    Chunks of equal length are assigned in ``tie_break`` order, and each duplicate row gets its own
    position. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    materialised = materialise(apply_session_defaults(chunks))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialised.groupBy(valid_length).agg(F.count("*")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    row_num_col = spare_name(chunks, "place")
    slot_col = spare_name(chunks, "slot")
    numbered = add_row_numbers(
        materialised, ["length", *tie_break], row_num_col, after=-1
    )
    release(materialised)
    # There are only a few patterns per length, so this table's size depends only on the capacity.
    slots = create_small_dataframe(
        chunks.sparkSession,
        _build_slots(plan_packing(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    slot = col(slot_col)
    row_num = col(row_num_col)
    join_condition = (
        (col("length") == slot["length"])
        & (row_num >= slot["first"])
        & (row_num < slot["end"])
    )
    position_cols = {
        "sequence_id": slot["sequence"]
        + floor_divide(row_num - slot["first"], slot["each"]),
        "offset": slot["offset"]
        + (row_num - slot["first"]) % slot["each"] * slot["length"],
    }
    return (
        numbered.join(
            broadcast(slots.select(struct("*").alias(slot_col))), join_condition
        )
        .withColumns(position_cols)
        .drop(row_num_col, slot_col)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Run ``chunk_documents`` and ``pack_chunks``, adding an ``ids_crc32`` checksum per chunk.

    Only chunk lengths and keys are sorted. Tokens are materialised once and joined to their
    positions at the end, ready for ``assemble_sequences``.
    """
    metadata_cols = {"ids_crc32": crc32("tokens"), "row": monotonically_increasing_id()}
    chunks = materialise(
        chunk_documents(docs, tokenizer, capacity, separator).withColumns(metadata_cols)
    )
    positions = pack_chunks(
        chunks.drop("tokens"), capacity, tie_break=["doc_id", "piece", "ids_crc32"]
    )
    return positions.join(chunks.select("row", "tokens"), "row").drop("row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``tokens`` and its chunks' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "tokens"))).alias(
        "parts"
    )
    tokens = aggregate("parts.tokens", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            tokens.alias("tokens"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the chunks in a length histogram.

    The longest remaining chunk starts a sequence, and up to three others must fill the gap
    exactly. Each combination is repeated as often as the inventory allows. Lengths with no exact
    fit fall back to best-fit decreasing.
    """
    inventory = _ChunkInventory(histogram, capacity)
    patterns, residuals = [], {}
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            pattern = inventory.exact_fill(length)
            if pattern is None:
                residuals[length] = int(inventory.counts[length])
                inventory.take(Counter([length]), residuals[length])
            else:
                patterns.append((pattern, inventory.times_available(pattern)))
                inventory.take(*patterns[-1])
    return patterns + _best_fit_decreasing(residuals, capacity)


class _ChunkInventory:
    """Counts of unpacked chunks, with a subset-sum index over their lengths.

    ``_ways[k][s]`` counts the ordered selections of ``k`` available lengths that sum to ``s``.
    Indexing directly by sum makes each gap lookup constant time.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._ways = [np.eye(1, capacity + 1)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def times_available(self, pattern: Counter[int]) -> int:
        return int(
            min(
                self.counts[length] // per_sequence
                for length, per_sequence in pattern.items()
            )
        )

    def take(self, pattern: Counter[int], n_sequences: int) -> None:
        for length, per_sequence in pattern.items():
            self.counts[length] -= per_sequence * n_sequences
            if not self.counts[length]:
                self._forget(length)

    def exact_fill(self, length: int) -> Counter[int] | None:
        """Find an exact fit with the most chunks of this length and at most three other chunks."""
        for per_sequence in range(
            min(self.counts[length], self._capacity // length), 0, -1
        ):
            for n_extra in range(4):
                gap = self._capacity - per_sequence * length
                if pattern := self._completed(
                    Counter({length: per_sequence}), gap, n_extra
                ):
                    return pattern
        return None

    def _completed(
        self, pattern: Counter[int], gap: int, n_extra: int
    ) -> Counter[int] | None:
        """Fill the gap with the most evenly sized chunks, reserving short ones for small gaps."""
        if not self._ways[n_extra][gap] or not self.times_available(pattern):
            return None
        if not n_extra:
            return pattern
        lengths = np.arange(gap // n_extra, 0, -1)
        for length in lengths[
            self._ways[1][lengths] * self._ways[n_extra - 1][gap - lengths] > 0
        ]:
            if completed := self._completed(
                pattern + Counter([int(length)]), gap - length, n_extra - 1
            ):
                return completed
        return None

    def _forget(self, length: int) -> None:
        """Remove every selection that uses this length from the index."""
        for size in (1, 2, 3):
            for n_uses in range(1, min(size, self._capacity // length) + 1):
                shift = n_uses * length
                self._ways[size][shift:] -= (
                    comb(size, n_uses) * self._ways[size - n_uses][:-shift]
                )


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""
    by_free_space = itemgetter(0)
    groups = [(capacity, Counter(), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, n_sequences = groups.pop(
                bisect_left(groups, length, key=by_free_space)
            )
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_sequence)
            updated_group = (
                free_space - per_sequence * length,
                pattern + Counter({length: per_sequence}),
                n_used,
            )
            insort(groups, updated_group, key=by_free_space)
            if n_used < n_sequences:
                insort(
                    groups,
                    (free_space, pattern, n_sequences - n_used),
                    key=by_free_space,
                )
            remaining -= per_sequence * n_used
    return [(pattern, n_sequences) for _, pattern, n_sequences in groups if pattern]


def _build_slots(patterns: Sequence[PackingPattern]) -> list[tuple[int, ...]]:
    """Build ``_SLOT_SCHEMA`` rows that assign chunks ``[first, end)``, ``each`` per sequence."""
    allocations, sequence_id = defaultdict(list), 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            allocations[length].append(
                (per_sequence * n_sequences, sequence_id, offset, per_sequence)
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    slots, first = [], 0
    for length in sorted(allocations):
        for count, *position in allocations[length]:
            slots.append((length, first, first + count, *position))
            first += count
    return slots


def _encode_and_chunk(
    codec: bpe.Codec, texts: pa.Array, capacity: int, separator: int
) -> pa.Array:
    ids, offsets = codec.encode(texts)
    ids = np.insert(ids, offsets[1:], separator).astype("<u4")
    sizes = np.diff(offsets) + 1
    chunk_offsets = arrays.sizes_to_offsets(-(-sizes // capacity))
    doc_idx = arrays.parent_indices(chunk_offsets)
    remaining_chunks = chunk_offsets[1:][doc_idx] - np.arange(len(doc_idx))
    starts = np.maximum(sizes[doc_idx] - remaining_chunks * capacity, 0)
    tokens = arrays.pack_binary(
        ids, np.append(arrays.sizes_to_offsets(sizes)[doc_idx] + starts, len(ids))
    )
    chunks = pa.StructArray.from_arrays([pa.array(starts), tokens], ["start", "tokens"])
    return arrays.to_list_array(chunks, chunk_offsets)
