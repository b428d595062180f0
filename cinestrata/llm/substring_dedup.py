"""Substring deduplication using a compacted De Bruijn graph.

Each n-gram of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a
document is a walk. A node is a *junction* unless every visit uses the same incoming and outgoing
edges. Junctions are connected by nonbranching paths, which are always traversed in full. All edges
of a path therefore first occur in the same traversal, so duplicates can be detected with one
comparison per traversal instead of one per word. Junction detection follows Minkin, Pham and
Medvedev, "TwoPaCo" (Bioinformatics 2017), so compaction takes one join regardless of path length.

1. Group the edges by node to find the junctions.
2. Join the junctions to the walks to split them into traversals of nonbranching paths.
3. Key each traversal by a 128-bit digest of the source words it covers, and join it to the
   earliest traversal with that digest. Any later traversal is a verified duplicate.

Short hashes only affect the graph structure. A node hash collision splits a path in two without
changing the result. A junction is missed with probability 2**-32, which can leave a duplicate in
place but never removes unique text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    zip_with,
)

from cinestrata.llm import arrays
from cinestrata.llm.corpus import DOCUMENT_KEY, annotate, select_keyed_text, once
from cinestrata.llm.shelves import (
    BLOCK_BYTES,
    group_by_destination,
    sender,
    partition_into_blocks,
)
from cinestrata.runtime.scratch import replace_checkpoint, materialise, release

WINDOW_WORDS = 20

_SPAN_COLUMNS = ["first_word", "end_word", "first_byte", "end_byte"]
_TRAVERSAL_SCHEMA = (
    "id bigint, variant bigint, first_word bigint, end_word bigint, first_byte bigint,"
    " end_byte bigint, high bigint, low bigint, repeated boolean"
)
_PATH_KEY = ["high", "low"]
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_BRANCH_MARKER = 0


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shelf_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every n-gram of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. N-grams are matched against the original input. Adds the word count ``n_removed`` and
    ``removed_spans`` (see ``find_repeated_spans``). Whitespace outside the spans is preserved, so
    a document without repeats is returned unchanged.

    Null, empty and short texts have no n-grams and are unchanged. Documents with a null id sort
    last. Duplicate rows do not count as earlier than each other and get the same result.
    """
    spans = find_repeated_spans(docs, window, shelf_bytes)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.sum(col("end_word") - col("first_word")).alias("words"),
        sort_array(collect_list(struct(*_SPAN_COLUMNS))).alias("spans"),
    )
    return annotate(
        docs,
        replace_checkpoint(spans, spans_by_doc),
        lambda repeats: {
            "text": when(repeats.isNull(), col("text")).otherwise(
                _remove_spans(repeats["spans"])
            ),
            "n_removed": coalesce(repeats["words"], lit(0)),
            "removed_spans": coalesce(repeats["spans"], array()),
        },
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shelf_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's maximal repeated spans as half-open word and UTF-8 byte ranges."""
    if window < 2:
        raise ValueError("a window needs at least two words")
    blocks = partition_into_blocks(select_keyed_text(docs), shelf_bytes)
    graph_params = {"window": window, "buckets": blocks.count}

    junctions = (
        blocks.each(
            partial(_compute_node_signatures, **graph_params),
            "bucket bigint, shelf bigint, passages binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_junctions, "shelf bigint, nodes binary")
    )
    traversals = materialise(
        blocks.joined(
            junctions, partial(_split_walks, **graph_params), _TRAVERSAL_SCHEMA
        )
    )

    position = struct(*DOCUMENT_KEY, "first_word")
    first_in_block = traversals.filter(~col("repeated"))
    shared_paths = materialise(
        first_in_block.groupBy(*_PATH_KEY)
        .agg(F.min(position).alias("earliest"), count("*").alias("shelves"))
        .filter(col("shelves") > 1)
    )
    cross_block_repeats = first_in_block.join(shared_paths, _PATH_KEY).filter(
        position != col("earliest")
    )
    repeats = traversals.filter("repeated").unionByName(
        cross_block_repeats.select(*traversals.columns)
    )
    spans = materialise(_merge_overlaps(repeats))
    release(traversals, shared_paths)
    return spans


class _Walks:
    """Nodes visited by a block's documents, in order. ``at`` holds each node's word offset."""

    def __init__(self, shelf: pa.Table, window: int, buckets: int) -> None:
        self.words = words = arrays.Words(shelf["text"])
        self.tokens = words.hashes()
        node_counts = np.where(words.counts >= window, words.counts - window + 2, 0)
        self.at = arrays.concat_ranges(words.bounds[:-1], node_counts)
        offsets = arrays.sizes_to_offsets(node_counts[node_counts > 0])
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.hashes = arrays.window_hashes(self.tokens, window - 1)[self.at]
        bucket_bits = (self.hashes >> 32) * np.uint64(buckets) & ~_LOW_32_MASK
        self.nodes = bucket_bits | (self.hashes & _LOW_32_MASK)


def _compute_node_signatures(shelf: pa.Table, window: int, buckets: int) -> pa.Table:
    """Return a block's distinct nodes, each with a hash of its incoming and outgoing edges."""
    walks = _Walks(shelf, window, buckets)
    prev_tokens = walks.tokens.take(walks.at - 1, mode="clip")
    next_tokens = walks.tokens.take(walks.at + window - 1, mode="clip")
    prev_tokens[walks.firsts] = next_tokens[walks.lasts] = 0
    signatures = (
        arrays.mix64(
            (prev_tokens * arrays.GOLDEN_GAMMA + walks.hashes) * arrays.GOLDEN_GAMMA
            + next_tokens
        )
        >> 32
    )

    nodes, node_signatures = _merge_node_signatures(walks.nodes, signatures)
    bucket_ids, offsets = group_by_destination(nodes.values >> 32)
    packed_nodes = arrays.pack_binary(nodes.values << 32 | node_signatures, offsets)
    return pa.table(
        {
            "bucket": bucket_ids,
            "shelf": sender(shelf, "shelf", len(bucket_ids)),
            "passages": packed_nodes,
        }
    )


def _merge_node_signatures(
    node_ids: np.ndarray, signatures: np.ndarray
) -> tuple[arrays.UniqueValues, np.ndarray]:
    """Return the distinct nodes and their signatures, using ``_BRANCH_MARKER`` for conflicts."""
    nodes = arrays.distinct(node_ids)
    node_signatures = signatures[nodes.at]
    node_signatures[nodes.of[signatures != node_signatures[nodes.of]]] = _BRANCH_MARKER
    return nodes, node_signatures


def _find_junctions(bucket: pa.Table) -> pa.Table:
    """Return a bucket's junction nodes, grouped by the blocks that contain them."""
    data, byte_offsets = arrays.unpack_binary(bucket["passages"])
    packed_nodes = data.view(np.uint64)
    nodes, node_signatures = _merge_node_signatures(
        packed_nodes >> 32, packed_nodes & _LOW_32_MASK
    )
    is_junction = node_signatures[nodes.of] == _BRANCH_MARKER
    block_ids, offsets = group_by_destination(
        bucket["shelf"].to_numpy().repeat(np.diff(byte_offsets) // 8)[is_junction]
    )
    junction_ids = packed_nodes[is_junction] >> 32 | np.uint64(
        bucket["bucket"][0].as_py() << 32
    )
    return pa.table(
        {"shelf": block_ids, "nodes": arrays.pack_binary(junction_ids, offsets)}
    )


def _split_walks(
    shelf: pa.Table, junctions: pa.Table, window: int, buckets: int
) -> pa.Table:
    """Split a block's walks at the junctions.

    Only a path's earliest traversal within the block can be its earliest globally. The others are
    marked ``repeated`` immediately, and consecutive repeats are merged into one row.
    """
    shelf = shelf.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    walks = _Walks(shelf, window, buckets)
    words = walks.words
    is_junction = arrays.is_in(
        walks.nodes, arrays.unpack_binary(junctions["nodes"])[0].view(np.uint64)
    )
    is_start, is_end = is_junction.copy(), is_junction
    is_start[walks.firsts], is_start[walks.lasts] = True, False
    is_end[walks.firsts], is_end[walks.lasts] = False, True
    start = walks.at[is_start]
    end = walks.at[is_end] + window - 1
    doc_idx = np.searchsorted(words.bounds, start, side="right") - 1

    high, low = words.digests(start, end).T
    path_order = np.lexsort((low, high))
    repeated = np.ones(len(start), bool)
    repeated[path_order[arrays.changes(high[path_order], low[path_order])]] = False

    starts_span = arrays.changes(doc_idx, repeated) | ~repeated
    start, end, doc_idx, repeated = (
        start[starts_span],
        end[np.roll(starts_span, -1)],
        doc_idx[starts_span],
        repeated[starts_span],
    )
    return pa.table(
        {
            **{name: shelf[name].take(doc_idx) for name in DOCUMENT_KEY},
            "first_word": start - words.bounds[doc_idx],
            "end_word": end - words.bounds[doc_idx],
            "first_byte": words.starts[start] - words.text_bounds[doc_idx],
            "end_byte": words.ends[end - 1] - words.text_bounds[doc_idx],
            "high": np.where(repeated, 0, high[starts_span]),
            "low": np.where(repeated, 0, low[starts_span]),
            "repeated": repeated,
        }
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word")
    has_gap = col("first_word") > lag("end_word", default=-1).over(doc_window)
    return (
        spans.withColumn("island", F.sum(has_gap.cast("int")).over(doc_window))
        .groupBy(*DOCUMENT_KEY, "island")
        .agg(
            *(
                (F.min if name.startswith("first") else F.max)(name).alias(name)
                for name in _SPAN_COLUMNS
            )
        )
        .drop("island")
    )


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` with the given spans removed."""
    starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
    ends = array_append(spans["first_byte"], octet_length("text").cast("long"))

    def extract_segments(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return array_join(once(col("text").cast("binary"), extract_segments), "")
