"""Remove boilerplate lines with a single range-partitioned sort of their hashes.

Only hashes and positions are sorted, never text. The sort key is the hash, then the document, then
the line number, so a line's first occurrence starts its run of equal hashes, and a heavily skewed
line is spread over as many partitions as it needs. Each task streams through its partition and
processes each batch independently. Runs that touch a batch boundary may continue in another batch,
so their few leading rows are resolved together in a second pass.

The results are joined back to the documents as sparse bitmaps with one bit per line, omitting the
64-bit words in which every line is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    getbit,
    lit,
    map_from_entries,
    shiftright,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from cinestrata.llm import arrays
from cinestrata.llm.corpus import DOCUMENT_KEY, annotate, select_keyed_text, text
from cinestrata.runtime.scratch import replace_checkpoint, materialise

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["high", "low"]
_LINE_SCHEMA = "high bigint, low bigint, id bigint, variant bigint, line int"


def remove_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep_in_latest: bool = True,
) -> DataFrame:
    """Remove lines shared by many documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are trimmed and ASCII-lowercased for comparison. A line of at least ``min_chars`` code
    points that occurs in at least ``min_documents`` documents is kept only in the document with the
    largest id, or the smallest if ``keep_in_latest`` is false. All occurrences within that document
    are kept.

    A null or empty text counts as one empty line and is returned unchanged. Null ids sort as the
    largest. Duplicate rows count as one document and get the same result.
    """

    def apply_bitmap(result: Column) -> dict[str, Column]:
        def is_kept(_: Column, line_idx: Column) -> Column:
            word = coalesce(
                try_element_at(result["keep"], shiftright(line_idx, 6)), lit(-1)
            )
            return getbit(word, line_idx % 64) == 1

        lines = split(text(), "\n")
        filtered_text = array_join(F.filter(lines, is_kept), "\n")
        return {
            "text": when(result.isNull(), col("text")).otherwise(filtered_text),
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(result["n_dropped"], lit(0)),
        }

    return annotate(
        docs,
        build_keep_bitmaps(docs, min_chars, min_documents, keep_in_latest),
        apply_bitmap,
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep_in_latest: bool = True,
) -> DataFrame:
    """Return ``n_dropped`` and the ``keep`` bitmap for each document with lines to drop.

    Line ``i`` is dropped if ``keep`` has the key ``i // 64`` and bit ``i % 64`` of its value is 0.
    """
    doc_order = [desc(name) if keep_in_latest else asc(name) for name in DOCUMENT_KEY]
    sort_keys = [*_HASH_COLUMNS, *doc_order, "line"]
    flagged_lines = materialise(
        select_keyed_text(docs)
        .mapInArrow(partial(_hash_lines, min_chars=min_chars), _LINE_SCHEMA)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_flag_duplicate_runs, min_documents=min_documents),
            f"{_LINE_SCHEMA}, frequent boolean, dropped boolean",
        )
    )

    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    is_frequent = bool_or("frequent").over(hash_window) | (
        F.max("rank").over(hash_window) >= min_documents
    )
    resolved_lines = (
        flagged_lines.filter(~col("dropped"))
        .withColumn("rank", dense_rank().over(hash_window.orderBy(*doc_order)))
        .withColumn("dropped", is_frequent & (col("rank") > 1))
        .drop("rank")
    )
    bitmap_entry = struct("word", bitwise_not("bits"))
    bitmaps = (
        flagged_lines.unionByName(resolved_lines)
        .filter("dropped")
        .groupBy(*DOCUMENT_KEY, shiftright("line", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, line % 64)")).alias("bits"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(bit_count("bits")).alias("n_dropped"),
            map_from_entries(collect_list(bitmap_entry)).alias("keep"),
        )
    )
    return replace_checkpoint(flagged_lines, bitmaps)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        normalised = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
        eligible_idx = np.flatnonzero(
            pc.utf8_length(normalised).to_numpy() >= min_chars
        )
        data, byte_offsets = arrays.unpack_binary(normalised)
        high, low = arrays.digests(
            data, byte_offsets[eligible_idx], byte_offsets[eligible_idx + 1]
        ).T
        line_offsets = lines.offsets.to_numpy()
        doc_idx = arrays.parent_indices(line_offsets)[eligible_idx]
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                **{name: batch[name].take(doc_idx) for name in DOCUMENT_KEY},
                "line": (eligible_idx - line_offsets[doc_idx]).astype(np.int32),
            }
        )


def _flag_duplicate_runs(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted lines known to be ``dropped``, plus unresolved ones at batch boundaries."""
    for batch in batches:
        high, low, doc_id, variant, line_idx = (
            column.to_numpy() for column in batch.columns
        )
        is_new_run = arrays.changes(high, low)
        is_new_doc = is_new_run | arrays.changes(doc_id, variant)
        run_starts = np.flatnonzero(is_new_run)
        run_id = is_new_run.cumsum() - 1
        docs_seen = is_new_doc.cumsum()
        doc_rank = docs_seen - docs_seen[run_starts][run_id]
        is_frequent = (
            np.maximum.reduceat(doc_rank, run_starts)[run_id] + 1 >= min_documents
        )
        is_dropped = is_frequent & (doc_rank > 0)
        is_boundary_run = (run_id == 0) | (run_id == len(run_starts) - 1)
        flagged_batch = batch.append_column("frequent", pa.array(is_frequent))
        yield flagged_batch.append_column("dropped", pa.array(is_dropped)).filter(
            pa.array(
                (is_dropped | is_boundary_run) & (is_new_doc | arrays.changes(line_idx))
            )
        )
