"""Block-based shuffling for operators that need a record for every word position.

One Spark row per position is ten times the size of the text itself, so documents are instead
hash-partitioned into blocks of a few megabytes, identified by the ``shelf`` column. Each task
pre-aggregates one block, so even the most frequent word or passage is emitted once per block, and
packs its records into one binary payload per hash bucket. There are as many buckets as blocks.
Both are ordinary ``groupBy`` groups, and their size does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from cinestrata.llm.arrays import changes
from cinestrata.llm.corpus import DOCUMENT_KEY

BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 256 << 10
_ROW_BYTES = 32


@dataclass(frozen=True)
class DocumentBlocks:
    """Distinct documents with a block id (``shelf``, below ``count``) and a ``copies`` count."""

    rows: DataFrame
    count: int

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to the documents in each block."""
        return self.rows.groupBy("shelf").applyInArrow(
            lambda block: func(block), schema
        )

    def joined(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` by block id and apply a function to each group."""
        cogrouped = self.rows.groupBy("shelf").cogroup(other.groupBy("shelf"))
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(block, other_rows), schema
        )


def partition_into_blocks(
    texts: DataFrame, shelf_bytes: int = BLOCK_BYTES
) -> DocumentBlocks:
    """Partition the output of ``corpus.select_keyed_text`` into blocks by a deterministic hash.

    Identical texts with different ids spread across blocks. Rows that also share an id would all
    hash to one block, so they are deduplicated first. That shuffle is skipped if there are none.
    """
    sizes = texts.groupBy(*DOCUMENT_KEY, octet_length("text").alias("size")).count()
    total_bytes, max_copies = (
        sizes.agg(F.sum(col("size") + _ROW_BYTES), F.max("count")).fillna(0).first()
    )
    if max_copies > 1:
        non_key_aggs = (
            F.max(name).alias(name)
            for name in texts.columns
            if name not in DOCUMENT_KEY
        )
        texts = texts.groupBy(*DOCUMENT_KEY).agg(
            *non_key_aggs, F.count("*").alias("copies")
        )
    else:
        texts = texts.withColumn("copies", lit(1).cast("long"))

    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        1,
        math.ceil(total_bytes / shelf_bytes),
        min(2 * parallelism, total_bytes // _MIN_BLOCK_BYTES),
    )
    return DocumentBlocks(
        texts.withColumn("shelf", pmod(xxhash64(*DOCUMENT_KEY), lit(n_blocks))),
        n_blocks,
    )


def group_by_destination(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct destinations and their group offsets. The input must be sorted."""
    starts = np.flatnonzero(changes(destinations))
    return destinations[starts].astype(np.int64), np.append(starts, len(destinations))


def sender(group: pa.Table, key_col: str, n_payloads: int) -> np.ndarray:
    """Return the group's block or bucket id, repeated once per outgoing payload."""
    return np.full(n_payloads, group[key_col][0].as_py(), np.int64)
