"""Document fingerprints that can be added and subtracted: a homomorphic multiset hash.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these modulo
``2**32`` (after Bellare and Micciancio, Eurocrypt 1997). Fingerprints do not depend on paragraph
order, and an incremental update hashes only the changed paragraphs.

The vectors hold small signed odd integers rather than uniform 32-bit values. Two different
multisets still collide in a dimension with probability at most 1/256, unless every paragraph's
counts differ by a multiple of ``2**24``. In return, a fingerprint is also a random projection of its
multiset, from which ``tanimoto_similarity`` estimates the overlap of two texts. The hash is not
cryptographically secure.
"""

from __future__ import annotations

import json
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lead,
    lit,
    lower,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cinestrata.llm import arrays
from cinestrata.llm.corpus import DOCUMENT_KEY, bucketize, select_keyed_text, once
from cinestrata.operators.ordering import (
    MAX_RANGES,
    RANGES_PER_PARTITION,
    SAMPLES_PER_RANGE,
)
from cinestrata.runtime.scratch import materialise, release

FINGERPRINT_DIMENSIONS = 128


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as ``FINGERPRINT_DIMENSIONS`` signed 32-bit integers.

    Paragraphs are the non-empty lines, without normalisation, and every occurrence counts. Null
    and empty texts have no paragraphs and produce a zero vector.
    """
    return arrow_udf(_sum_paragraph_hashes, "array<int>")(text)


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, giving the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: _wrap_int32(a.cast("long") + b))


def subtract(left: Column, right: Column) -> Column:
    """Subtract two fingerprints, removing the paragraphs of ``right`` from ``left``."""
    return zip_with(left, right, lambda a, b: _wrap_int32(a.cast("long") - b))


def update(previous: Column, deleted: Column, inserted: Column) -> Column:
    """Update a fingerprint incrementally from the text of the deleted and inserted paragraphs."""
    return add(subtract(previous, fingerprint(deleted)), fingerprint(inserted))


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1; only equal fingerprints score 1.

    This is the Tanimoto coefficient of the two vectors. For texts without repeated paragraphs, it
    estimates Jaccard similarity with a standard error of about 0.05.
    """

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    dot_product = sum_array(zip_with(left, right, lambda a, b: a.cast("double") * b))
    squared_distance = sum_array(
        zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    )
    return once(
        array(greatest(dot_product, lit(0.0)), squared_distance),
        lambda sums: coalesce(try_divide(sums[0], sums[0] + sums[1]), lit(1.0)),
    )


def as_hex(vector: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per dimension."""
    digits = transform(
        vector, lambda value: substring(F.hex(value + lit(1 << 40)), -8, 8)
    )
    return lower(array_join(digits, ""))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by id, wrapping around after the last row.

    Documents are range-partitioned on sampled keys, and each boundary document is replicated to
    the end of the previous range. This shuffles the texts once and avoids a single-partition window.
    Null texts become empty, null ids sort last, and duplicate rows are adjacent.
    """
    texts = select_keyed_text(docs, doc_id=col("doc_id"))
    boundaries = _sample_range_boundaries(texts)
    boundary_array = from_json(
        lit(json.dumps(boundaries)), "array<struct<id: bigint, variant: bigint>>"
    )
    key = struct(*DOCUMENT_KEY)
    range_id = col("passed") - 1
    prev_id = pmod(range_id - 1, lit(max(1, len(boundaries))))
    ranges = when(
        get(boundary_array, range_id) == key, array(range_id, prev_id)
    ).otherwise(array(range_id))
    range_window = Window.partitionBy("range").orderBy("is_guest", *DOCUMENT_KEY)
    return (
        texts.withColumn("passed", bucketize(boundary_array, len(boundaries), key))
        .select(*texts.columns, posexplode(ranges).alias("is_guest", "range"))
        .withColumn("next_text", lead("text").over(range_window))
        .filter(col("is_guest") == 0)
        .select("doc_id", "text", "next_text")
    )


def _sample_range_boundaries(texts: DataFrame) -> list[dict[str, int]]:
    """Return the minimum key, followed by sampled keys at roughly even intervals."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * RANGES_PER_PARTITION, MAX_RANGES) * SAMPLES_PER_RANGE
    )
    keys = materialise(texts.select(*DOCUMENT_KEY))
    sample = keys.orderBy(xxhash64(*DOCUMENT_KEY)).take(sample_size) + keys.orderBy(
        *DOCUMENT_KEY
    ).take(1)
    release(keys)
    return [key.asDict() for key in sorted(set(sample))[::SAMPLES_PER_RANGE]]


def _wrap_int32(value: Column) -> Column:
    return shiftright(shiftleft(value, 32), 32).cast("int")


def _sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), FINGERPRINT_DIMENSIONS), np.int64)
    for text_sum, text in zip(
        sums, texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        hashes = [
            shake_128(line).digest(FINGERPRINT_DIMENSIONS)
            for line in text.split(b"\n")
            if line
        ]
        vectors = np.frombuffer(b"".join(hashes), np.int8).reshape(
            -1, FINGERPRINT_DIMENSIONS
        )
        text_sum[:] = 2 * vectors.sum(axis=0, dtype=np.int64) + len(vectors)
    return arrays.matrix_to_lists(sums.astype(np.int32))
