"""Shard rows by Hilbert curve clustering on several metadata columns, in native Spark SQL.

Rows that are close on the curve are close in every dimension. A contiguous range of the curve
therefore has tight min/max statistics on all clustering columns, so a filter on any of them can
skip most files. A lexicographic sort would enable data skipping on the first column only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    getbit,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from cinestrata.functions.rounding import floor_divide
from cinestrata.llm.corpus import bucketize, spare_name, apply_session_defaults
from cinestrata.operators.ordering import RangeOrder, add_row_numbers, running_sum
from cinestrata.runtime.actions import map_concurrently
from cinestrata.runtime.scratch import materialise, release

BITS_PER_DIMENSION = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``; shard row counts differ by at most one.

    Each dimension is quantised into ``2**bits`` bins by exact quantiles, so skewed numeric and
    string columns fill the grid as well as uniform ones do. Rows are numbered along the curve and
    split into equal ranges. ``slot`` is the zero-based position within a shard.

    Nulls sort first. Rows in the same grid cell are ordered by ``tie_break``, which also lets a hot
    cell span tasks and shards. Duplicate rows get consecutive positions. With fewer rows than
    shards, some shards stay empty.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a shard, a dimension, and a curve index of at most 63 bits"
        )
    materialised = materialise(apply_session_defaults(df))
    n_rows = max(1, materialised.count())
    coordinates = map_concurrently(
        df.sparkSession,
        dimensions,
        lambda name: _quantise_dimension(materialised, name, n_rows, 1 << bits),
    )
    row_num_col = spare_name(df, "place")
    indexed = materialised.withColumn(
        "curve_index", hilbert_index(list(coordinates.values()), bits)
    )
    numbered = add_row_numbers(
        indexed, ["curve_index", *tie_break], row_num_col, after=-1
    )
    release(materialised)
    shard = floor_divide(col(row_num_col) * shards, n_rows)
    slot = col(row_num_col) - floor_divide(shard * n_rows + (shards - 1), shards)
    return numbered.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        row_num_col
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose integer coordinates are below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections at
    each level, interleave the bits, and decode the result as a Gray code.
    """
    n_dims = len(coordinates)
    # Each step handles one bit: from the highest level down, and axis by axis within a level.
    steps = lit(list(range(bits * n_dims)))

    def get_level(step: Column) -> Column:
        return bits - 1 - (step / n_dims).cast("int")

    def get_bit(point: Column, step: Column) -> Column:
        return getbit(get(point, step % n_dims), get_level(step))

    def rotate(point: Column, step: Column) -> Column:
        low_mask = call_function("shiftleft", lit(1).cast("long"), get_level(step)) - 1
        diff_bits = point[0].bitwiseXOR(get(point, step % n_dims)).bitwiseAND(low_mask)

        def update_coordinate(value: Column, axis: Column) -> Column:
            flip_mask = when(axis == 0, low_mask).otherwise(0)
            swap_mask = when(
                (axis == 0) | (axis == step % n_dims), diff_bits
            ).otherwise(0)
            return value.bitwiseXOR(
                when(get_bit(point, step) == 1, flip_mask).otherwise(swap_mask)
            )

        return transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        return aggregate(
            steps,
            lit(0).cast("long"),
            lambda index, step: 2 * index + (index + get_bit(point, step)) % 2,
        )

    return aggregate(
        steps, array(*coordinates).cast("array<bigint>"), rotate, decode_gray_code
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous curve range per file."""
    file_index = floor_divide(col("slot"), rows_per_file)
    partitioned = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _quantise_dimension(
    df: DataFrame, dimension: str, n_rows: int, n_bins: int
) -> Column:
    """Return a row's quantile bin on one axis, looked up from the lower bounds of non-empty bins.

    Values are binned by their midpoint rank, which spreads a few frequent values across the axis.
    """
    counts = materialise(df.groupBy(col(dimension).alias("value")).count())
    ranked = RangeOrder(counts, ["value"]).scan(counts, up_to=running_sum("count"))
    midpoint_bin = floor_divide((2 * col("up_to") - col("count")) * n_bins, 2 * n_rows)
    lower_bounds = (
        ranked.filter(col("value").isNotNull())
        .groupBy(midpoint_bin.alias("cell"))
        .agg(F.min("value").alias("value"))
    )
    (bounds_json,) = lower_bounds.agg(
        to_json(sort_array(collect_list(struct("*"))))
    ).first()
    release(counts)
    bin_lookup = from_json(lit(bounds_json), ArrayType(lower_bounds.schema))
    insertion_point = bucketize(bin_lookup["value"], n_bins, col(dimension))
    return coalesce(get(bin_lookup["cell"], insertion_point - 1), lit(0))
