"""Distributed row numbers, running totals and lag values.

Each window partition is processed by a single task, which does not scale to a whole table or a
skewed group. These operators split the sort key into ranges of about equal size, compute within
each range, and merge in the carry-over from earlier ranges. The ranges are fixed by a materialised
table or by literals, so a task retried after executor loss produces the same result.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from cinestrata.functions import ColumnOrName, column
from cinestrata.functions.rounding import floor_divide
from cinestrata.runtime.scratch import materialise

RANGES_PER_PARTITION = 4
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 16

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, after: int = 0
) -> DataFrame:
    """Add a column that numbers all rows from ``after + 1`` without gaps.

    ``order`` must have no ties. The cost is one range sort plus one count per sorted partition.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialise(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=after + 1)
    )
    row_number = get(expr(f"array({offsets})"), partition_id) + F.col(name) % (
        1 << _ROW_BITS
    )
    return indexed_df.withColumn(name, row_number)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: ``fold`` aggregates values and ``merge`` combines partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_own_row: bool = True


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum including the current row; null until the first non-null value."""
    return RunningAggregate(column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative minimum including the current row."""
    return RunningAggregate(column(value), F.min, least)


class RangeOrder:
    """An ascending, nulls-first ordering within groups, split into balanced ranges.

    ``order`` must have no ties within a group. Range boundaries are sampled from ``reference_df``.
    They only affect balance, so one instance can scan any DataFrame with the same key columns.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        order: Sequence[ColumnOrName],
        group: Sequence[str] = (),
    ) -> None:
        self._group = list(group)
        self._order = [column(key) for key in order]
        key_columns = [*map(column, group), *self._order]
        self._key = struct(
            *(col.alias(f"k{index}") for index, col in enumerate(key_columns))
        )
        self._cuts, self._cut_count = _sample_range_boundaries(
            reference_df.select(self._key.alias("key"))
        )

    def previous(self, *columns: str) -> RunningAggregate:
        """Return a struct of the previous row's ``columns``; null on a group's first row."""
        row = struct(self._key.alias("_key"), *columns)
        return RunningAggregate(row, F.max, greatest, includes_own_row=False)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate. ``df`` is read twice and shuffled once."""
        ranged_df = self._with_range(df)
        window = Window.partitionBy("_range", *self._group).orderBy(*self._order)
        local_aggregates = {
            f"_within_{name}": spec.fold(spec.value).over(
                window.rowsBetween(
                    Window.unboundedPreceding, 0 if spec.includes_own_row else -1
                )
            )
            for name, spec in aggregates.items()
        }
        merged = [
            spec.merge(F.col(f"_carried_{name}"), F.col(f"_within_{name}")).alias(name)
            for name, spec in aggregates.items()
        ]
        # Safe to broadcast: at most two rows per range, regardless of input size.
        carry_over = broadcast(self._carried(ranged_df, aggregates))
        return (
            ranged_df.withColumns(local_aggregates)
            .join(carry_over, struct("_range", *self._group) == F.col("_part"), "left")
            .select(*df.columns, *merged)
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries below the key, by an unrolled binary search."""
        range_index = lit(0)
        for bit in reversed(range(max(1, self._cut_count.bit_length()))):
            step = 1 << bit
            exceeds_boundary = get(self._cuts, range_index + (step - 1)) < self._key
            df = df.withColumn(
                "_range", range_index + when(exceeds_boundary, step).otherwise(0)
            )
            range_index = F.col("_range")
        return df

    def _carried(
        self, ranged_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the carry-over from earlier ranges for each group that spans a boundary."""
        index = F.col("_range")
        in_boundary_group = self._in_group_of_cut(index - 1) | self._in_group_of_cut(
            index
        )
        # Aggregate all other rows under one null key. A filter would be pushed down into the
        # binary search and duplicate its expression.
        partition_key = when(in_boundary_group, struct("_range", *self._group)).alias(
            "_part"
        )
        totals = ranged_df.groupBy(partition_key).agg(
            *(
                spec.fold(spec.value).alias(f"_{name}")
                for name, spec in aggregates.items()
            )
        )
        preceding_ranges = (
            Window.partitionBy(
                isnull("_part"), *(f"_part.{name}" for name in self._group)
            )
            .orderBy("_part._range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.select(
            "_part",
            *(
                spec.fold(F.col(f"_{name}"))
                .over(preceding_ranges)
                .alias(f"_carried_{name}")
                for name, spec in aggregates.items()
            ),
        )

    def _in_group_of_cut(self, index: Column) -> Column:
        boundary = get(self._cuts, index)
        matches = (
            boundary[f"k{i}"].eqNullSafe(F.col(name))
            for i, name in enumerate(self._group)
        )
        return reduce(operator.and_, matches, boundary.isNotNull())


def with_trailing_window(
    df: DataFrame,
    group: Sequence[str],
    row_number_column: str,
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = 8_192,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows in a densely numbered group.

    Each group is split into blocks, and the last rows of each block are replicated into the next.
    """
    row_block, last_block = (
        floor_divide(F.col(row_number_column) + offset, block_rows)
        for offset in (0, reach)
    )
    window = Window.partitionBy(*group, "_block").orderBy(row_number_column)
    return (
        df.withColumn("_block", explode(sequence(row_block, last_block)))
        .withColumns(dict(columns(window)))
        .filter(F.col("_block") == row_block)
        .drop("_block")
    )


def _sample_range_boundaries(keys: DataFrame) -> tuple[Column, int]:
    """Return a sorted literal array of evenly spaced sample keys, and its length."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * RANGES_PER_PARTITION, MAX_RANGES) * SAMPLES_PER_RANGE
    )
    sample = keys.sample(min(1.0, sample_size / max(1, keys.count())), seed=0)
    boundaries = F.filter(
        sort_array(collect_list("key")), lambda _, index: index % SAMPLES_PER_RANGE == 0
    )
    boundaries_json, count = sample.agg(to_json(boundaries), size(boundaries)).first()
    return (
        sort_array(
            from_json(lit(boundaries_json), ArrayType(keys.schema["key"].dataType))
        ),
        count,
    )
