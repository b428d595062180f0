"""Exact quantiles of 32-bit integers, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. Here the values are counted
in blocks of 65,536 instead. A 32-bit integer has at most 65,536 such blocks, so one bounded window
finds the block containing a target position and a second one finds the value within that block.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    percentile,
    shiftright,
    struct,
    when,
)

BLOCK_BITS = 16


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group that has a non-null value, with a double column per quantile.

    Quantile ``p`` of ``n`` sorted values lies at position ``p * (n - 1)``, interpolated linearly.
    Each row counts ``weight`` times. Without keys, the result always has exactly one row.
    """
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, col(value).alias("_value"))
        .agg(F.sum(weight or lit(1)).alias("_count"))
        .withColumn("_block", shiftright("_value", BLOCK_BITS))
    )
    block_key = struct(*keys, "_block").alias("_block_key")
    positions = {name: (col("_total") - 1) * p for name, p in quantiles.items()}
    contains_quantile = reduce(
        operator.or_,
        (
            _contains_position(round_fn(pos))
            for pos in positions.values()
            for round_fn in (floor, ceil)
        ),
    )
    blocks = (
        counts.groupBy(*keys, "_block")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_start", _count_before(keys, "_block"))
        .withColumn("_total", F.sum("_count").over(Window.partitionBy(*keys)))
        .filter(contains_quantile)
        .select(block_key, "_start", "_total")
    )
    return (
        counts.select("*", block_key)
        .join(blocks, "_block_key")
        .withColumn(
            "_start", col("_start") + _count_before([*keys, "_block"], "_value")
        )
        .groupBy(*keys)
        .agg(*(_interpolate(pos).alias(name) for name, pos in positions.items()))
    )


def overall_median(df: DataFrame, value: str, weight: str | None = None) -> Column:
    """Return the exact median over the whole table as a scalar subquery."""
    return exact_quantiles(df, [], value, {"median": 0.5}, weight).scalar()


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value: str,
    weight: str | None = None,
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Group by non-null keys and compute ``aggregates`` and the exact ``median_<value>``.

    If the values span less than one block, as scores do, ``percentile`` uses bounded memory and a
    single aggregation suffices. Pass ``values_from`` to measure the span on a cheaper DataFrame.
    """
    source = df if values_from is None else values_from
    min_value, max_value = source.agg(F.min(value), F.max(value)).first()
    name = f"median_{value}"
    if min_value is None or max_value - min_value < 1 << BLOCK_BITS:
        median = percentile(value, 0.5, col(weight) if weight else 1)
        return df.groupBy(*keys).agg(*aggregates, median.alias(name))
    medians = exact_quantiles(df, keys, value, {name: 0.5}, weight)
    return df.groupBy(*keys).agg(*aggregates).join(medians, list(keys), "left")


def _count_before(group: Sequence[str], order: str) -> Column:
    return F.sum("_count").over(Window.partitionBy(*group).orderBy(order)) - col(
        "_count"
    )


def _contains_position(position: Column) -> Column:
    return (col("_start") <= position) & (position < col("_start") + col("_count"))


def _interpolate(position: Column) -> Column:
    value = col("_value").cast("double")
    lower = F.max(when(_contains_position(floor(position)), value))
    upper = F.max(when(_contains_position(ceil(position)), value))
    return lower + (upper - lower) * F.max(position - floor(position))
