"""Pairwise Pearson and Spearman correlations over the rows where both columns are non-null."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cinestrata.operators.ordering import RangeOrder, running_sum
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.scratch import materialise


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``measure_a``, ``measure_b``, ``rows``, ``pearson`` and ``spearman`` for every pair.

    Both coefficients are null if either measure is constant over the pair's rows.
    """
    values = df.select(*(col(name).cast("double") for name in measures))
    ranks = materialise(_compute_mid_ranks(values, measures))
    for name in measures:
        measure_ranks = ranks.filter(col("measure") == name).select("value", "ranks")
        values = values.join(measure_ranks.toDF(name, f"{name}_ranks"), name, "left")

    pairs = list(combinations(measures, 2))
    observations = (
        struct(
            lit(index).alias("pair"),
            col(a).alias("x"),
            col(b).alias("y"),
            col(f"{a}_ranks.{b}").alias("x_rank"),
            col(f"{b}_ranks.{a}").alias("y_rank"),
        )
        for index, (a, b) in enumerate(pairs)
    )
    correlations = (
        filter_not_null(values.select(inline(array(*observations))), "x", "y")
        .groupBy("pair")
        .agg(
            count("*").alias("rows"),
            _pearson("x", "y").alias("pearson"),
            _pearson("x_rank", "y_rank").alias("spearman"),
        )
    )
    pair_names = create_small_dataframe(
        df.sparkSession,
        ((index, *pair) for index, pair in enumerate(pairs)),
        "pair int, measure_a string, measure_b string",
    )
    return (
        pair_names.join(correlations, "pair", "left").drop("pair").fillna({"rows": 0})
    )


def _compute_mid_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's mid-ranks by value, over the rows where each paired measure is non-null."""
    not_null_flags = [col(name).isNotNull().alias(f"has_{name}") for name in measures]
    counts = materialise(
        filter_not_null(
            df.unpivot(not_null_flags, list(measures), "measure", "value"), "value"
        )
        .groupBy("measure", "value")
        .agg(*(count_if(f"has_{name}").alias(name) for name in measures))
    )
    cumulative_counts = RangeOrder(counts, ["value"], ["measure"]).scan(
        counts, **{f"through_{name}": running_sum(name) for name in measures}
    )
    ranks = (
        (col(f"through_{name}") - (col(name) - 1) / 2).alias(name) for name in measures
    )
    return cumulative_counts.select("measure", "value", struct(*ranks).alias("ranks"))


def _pearson(x: str, y: str) -> Column:
    # ``corr`` raises on a constant column in ANSI mode, and rounding errors can mask zero variance.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
