"""Completeness and data drift checks for a new edition of the ranked list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from cinestrata.functions.numbers import parse_integer
from cinestrata.functions.rounding import ratio
from cinestrata.operators.ordering import RangeOrder, running_sum
from cinestrata.operators.selection import filter_not_null
from cinestrata.plans.records import parse_valid_records
from cinestrata.runtime.scratch import materialise
from cinestrata.tables import MEASURES


def find_rank_gaps(records: DataFrame) -> DataFrame:
    """Return missing rank ranges between 1 and the maximum. A long gap indicates a missing page."""
    rank = col("rank")
    ranks = materialise(
        records.select(parse_integer(col("list_rank")).value.alias("rank"))
        .filter(rank > 0)
        .distinct()
    )
    order = RangeOrder(ranks, ["rank"])
    gap_start = zeroifnull("before.rank") + 1
    return (
        order.scan(ranks, before=order.previous("rank"))
        .filter(gap_start < rank)
        .select(gap_start, rank - 1, rank - gap_start)
        .toDF("first_rank", "last_rank", "ranks")
    )


def measure_drift(records: DataFrame, media: DataFrame) -> DataFrame:
    """Compute drift between the valid raw records and the stored titles for each measure.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, the maximum difference between the two
    cumulative distributions: 0 if they are identical and 1 if they do not overlap. It reveals unit
    changes at the source, while the null shares reveal fields that are no longer sent.
    """
    measure_cols = [col(name).cast("double") for name in MEASURES]
    combined = media.select(lit(False).alias("is_new"), *measure_cols).union(
        parse_valid_records(records).select(lit(True), *measure_cols)
    )
    counts = materialise(
        combined.unpivot("is_new", list(MEASURES), "measure", "value")
        .groupBy("measure", "value")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    agg_exprs = []
    for side in ("old", "new"):
        null_count = zeroifnull(F.sum(when(col("value").isNull(), col(side))))
        agg_exprs += [
            (F.sum(side) - null_count).alias(f"{side}_values"),
            ratio(null_count, F.sum(side)).alias(f"{side}_null_share"),
        ]
    totals = counts.groupBy("measure").agg(*agg_exprs)

    non_null_counts = filter_not_null(counts, "value")
    cdf_diff = ratio("old_through", "old_values") - ratio("new_through", "new_values")
    distances = (
        RangeOrder(non_null_counts, ["value"], ["measure"])
        .scan(
            non_null_counts,
            old_through=running_sum("old"),
            new_through=running_sum("new"),
        )
        .join(totals, "measure")
        .groupBy("measure")
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )
    return totals.join(distances, "measure", "left")
