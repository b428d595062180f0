"""Column profiling: counts, value frequencies, duplicates and null patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    size,
    struct,
    when,
)

from cinestrata.functions.rounding import ratio
from cinestrata.operators.ordering import RangeOrder, running_row_number
from cinestrata.operators.reshape import melt
from cinestrata.operators.selection import filter_not_null
from cinestrata.operators.skew import prepare_for_skew_join
from cinestrata.runtime.scratch import materialise


def compute_column_counts(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, type and row, non-null and null counts, even for no rows."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            row_count.alias("total_rows"),
            count(name).alias("non_null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes)
    ]
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("null_count", col("total_rows") - col("non_null_count"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``compute_column_counts`` plus exact distinct counts. Columns must share one type."""
    distinct_counts = (
        melt(df, df.columns)
        .groupBy("column_name")
        .agg(count_distinct("field_value").alias("distinct_count"))
    )
    return (
        compute_column_counts(df)
        .join(distinct_counts, "column_name", "left")
        .fillna({"distinct_count": 0})
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's count (``records``) and rank (``place``). Ties share a rank.

    Ranks are computed over the distinct counts, of which n rows have at most ``sqrt(2 * n)``.
    """
    counts = (
        filter_not_null(melt(df, columns), "field_value")
        .groupBy("column_name", "field_value")
        .agg(count("*").alias("records"))
    )
    cumulative_count = F.sum("values").over(
        Window.partitionBy("column_name").orderBy(desc("records"))
    )
    ranks = (
        counts.groupBy("column_name", "records")
        .agg(count("*").alias("values"))
        .select(
            "column_name",
            "records",
            (cumulative_count - col("values") + 1).alias("place"),
        )
    )
    return counts.join(ranks, ["column_name", "records"]).select(
        *counts.columns, "place"
    )


def find_duplicates(df: DataFrame, value: str, order: str) -> DataFrame:
    """Return all but the first row per value, with ``occurrence`` from 2. Nulls compare equal."""
    first_occurrences = (
        df.groupBy(col(value).alias("_value"))
        .agg(F.min(order).alias("first_pos"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    is_duplicate = col(value).eqNullSafe(col("_value")) & (
        col(order) > col("first_pos")
    )
    duplicates = materialise(
        df.join(prepare_for_skew_join(first_occurrences), is_duplicate).select(
            order, value, "first_pos"
        )
    )
    numbered = RangeOrder(duplicates, [order], ["first_pos"]).scan(
        duplicates, repeat=running_row_number()
    )
    return numbered.select(
        order, value, (col("repeat") + 1).alias("occurrence"), "first_pos"
    )


def summarize_null_patterns(
    df: DataFrame, columns: Sequence[str], order: str
) -> DataFrame:
    """Return the row count, share and first position of each combination of null columns found."""
    missing_fields = [when(col(name), name) for name in columns]
    total_rows = df.agg(count("*")).scalar()
    return (
        df.groupBy(*(col(name).isNull().alias(name) for name in columns))
        .agg(count("*").alias("records"), F.min(order).alias("first_pos"))
        .select(
            concat_ws(",", *missing_fields).alias("missing_fields"),
            size(array_compact(array(*missing_fields))).alias("missing_count"),
            "records",
            ratio("records", total_rows).alias("share"),
            "first_pos",
        )
    )
