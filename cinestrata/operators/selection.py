"""Row selection. The per-group operators reduce rows map-side, before the shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cinestrata.functions import ColumnOrName


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.filter(reduce(operator.and_, (col(name).isNotNull() for name in columns)))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values in each group."""
    return _select_row_per_group(F.min, df, keys, order)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` values in each group."""
    return _select_row_per_group(F.max, df, keys, order)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the ``place`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark keeps only ``k``
    rows per group and task before the shuffle, so a skewed group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _select_row_per_group(
    agg_fn: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    selected = df.groupBy(*keys).agg(
        agg_fn(struct(*order, *other_columns)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)
