"""Checks for constraints that Parquet cannot enforce. Each returns its violations, if any.

Rows are aggregated by key before any join, so even a hot key in a third of all rows shuffles only
one row per task.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from cinestrata.operators.keys import filter_orphan_rows
from cinestrata.operators.selection import filter_not_null


def primary_key_violations(
    df: DataFrame, key: Sequence[str], *details: Column
) -> DataFrame:
    """Return duplicate or null-containing keys with ``problem``, ``rows`` and aggregate details."""
    has_null = reduce(operator.or_, (col(name).isNull() for name in key))
    problem = when(has_null, "null_in_key").when(col("rows") > 1, "repeated")
    return filter_not_null(
        _count_keys(df, key, details).withColumn("problem", problem), "problem"
    )


def unique_violations(df: DataFrame, key: Sequence[str], *details: Column) -> DataFrame:
    """Return duplicate keys with their ``rows`` count. Keys containing a null are ignored."""
    return _count_keys(filter_not_null(df, *key), key, details).filter(col("rows") > 1)


def foreign_key_violations(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return non-null keys that have no matching id in ``parent``, with their ``rows`` count."""
    return filter_orphan_rows(
        _count_keys(filter_not_null(child, key), [key], ()), key, parent
    )


def find_type_violations(
    df: DataFrame, id_columns: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-null value that cannot be cast to its column's declared type."""
    violations = [
        when(
            col(name).isNotNull() & col(name).try_cast(data_type).isNull(),
            struct(
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                col(name).cast("string").alias("field_value"),
            ),
        )
        for name, data_type in column_types.items()
    ]
    return df.select(*id_columns, inline(array_compact(array(*violations))))


def _count_keys(
    df: DataFrame, key: Sequence[str], details: Sequence[Column]
) -> DataFrame:
    return df.groupBy(*key).agg(count("*").alias("rows"), *details)
