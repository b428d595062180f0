"""Surrogate key assignment and dimension lookups.

No lookup forces a broadcast, because dimensions grow with the data. Spark broadcasts a dimension
while its measured size allows, and otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cinestrata.operators.ordering import add_row_numbers
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime.scratch import materialise


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: str,
    order: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign a dense ``id`` to each distinct non-null value in order of first appearance.

    If ``existing``, a DataFrame of ids and values, is given, only new values are returned and
    their ids continue from its maximum id.
    """
    # The minimum of a plain column can be hash-aggregated; that of a struct needs a sort.
    first_position = F.min(order[0] if len(order) == 1 else struct(*order))
    first_seen = (
        filter_not_null(df, natural_key)
        .groupBy(natural_key)
        .agg(first_position.alias("_first"))
    )
    max_id = 0
    if existing is not None:
        first_seen = first_seen.join(existing, natural_key, "left_anti")
        max_id = get_max_id(existing)
    return add_row_numbers(first_seen, ["_first", natural_key], "id", max_id).select(
        "id", natural_key
    )


def get_max_id(df: DataFrame, key: str = "id") -> int:
    """Return the largest key, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0


def lookup_or_null(
    df: DataFrame, dimension: DataFrame, name: str, id_column: str
) -> DataFrame:
    """Add the id of the dimension row matching on ``name``; null if unmatched or ambiguous."""
    unique_id = when(count("*") == 1, F.min("id"))
    lookup = (
        filter_not_null(dimension, name).groupBy(name).agg(unique_id.alias(id_column))
    )
    return df.join(materialise(lookup), name, "left")


def lookup_min_id(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add the smallest id of the dimension rows matching on ``keys``; null if unmatched."""
    min_ids = dimension.groupBy(*keys).agg(F.min("id").alias(id_column))
    return df.join(materialise(min_ids), list(keys), "left")


def lookup_id(df: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_id`` from a dimension whose names are unique; null for an unknown name."""
    return df.join(dimension.withColumnRenamed("id", f"{name}_id"), name, "left")


def lookup_name(
    df: DataFrame, dimension: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Add the dimension's ``name`` column by joining on ``<name>_id``."""
    return df.join(dimension.withColumnRenamed("id", f"{name}_id"), f"{name}_id", how)


def filter_matched_rows(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` matches an id in ``parent``."""
    return df.join(parent.select(col("id").alias(key)), key, "left_semi").select(
        *df.columns
    )


def filter_orphan_rows(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or matches no id in ``parent``."""
    return df.join(parent.select(col("id").alias(key)), key, "left_anti").select(
        *df.columns
    )
