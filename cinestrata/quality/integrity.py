"""Referential integrity, uniqueness and row count checks for stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from cinestrata import tables
from cinestrata.operators import constraints
from cinestrata.operators.reshape import union_all
from cinestrata.sources.catalog import Catalog
from cinestrata.tables import Table


def dangling_keys(
    catalog: Catalog, get_table_name: Callable[[Table], str] = str
) -> DataFrame:
    """Return values of declared silver foreign keys that are missing from their parent table."""
    return union_all(
        constraints.foreign_key_violations(catalog[table], key, catalog[parent]).select(
            lit(f"{get_table_name(table)}.{key}").alias("child_column"),
            col(key).alias("missing_id"),
            col("rows").alias("child_rows"),
        )
        for table in tables.SILVER_TABLES
        for key, parent in table.foreign_keys
    )


def find_duplicate_values(
    df: DataFrame, table_name: str, column: str, id_col: str
) -> DataFrame:
    """Return duplicate non-null values in a column that should be unique."""
    id_bounds = (F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"))
    return constraints.unique_violations(df, [column], *id_bounds).select(
        lit(f"{table_name}.{column}").alias("column_name"),
        col(column).alias("field_value"),
        col("rows").alias("occurrences"),
        "first_id",
        "last_id",
    )


def reconcile_loads(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each load's logged row count with the number of distinct readings it delivered."""
    delivered_counts = readings.groupBy("load_id").agg(
        count("*").alias("delivered_rows"),
        count_distinct("reading_id").alias("readings"),
    )
    logged_counts = log.select(
        "load_id", col("row_count").alias("logged_rows"), lit(True).alias("logged")
    )
    difference = col("readings") - col("logged_rows")
    verdict = (
        when(col("logged").isNull(), "unlogged")
        .when(col("logged_rows").isNull(), "no_count")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("ok")
    )
    return (
        logged_counts.join(delivered_counts, "load_id", "full")
        .fillna(0, ["delivered_rows", "readings"])
        .withColumns({"difference": difference, "verdict": verdict})
        .drop("logged")
    )
