"""Reshaping operators: flatten, explode, unpivot, union and cast to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, raise_error, when
from pyspark.sql.types import StructType

from cinestrata.functions.text import split_list


def flatten(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields, which are all null for a null struct."""
    return df.select(
        *(name for name in df.columns if name != struct_column), f"{struct_column}.*"
    )


def explode_list(
    df: DataFrame, ids: Sequence[str], text_column: str, separator: str
) -> DataFrame:
    """Explode a delimited string into one row per element, with its 0-based ``item`` position."""
    return df.select(
        *ids, posexplode(split_list(text_column, separator)).alias("item", text_column)
    )


def explode_slots(
    df: DataFrame, ids: Sequence[str], slot_columns: Sequence[str], name: str
) -> DataFrame:
    """Return one row per non-null value in ``slot_columns``, with its 1-based ``slot`` number."""
    return (
        df.select(*ids, posexplode(array(*slot_columns)).alias("slot", name))
        .filter(col(name).isNotNull())
        .withColumn("slot", col("slot") + 1)
    )


def melt(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``field_value``, keeping nulls."""
    return df.unpivot(list(ids), list(columns), "column_name", "field_value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, as a balanced tree to keep planning fast for many inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one frame")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. An invalid cast fails the job."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    casts = {
        name: _strict_cast(name, dtype)
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    return df.select(*(casts.get(name, name) for name in expected_types))


def narrow_to_int(df: DataFrame, name: str) -> DataFrame:
    """Cast a 64-bit column to a 32-bit integer. Overflow fails the job."""
    return df.withColumn(name, _strict_cast(name, "int"))


def _strict_cast(name: str, data_type: str) -> Column:
    value = col(name)
    cast_error = raise_error(f"a value of {name} does not fit {data_type}")
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), cast_error)
    ).alias(name)
