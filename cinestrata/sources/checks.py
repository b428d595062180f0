"""Validate candidate tables against their declared constraints.

All of a stage's constraints are pre-checked in a single shuffle of 64-bit values. The pre-check has
no false negatives, and only the constraints it flags are verified against the actual keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)

from cinestrata.operators import constraints
from cinestrata.operators.reshape import union_all
from cinestrata.operators.selection import filter_not_null
from cinestrata.tables import Table

_UNLIMITED_ROWS = 2**63 - 1


@dataclass(frozen=True)
class ConstraintCheck:
    """A check of one constraint on a table's candidate ``rows``.

    The constraint is guaranteed to hold if no ``value`` in ``tally`` has a row count above its
    maximum ``allows``. ``bad_keys`` returns the ``key`` values that actually violate it.
    """

    table: Table
    rows: DataFrame
    constraint: str
    key: tuple[str, ...]
    tally: DataFrame
    bad_keys: Callable[[], DataFrame]


def build_key_checks(table: Table, df: DataFrame) -> Iterator[ConstraintCheck]:
    """Yield checks for the table's primary key and unique constraints."""
    if key := table.primary_key:
        not_null_sql = " AND ".join(f"{key_column} IS NOT NULL" for key_column in key)
        limits_df = _select_value_limits(
            df, xxhash64(*key), expr(f"bigint({not_null_sql})")
        )
        find_violations = partial(constraints.primary_key_violations, df, key)
        yield ConstraintCheck(table, df, "primary key", key, limits_df, find_violations)
    for column in table.unique:
        limits_df = _select_value_limits(
            filter_not_null(df, column), xxhash64(column), lit(1)
        )
        find_violations = partial(constraints.unique_violations, df, [column])
        yield ConstraintCheck(
            table, df, f"unique {column}", (column,), limits_df, find_violations
        )


def build_foreign_key_checks(
    table: Table, df: DataFrame, load_table: Callable[[Table], DataFrame]
) -> Iterator[ConstraintCheck]:
    """Yield foreign key checks against the parent tables returned by ``load_table``."""
    for column, parent in table.foreign_keys:
        parent_df = load_table(parent)
        # Ids are not hashed, since a hash collision could hide a missing parent row.
        references_df = _select_value_limits(
            filter_not_null(df, column), col(column), lit(0)
        )
        limits_df = references_df.union(
            _select_value_limits(parent_df, col("id"), lit(_UNLIMITED_ROWS))
        )
        find_violations = partial(
            constraints.foreign_key_violations, df, column, parent_df
        )
        yield ConstraintCheck(
            table, df, f"foreign key {column}", (column,), limits_df, find_violations
        )


def find_failed_checks(checks: Sequence[ConstraintCheck]) -> list[ConstraintCheck]:
    """Run the checks and return those that fail. Only key columns are read."""
    if not checks:
        return []
    limits_dfs = (
        check.tally.withColumn("check", lit(index))
        for index, check in enumerate(checks)
    )
    flagged_df = (
        union_all(limits_dfs)
        .groupBy("check", "value")
        .agg((count("*") > F.max("allows")).alias("too_many"))
        .filter("too_many")
        .select("check")
        .distinct()
    )
    flagged_checks = (checks[index] for (index,) in sorted(flagged_df.collect()))
    return [check for check in flagged_checks if not check.bad_keys().isEmpty()]


def get_violating_rows(failed_checks: Sequence[ConstraintCheck]) -> DataFrame:
    """Return each invalid ``row`` as JSON, with its ``table_name`` and violated ``constraints``."""
    sorted_checks = sorted(failed_checks, key=lambda check: str(check.table))
    return union_all(
        _get_table_violations(list(table_checks))
        for _, table_checks in groupby(sorted_checks, lambda c: c.table)
    )


def _select_value_limits(df: DataFrame, value: Column, max_rows: Column) -> DataFrame:
    return df.select(value.alias("value"), max_rows.alias("allows"))


def _get_table_violations(checks: Sequence[ConstraintCheck]) -> DataFrame:
    table, df = checks[0].table, checks[0].rows
    flagged_df = df
    for index, check in enumerate(checks):
        key = struct(*check.key)
        invalid_keys_df = check.bad_keys().select(
            key.alias(f"_key{index}"), lit(check.constraint).alias(f"_broken{index}")
        )
        flagged_df = flagged_df.withColumn(f"_key{index}", key).join(
            invalid_keys_df, f"_key{index}", "left"
        )
    violations = array_compact(
        array(*(f"_broken{index}" for index in range(len(checks))))
    )
    return flagged_df.select(
        lit(table.name).alias("table_name"),
        violations.alias("constraints"),
        to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
    ).filter(size("constraints") > 0)
