"""Block joins that generate pairs of members within the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cinestrata.runtime.scratch import materialise

BLOCK_SIZE = 512


def block_join(
    left: DataFrame,
    right: DataFrame,
    group: str,
    left_member: str,
    right_member: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Join two DataFrames on ``group``, distributing a large group's pairs over many tasks.

    Each side of a large group is split into blocks of about ``block_size`` rows, and each pair of
    blocks gets its own join key. Adaptive query execution cannot replace this, because it detects
    skew from the size of a join's input rather than its output.
    """
    left_keys = left.select(group, lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(group, lit(False)))
    large_groups = materialise(
        all_keys.groupBy(group)
        .agg(
            ceil(count_if("is_left") / block_size).alias("_left_blocks"),
            ceil(count_if(~col("is_left")) / block_size).alias("_right_blocks"),
        )
        .filter(greatest("_left_blocks", "_right_blocks") > 1)
    )
    if large_groups.isEmpty():
        return left.join(right, group)

    join_keys = [group, "_left_block", "_right_block"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_blocks(
        df: DataFrame, member: str, own_column: str, other_column: str
    ) -> DataFrame:
        own_block_count, other_block_count = (
            coalesce(f"{name}s", lit(1)) for name in (own_column, other_column)
        )
        return (
            df.join(large_groups, group, "left")
            .filter(other_block_count > 0)
            .withColumn(own_column, pmod(xxhash64(member), own_block_count))
            .withColumn(other_column, explode(sequence(lit(0), other_block_count - 1)))
            .drop("_left_blocks", "_right_blocks")
            .repartition(num_partitions, *join_keys)
        )

    return (
        assign_blocks(left, left_member, "_left_block", "_right_block")
        .join(
            assign_blocks(right, right_member, "_right_block", "_left_block"), join_keys
        )
        .drop("_left_block", "_right_block")
    )


def generate_unordered_pairs(
    members: DataFrame, group: str, member: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair in a group once, as ``<member>_a < <member>_b``.

    Any other columns come from the first member's row.
    """
    member_a, member_b = f"{member}_a", f"{member}_b"
    left = members.withColumnRenamed(member, member_a)
    right = members.select(group, col(member).alias(member_b))
    pairs = block_join(left, right, group, member_a, member_b, block_size)
    return pairs.filter(col(member_a) < col(member_b))
