"""Node statistics for a graph in which nodes are connected by shared groups.

The graph is given as ``members``: distinct rows of ``group`` and ``node``. A group of n nodes has
O(n^2) pairs, so this package's algorithms work on these rows and aggregate by group where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    shiftright,
    struct,
    zeroifnull,
)

from cinestrata.functions.digests import set_digest
from cinestrata.operators.ordering import add_row_numbers
from cinestrata.operators.pairs import block_join
from cinestrata.operators.skew import prepare_for_skew_join
from cinestrata.runtime.scratch import materialise, scope

# If a node's largest group is at most this size, enumerating its neighbours is cheaper than using
# bitmaps. Affects only the query plan, not the result.
MAX_SMALL_GROUP_SIZE = 16


def compute_node_stats(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its number of ``groups`` and its ``strength`` (weighted degree).

    ``home`` is its largest group (ties broken by smallest id) and has ``home_size`` members.
    ``kind`` is a digest of its set of groups, so nodes with the same groups share it.
    """
    group_sizes = prepare_for_skew_join(
        members.groupBy("group").agg(count("*").alias("size"))
    )
    return (
        members.join(group_sizes, "group")
        .groupBy("node")
        .agg(
            count("*").alias("groups"),
            F.sum(col("size") - 1).alias("strength"),
            F.min(struct(-col("size"), "group"))["group"].alias("home"),
            F.max("size").alias("home_size"),
            set_digest("group").alias("kind"),
        )
    )


def with_degrees(members: DataFrame) -> DataFrame:
    """Return ``compute_node_stats`` without ``kind``, plus ``degree``, the exact neighbour count."""
    with scope() as scratch_scope:
        nodes = materialise(compute_node_stats(members).drop("kind"))
        large_group_nodes = nodes.filter(
            col("home_size") > MAX_SMALL_GROUP_SIZE
        ).select("node")
        if large_group_nodes.isEmpty():
            degrees = _compute_degrees_from_lists(members, members)
        else:
            large_group_nodes = materialise(large_group_nodes)
            groups = materialise(
                members.join(large_group_nodes, "node").select("group").distinct()
            )
            bitmap_members = materialise(members.join(groups, "group", "left_semi"))
            list_members = members.join(large_group_nodes, "node", "left_anti")
            degrees = _compute_degrees_from_lists(list_members, members).union(
                _compute_degrees_from_bitmaps(bitmap_members)
            )
        degree = coalesce("degree", col("home_size") - 1)
        nodes_with_degrees = nodes.join(degrees, "node", "left").withColumn(
            "degree", degree
        )
        return scratch_scope.spare(materialise(nodes_with_degrees))


def _compute_degrees_from_lists(
    target_members: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``degree`` of each ``node`` in ``target_members`` that has neighbours."""
    return (
        target_members.join(members.withColumnRenamed("node", "other"), "group")
        .filter(col("node") != col("other"))
        .groupBy("node")
        .agg(count_distinct("other").alias("degree"))
    )


def _compute_degrees_from_bitmaps(members: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node`` that belongs to a large group.

    Neighbours in a node's largest group (``home``) are counted from its size. Only the additional
    neighbours from its other groups are scanned, once per ``kind`` and 64 at a time. Nodes are
    numbered in ``home`` order so that a large group's members pack densely into bitmap words.
    """
    in_large_group = col("home_size") > MAX_SMALL_GROUP_SIZE
    nodes = add_row_numbers(
        materialise(compute_node_stats(members)), ["home", "node"], "bit"
    )
    indexed_members = members.join(nodes, "node")
    bitmap_words = materialise(
        indexed_members.groupBy("group", shiftright("bit", 6).alias("word")).agg(
            bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits")
        )
    )
    other_groups = indexed_members.filter(
        in_large_group & (col("group") != col("home"))
    )
    other_groups = materialise(other_groups.select("kind", "home", "group").distinct())
    new_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("at_home")))
    extra_counts = (
        block_join(other_groups, bitmap_words, "group", "kind", "word")
        .groupBy("kind", "home", "word")
        .agg(bit_or("bits").alias("bits"))
        .join(bitmap_words.toDF("home", "word", "at_home"), ["home", "word"], "left")
        .groupBy("kind")
        .agg(F.sum(bit_count(new_bits)).alias("added"))
    )
    degree = (col("home_size") - 1 + zeroifnull("added")).alias("degree")
    return (
        nodes.filter(in_large_group)
        .join(prepare_for_skew_join(extra_counts), "kind", "left")
        .select("node", degree)
    )
