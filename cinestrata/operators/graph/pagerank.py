"""Weighted PageRank with a fixed number of iterations, each linear in the number of memberships.

Nodes and groups are hash-partitioned into blocks, and the routing between blocks is computed once.
Each iteration then shuffles only rank contributions: at most eight bytes per membership in each
direction.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when, xxhash64

from cinestrata.operators.graph import payments
from cinestrata.operators.selection import filter_not_null
from cinestrata.operators.skew import SALT_BUCKET_SIZE
from cinestrata.runtime.actions import map_concurrently, create_small_dataframe
from cinestrata.runtime.scratch import replace_checkpoint, materialise, scope

cloudpickle.register_pickle_by_value(payments)

# Iterations between checkpoints. They are planned as one query and reuse the block shuffles.
ITERATIONS_PER_QUERY = 5
MEMBERSHIPS_PER_BLOCK = 500_000

# Channel routes: a node to a block's groups, a group to a block's nodes, or a node to its private
# pool. In every case, a high-degree node or a large group has only one endpoint per block.
_BY_NODE, _BY_GROUP, _PRIVATE = range(3)


def pagerank(
    members: DataFrame,
    nodes: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    lane_size: int = SALT_BUCKET_SIZE,
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` returned by ``compute_node_stats``.

    Ranks start at 1 and their mean stays 1. A node distributes its rank to its neighbours in
    proportion to edge weight: it contributes an equal share to one accumulator (a *pool*) per
    group, then receives those pools' totals minus its own contributions. Groups with more than
    ``lane_size`` members only see pre-aggregated contributions, so their members subtract their
    own through a private pool with a negative weight.

    Isolated nodes distribute their rank uniformly over all nodes. They all have the same rank, so
    it is tracked as a single scalar.
    """
    spark = members.sparkSession
    is_isolated = col("strength") == 0
    num_nodes, num_isolated, num_memberships = nodes.agg(
        count("*"), count_if(is_isolated), F.sum("groups")
    ).first()
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        ceil((num_memberships or 0) / MEMBERSHIPS_PER_BLOCK),
    )
    with scope() as scratch_scope:
        endpoints = _build_channel_endpoints(
            members, nodes.where(~is_isolated), num_blocks, lane_size
        )
        node_blocks, pool_blocks = map_concurrently(
            spark, endpoints, _pack_endpoints
        ).values()
        messages = create_small_dataframe(spark, [], payments.MESSAGE_COLUMNS)
        isolated_rank, checkpoint = 1.0, None
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_QUERY == 0:
                messages = checkpoint = replace_checkpoint(checkpoint, messages)
            send_contributions = partial(payments.pay_in, isolated_rank, damping)
            for blocks, step in (
                (node_blocks, send_contributions),
                (pool_blocks, payments.pay_out),
            ):
                cogrouped = _cogroup_messages(messages, blocks.drop("keys"))
                messages = cogrouped.applyInArrow(step, payments.MESSAGE_COLUMNS)
            isolated_rank = (
                1 - damping + damping * isolated_rank * num_isolated / max(num_nodes, 1)
            )
        isolated_nodes = nodes.where(is_isolated).select(
            "node", lit(isolated_rank).alias("rank")
        )
        compute_final_ranks = partial(payments.ranks, isolated_rank, damping)
        ranks = _cogroup_messages(messages, node_blocks).applyInArrow(
            compute_final_ranks, isolated_nodes.schema
        )
        return scratch_scope.spare(materialise(ranks.union(isolated_nodes)))


def _build_channel_endpoints(
    members: DataFrame, connected_nodes: DataFrame, num_blocks: int, lane_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the node-side and pool-side endpoints of every channel."""
    route = col("route")

    def select_endpoints(
        edges: DataFrame,
        local_key: str,
        peer_key: str,
        is_private: Column,
        weight: Column,
    ) -> DataFrame:
        block, peer = (
            pmod(xxhash64(key), lit(num_blocks)).cast("int")
            for key in (local_key, peer_key)
        )
        channel = when(route == _BY_GROUP, col("group")).otherwise(col("node"))
        return edges.select(
            block, peer, route, channel, local_key, is_private, weight
        ).toDF("block", *payments.CHANNEL, "key", "private", "weight")

    large_groups = materialise(
        members.groupBy("group").count().where(col("count") > lane_size)
    )
    edges = filter_not_null(members, "group").join(
        connected_nodes.select("node", "strength"), "node"
    )
    edges = edges.withColumns({"route": lit(_BY_NODE), "times": lit(1)})
    pooled_edges = edges.limit(0)
    if not large_groups.isEmpty():
        large_group_edges = edges.join(large_groups, "group", "left_semi").withColumn(
            "route", lit(_BY_GROUP)
        )
        private_edges = large_group_edges.groupBy("node", "strength").agg(
            (-count("*")).alias("times")
        )
        private_edges = private_edges.withColumns(
            {"group": col("node"), "route": lit(_PRIVATE)}
        )
        edges, pooled_edges = edges.join(
            large_groups, "group", "left_anti"
        ), large_group_edges.unionByName(private_edges)

    node_args = ("node", "group", lit(False), col("times") / col("strength"))
    pool_args = ("group", "node", route == _PRIVATE, (route == _BY_NODE).cast("int"))
    return (
        select_endpoints(edges.unionByName(pooled_edges), *node_args).distinct(),
        select_endpoints(edges, *pool_args).union(
            select_endpoints(pooled_edges, *pool_args).distinct()
        ),
    )


def _pack_endpoints(ends: DataFrame) -> DataFrame:
    array_fields = ", ".join(f"{name} binary" for name in payments.ARRAYS)
    schema = f"block int, {array_fields}, keys array<{dict(ends.dtypes)['key']}>"
    return materialise(ends.groupBy("block").applyInArrow(payments.pack, schema))


def _cogroup_messages(messages: DataFrame, blocks: DataFrame) -> PandasCogroupedOps:
    # Re-alias the columns to avoid ambiguous references: the messages derive from these blocks.
    return (
        blocks.toDF(*blocks.columns).groupBy("block").cogroup(messages.groupBy("block"))
    )
