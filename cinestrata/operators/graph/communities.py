"""Community detection with a synchronous Louvain method over group memberships.

Each node starts in the community of its largest group and moves to the community with the highest
modularity gain. Each community is then collapsed into one node, and the process repeats on the
coarsened graph until no merge improves modularity. Based on Blondel, Guillaume, Lambiotte and
Lefebvre, "Fast unfolding of communities in large networks" (2008).

The edge weight between a node and a community is summed from the community's member count in each
of the node's groups, which covers all edges without generating pairs. Within an iteration, nodes
only move to communities with a smaller hash, which prevents neighbours from swapping. All sums are
integers and all ties are broken by hash, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cinestrata.operators.graph.network import compute_node_stats
from cinestrata.operators.selection import filter_not_null
from cinestrata.operators.skew import SALT_BUCKET_SIZE, prepare_for_skew_join
from cinestrata.runtime.scratch import replace_checkpoint, materialise, release, scope

# A level is coarsened once the fraction of nodes with a better community is at most this threshold,
# or stops decreasing. Remaining singletons can still move at the next level.
MOVE_PROBABILITY = 0.3
# Groups up to this size are collected in one task. Affects only the query plan, not the result.
MAX_COLLECTED_GROUP_SIZE = 1_000

_Transform = Callable[[DataFrame], DataFrame]


def detect_communities(members: DataFrame) -> DataFrame:
    """Return ``node``, ``community_id`` (the community's smallest node) and ``community_size``."""
    with scope() as scratch_scope:
        labels = materialise(
            compute_node_stats(members).select(
                "node", col("home").alias("community"), "strength"
            )
        )
        total_strength = labels.agg(F.sum("strength")).first()[0] or 1
        large_groups = materialise(
            members.groupBy("group")
            .count()
            .filter(col("count") > MAX_COLLECTED_GROUP_SIZE)
        )
        large_groups = None if large_groups.isEmpty() else large_groups
        links, levels, iteration_counter = (
            filter_not_null(members, "group").withColumn("heads", lit(1)),
            [],
            count(),
        )
        while True:
            labels, can_improve = _run_local_moves(
                links, labels, large_groups, total_strength, iteration_counter
            )
            if levels and not can_improve:
                return scratch_scope.spare(
                    materialise(_assign_community_ids(_flatten_levels(levels)))
                )
            levels.append(labels)
            links = replace_checkpoint(links, _coarsen(links, labels, large_groups))
            labels = _communities_as_nodes(labels)


def _run_local_moves(
    links: DataFrame,
    labels: DataFrame,
    large_groups: DataFrame | None,
    total_strength: int,
    iteration_counter: count,
) -> tuple[DataFrame, bool]:
    """Return the labels after one level's moves, and whether any node had a better community."""
    unstable_fractions: list[float] = []
    while not unstable_fractions or MOVE_PROBABILITY < unstable_fractions[-1] < min(
        unstable_fractions[:-1], default=2
    ):
        candidates = _join_candidate_communities(links, labels, large_groups)
        labels = replace_checkpoint(
            labels, _move_nodes(candidates, total_strength, next(iteration_counter))
        )
        unstable_fractions.append(
            labels.agg(avg(col("restless").cast("int"))).first()[0] or 0
        )
    return labels, unstable_fractions[0] > 0


def _join_candidate_communities(
    links: DataFrame, labels: DataFrame, large_groups: DataFrame | None
) -> DataFrame:
    """Join each link to every ``community`` in its group, with its member count there as ``present``."""
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    labelled_links = links.join(
        labels.join(prepare_for_skew_join(volumes), "community"), "node"
    )
    node_columns = ("node", "heads", "strength", col("community").alias("current"))

    def expand_with_window(df: DataFrame) -> DataFrame:
        member_count = F.sum("heads").over(Window.partitionBy("group", "community"))
        candidates = collect_set(struct("community", "volume", "present"))
        return (
            df.repartition("group")
            .withColumn("present", member_count)
            .select(
                *node_columns,
                candidates.over(Window.partitionBy("group")).alias("offers"),
            )
            .select("*", inline("offers"))
            .drop("offers")
        )

    def expand_with_join(df: DataFrame) -> DataFrame:
        member_counts = df.groupBy("group", "community", "volume").agg(
            F.sum("heads").alias("present")
        )
        return (
            df.select("group", *node_columns).join(member_counts, "group").drop("group")
        )

    return _dispatch_by_group_size(
        labelled_links, large_groups, expand_with_window, expand_with_join
    )


def _dispatch_by_group_size(
    df: DataFrame,
    large_groups: DataFrame | None,
    transform_small: _Transform,
    transform_large: _Transform,
) -> DataFrame:
    """Process small groups in one shuffle, and large groups with joins that can be split across tasks."""
    if large_groups is None:
        return transform_small(df)
    small_group_rows, large_group_rows = (
        df.join(large_groups, "group", how) for how in ("left_anti", "left_semi")
    )
    return transform_small(small_group_rows).unionByName(
        transform_large(large_group_rows)
    )


def _move_nodes(
    candidates: DataFrame, total_strength: int, iteration: int
) -> DataFrame:
    def hash_community(community: Column) -> Column:
        return xxhash64(lit(f"sweep {iteration}"), community)

    is_current = col("community") == col("current")
    edge_weight = col("heads") * (
        col("present") - when(is_current, col("heads")).otherwise(0)
    )
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("pull") - col("strength") * (volume_without_node / total_strength)
    best = F.min(
        struct(-gain, ~is_current, hash_community(col("community")), "community")
    )["community"]
    can_move = hash_community(best) < hash_community(col("current"))
    # A node's candidates are aggregated in one task; only hub nodes are salted across several.
    salt = pmod(xxhash64("community"), floor(col("strength") / SALT_BUCKET_SIZE) + 1)
    return (
        candidates.select(
            "node",
            "strength",
            "current",
            "community",
            "volume",
            edge_weight.alias("pull"),
        )
        .withColumn("lane", salt)
        .repartition("node", "lane")
        .groupBy("node", "lane", "strength", "current", "community", "volume")
        .agg(F.sum("pull").alias("pull"))
        .groupBy("node", "strength", "current")
        .agg(
            when(can_move, best).otherwise(col("current")).alias("community"),
            (best != col("current")).alias("restless"),
        )
        .drop("current")
    )


def _coarsen(
    links: DataFrame, labels: DataFrame, large_groups: DataFrame | None
) -> DataFrame:
    """Return each community's member count per group, for groups that span multiple communities."""

    def aggregate_members(df: DataFrame) -> DataFrame:
        by_community = df.groupBy("group", col("community").alias("node"))
        return by_community.agg(F.sum("heads").alias("heads"))

    def coarsen_with_window(df: DataFrame) -> DataFrame:
        is_mixed = F.count("*").over(Window.partitionBy("group")) > 1
        flagged = aggregate_members(df.repartition("group")).withColumn(
            "mixed", is_mixed
        )
        return flagged.filter("mixed").drop("mixed")

    def coarsen_with_join(df: DataFrame) -> DataFrame:
        mixed_groups = (
            aggregate_members(df).groupBy("group").count().filter(col("count") > 1)
        )
        return aggregate_members(df).join(
            prepare_for_skew_join(mixed_groups), "group", "left_semi"
        )

    return _dispatch_by_group_size(
        links.join(labels, "node"), large_groups, coarsen_with_window, coarsen_with_join
    )


def _communities_as_nodes(labels: DataFrame) -> DataFrame:
    communities = labels.groupBy("community").agg(F.sum("strength").alias("strength"))
    return materialise(
        communities.select(col("community").alias("node"), "community", "strength")
    )


def _flatten_levels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each original node's final community, working back from the coarsest (smallest) level.

    A community that shares no group with another is final and does not appear in later levels.
    """
    resolved = levels[-1].select("node", "community")
    for level in reversed(levels[:-1]):
        parents = level.select("node", col("community").alias("merged"))
        resolved = parents.join(
            resolved.toDF("merged", "later"), "merged", "left"
        ).select("node", coalesce("later", "merged").alias("community"))
    membership = materialise(resolved)
    release(*levels)
    return membership


def _assign_community_ids(membership: DataFrame) -> DataFrame:
    community_stats = membership.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return membership.join(prepare_for_skew_join(community_stats), "community").drop(
        "community"
    )
