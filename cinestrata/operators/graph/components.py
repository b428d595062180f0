"""Connected components by randomised contraction.

In each pass, every node points to its neighbour with the smallest hash and merges into the node
reached by following those pointers. This shrinks the graph by a constant factor for any topology,
so a chain of n nodes takes O(log n) passes, each cheaper than the last. Based on Boegeholz, Brand
and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cinestrata.runtime.scratch import replace_checkpoint, materialise, release


def assign_clusters(
    nodes: DataFrame, members: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Cluster all nodes by shared groups, returning ``node``, ``cluster_id`` and ``cluster_size``.

    ``members`` maps nodes to groups. Each node is linked only to its group's smallest node, so a
    group of n nodes produces n - 1 edges. A cluster's id is its smallest node.
    """
    representatives = materialise(
        members.groupBy(*group_columns)
        .agg(F.min("node").alias("a"), F.max("node").alias("_last"))
        .filter(col("a") != col("_last"))
        .drop("_last")
    )
    edges = members.join(representatives, list(group_columns)).select(
        "a", col("node").alias("b")
    )
    labels = connected_components(edges)
    release(representatives)
    cluster_stats = materialise(
        labels.groupBy("label").agg(
            F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
        )
    )
    return nodes.join(labels.join(cluster_stats, "label"), "node", "left").select(
        "node",
        coalesce("cluster_id", "node").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the ``a``-``b`` edges, ignoring self-loops."""
    edges = materialise(edges.filter(col("a") != col("b")))
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(_find_merge_targets(edges, salt=f"pass {len(merges)}"))
        edges = replace_checkpoint(edges, _contract_edges(edges, merges[-1]))
    release(edges)

    # Propagate labels from the last (smallest) contraction back to the original nodes.
    labels = merges[-1]
    for merge in reversed(merges[:-1]):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        labels = merge.join(final_labels, "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    labels = materialise(labels)
    release(*merges)
    return labels


def _find_merge_targets(edges: DataFrame, salt: str) -> DataFrame:
    """Map each node to the node with the smallest hash within three pointer hops.

    Following two pointers never increases the hash, so the minimum is at the second or third hop.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(lit(salt), column)

    symmetric_edges = edges.select(
        explode(create_map("a", "b", "b", "a")).alias("node", "other")
    )
    min_neighbour = min_by("other", hash_node("other")).alias("lowest")
    pointers = materialise(symmetric_edges.groupBy("node").agg(min_neighbour))
    paths = pointers.toDF("node", "step1")
    for step in (1, 2):
        paths = paths.join(
            pointers.toDF(f"step{step}", f"step{step + 1}"), f"step{step}"
        )
    label = when(hash_node("step2") < hash_node("step3"), col("step2")).otherwise(
        col("step3")
    )
    return replace_checkpoint(pointers, paths.select("node", label.alias("label")))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(merges.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return (
        edges.filter(col("a_label") != col("b_label"))
        .select(least("a_label", "b_label"), greatest("a_label", "b_label"))
        .toDF("a", "b")
        .distinct()
    )
