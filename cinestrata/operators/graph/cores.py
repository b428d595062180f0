"""Exact k-core decomposition by iterated h-index computation.

A node's core number is bounded below by ``floor`` (its largest group's size minus one) and above by
its degree. If the bounds are equal, the node is resolved and gets no incoming edges. Every other
node repeatedly updates its estimate to the largest h such that h neighbours have an estimate of at
least h. Estimates never increase and converge to the exact core numbers, for all k at once. Based
on Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition" (2013).

Larger graphs take longer to converge, so they switch to incremental updates after a few full
sweeps. Each node then has a histogram of its neighbours' estimates, and a decrease only appends
deltas to the affected histograms. Shuffle and write volume scale with the changes, not graph size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, least, lit, zeroifnull

from cinestrata.operators.graph.network import with_degrees
from cinestrata.operators.pairs import block_join
from cinestrata.operators.reshape import union_all
from cinestrata.operators.skew import (
    SALT_BUCKET_SIZE,
    SaltedJoin,
    prepare_for_skew_join,
)
from cinestrata.runtime.scratch import replace_checkpoint, materialise, release, scope

# Before building edges, tighten the bounds while that makes progress and the estimated edges per
# membership exceed this threshold. Affects only the query plan, not the result.
EDGES_PER_MEMBERSHIP = 32
# Number of full sweeps planned as one query. They reuse a single shuffle of the edges.
SWEEPS_PER_QUERY = 4
# Minimum edge count at which incremental updates are worth their several small jobs per step.
FRONTIER_MIN_EDGES = 1_000_000
# Number of tables of deltas compacted at a time, which keeps query plans small over many steps.
MERGE_BATCH_SIZE = 4


def core_numbers(
    members: DataFrame,
    frontier_min_edges: int = FRONTIER_MIN_EDGES,
    lane_size: int = SALT_BUCKET_SIZE,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``core`` number."""
    with scope() as scratch_scope:
        state, edges = build_bounds_and_edges(members)
        salted_join = SaltedJoin(edges, ["src"], lane_size)
        has_edge = col("node") == col("dst")
        resolved = materialise(
            state.join(edges, has_edge, "left_anti").select("node", "core")
        )
        edge_count = active_count = edges.count()
        while active_count:
            estimates = state.select("node", "core")
            for _ in range(SWEEPS_PER_QUERY):
                estimates = _compute_h_indexes(salted_join, edges, estimates).union(
                    resolved
                )
            state = _apply_estimates(state, estimates)
            active_count = state.filter("fell").count()
            if active_count and edge_count >= frontier_min_edges:
                state = _apply_estimates(state, _propagate_changes(state, edges))
                break
        return scratch_scope.spare(state).select(
            "node", "degree", col("core").cast("int")
        )


def build_bounds_and_edges(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's bounds (lower ``floor``, upper ``core``) and the edges that may reduce ``core``."""
    state = materialise(
        with_degrees(members).select(
            "node",
            "degree",
            (col("home_size") - 1).alias("floor"),
            col("degree").alias("core"),
        )
    )
    candidate_links, pair_count = _find_candidate_links(members, state)
    while pair_count > EDGES_PER_MEMBERSHIP * candidate_links.count():
        remaining_degrees = with_degrees(candidate_links.select("group", "node"))
        state = _tighten_upper_bounds(state, remaining_degrees.select("node", "degree"))
        release(candidate_links, remaining_degrees)
        previous_pair_count, (candidate_links, pair_count) = (
            pair_count,
            _find_candidate_links(members, state),
        )
        if pair_count == previous_pair_count:
            break

    unresolved = candidate_links.filter(col("core") > col("floor"))
    receivers = unresolved.select("group", col("node").alias("dst"), "floor")
    senders = candidate_links.select("group", col("node").alias("src"), "core")
    edges = materialise(
        block_join(receivers, senders, "group", "dst", "src")
        .filter((col("src") != col("dst")) & (col("core") > col("floor")))
        .select("src", "dst", "floor")
        .distinct()
    )
    return _tighten_upper_bounds(state, edges.groupBy("dst").count()), edges


def _find_candidate_links(
    members: DataFrame, state: DataFrame
) -> tuple[DataFrame, int]:
    """Return the memberships that could raise a neighbour above its lower bound, and their pair count."""
    links = members.join(state, "node")
    is_unresolved = col("core") > col("floor")
    thresholds = (
        links.filter(is_unresolved).groupBy("group").agg(F.min("floor").alias("bar"))
    )
    candidates = materialise(
        links.join(prepare_for_skew_join(thresholds), "group").filter(
            col("core") > col("bar")
        )
    )
    pair_counts = candidates.groupBy("group").agg(
        (F.count("*") * count_if(is_unresolved)).alias("pairs")
    )
    return candidates, pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _tighten_upper_bounds(state: DataFrame, neighbour_counts: DataFrame) -> DataFrame:
    """Cap each upper bound at the node's candidate neighbour count, without going below ``floor``."""
    upper_bound = greatest("floor", least("core", zeroifnull("useful")))
    joined = state.join(neighbour_counts.toDF("node", "useful"), "node", "left")
    return replace_checkpoint(
        state, joined.withColumn("core", upper_bound).drop("useful")
    )


def _apply_estimates(state: DataFrame, estimates: DataFrame) -> DataFrame:
    """Update the state with new estimates, flagging those that decreased in ``fell``."""
    joined = state.join(estimates.toDF("node", "new"), "node", "left")
    updates = {"core": least("new", "core"), "fell": col("new") < col("core")}
    return replace_checkpoint(state, joined.withColumns(updates).drop("new"))


def _propagate_changes(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update the estimates of unresolved nodes until they converge.

    Levels at or above a node's current estimate are equivalent, so they are capped at that ``ceiling``.
    """
    unresolved = state.filter(col("core") > col("floor")).withColumnRenamed(
        "node", "dst"
    )
    edges = materialise(
        edges.join(state.select("node", "core").toDF("src", "level"), "src")
        .filter(col("level") > col("floor"))
        .join(unresolved.select("dst", col("core").alias("ceiling")), "dst")
        .select("src", "dst", "ceiling", least("level", "ceiling").alias("level"))
    )
    # Represent a lower bound of f as f neighbours with a fixed estimate of f.
    lower_bounds = unresolved.select("dst", "floor", "floor")
    histograms = [
        materialise(edges.groupBy("dst", "level").count().union(lower_bounds))
    ]
    updates = _h_indexes_from_counts(histograms[0], new="count").join(unresolved, "dst")
    updates = updates.withColumnRenamed("core", "old")
    frontier = None
    for step in count(1):
        updates = updates.filter(col("new") < col("old")).select("dst", "old", "new")
        frontier = replace_checkpoint(frontier, updates.withColumnRenamed("dst", "src"))
        if frontier.isEmpty():
            break
        deltas = materialise(
            edges.join(frontier, "src")
            .filter(col("new") < col("ceiling"))
            .selectExpr(
                "dst", "stack(2, least(old, ceiling), -1, new, 1) AS (level, count)"
            )
            .groupBy("dst", "level")
            .agg(F.sum("count").alias("count"))
        )
        affected = union_all(histograms).join(deltas, "dst", "left_semi")
        previous_counts = affected.withColumn("earlier", col("count"))
        combined_counts = previous_counts.union(deltas.withColumn("earlier", lit(0)))
        updates = _h_indexes_from_counts(combined_counts, old="earlier", new="count")
        histograms = _merged([*histograms, deltas], step)
    return _h_indexes_from_counts(union_all(histograms), core="count")


def _h_indexes_from_counts(histograms: DataFrame, **count_columns: str) -> DataFrame:
    """Compute h-indexes per ``dst``. ``count_columns`` maps each output name to its count column."""
    descending_window = Window.partitionBy("dst").orderBy(desc("level"))
    return (
        histograms.groupBy("dst", "level")
        .agg(*(F.sum(column).alias(name) for name, column in count_columns.items()))
        .withColumns(
            {
                name: least("level", F.sum(name).over(descending_window))
                for name in count_columns
            }
        )
        .groupBy("dst")
        .agg(*(F.max(name).alias(name) for name in count_columns))
    )


def _merged(histograms: list[DataFrame], step: int) -> list[DataFrame]:
    """Compact the latest tables when they cover equally many steps, to limit write amplification."""
    while step % MERGE_BATCH_SIZE == 0:
        compacted = materialise(
            union_all(histograms[-MERGE_BATCH_SIZE:]).hint("rebalance")
        )
        histograms = [*histograms[:-MERGE_BATCH_SIZE], compacted]
        step = step // MERGE_BATCH_SIZE
    return histograms


def _compute_h_indexes(
    salted_join: SaltedJoin, edges: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Run one full sweep. Pre-aggregating neighbours by estimate keeps windows small even for hubs."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dst").orderBy(desc("core"))
    )
    return (
        salted_join.join(edges, estimates.toDF("src", "core"))
        .groupBy("dst", "floor", "core")
        .count()
        .withColumn("supported", greatest("floor", least("core", cumulative_count)))
        .groupBy("dst")
        .agg(F.max("supported"))
        .toDF("node", "core")
    )
