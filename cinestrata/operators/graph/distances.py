"""Breadth-first search on the bipartite node-group graph, without generating node pairs.

Several hops are planned as one query so that they reuse a single shuffle of the edges. Edges into
visited vertices are pruned between queries, so a long tail of hops scans only the remaining
graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, shiftright, struct, when

from cinestrata.operators.reshape import union_all
from cinestrata.operators.selection import first_per_group
from cinestrata.operators.skew import SALT_BUCKET_SIZE, SaltedJoin
from cinestrata.runtime.scratch import replace_checkpoint, materialise, scope

HOPS_PER_QUERY = 4

_FROM = ["is_group", "id"]
_TO = ["to_group", "to_id"]


def shortest_paths_from(
    sources: DataFrame, members: DataFrame, lane_size: int = SALT_BUCKET_SIZE
) -> DataFrame:
    """Return ``node``, ``hops`` and ``via`` for all nodes reachable from ``sources``, at any depth.

    ``members`` has the columns ``group`` and ``node``. ``via`` is the node's predecessor on a
    shortest path, with ties broken by smallest id.
    """
    initial_frontier = sources.select(
        lit(False), "node", lit(0), lit(None).cast("long")
    )
    with scope() as scratch_scope:
        edges = materialise(_arcs(members))
        salted_join = SaltedJoin(edges, _FROM, lane_size)
        frontier = materialise(initial_frontier.toDF(*_FROM, "steps", "via"))
        results, steps = [frontier], 0
        while not frontier.isEmpty():
            for _ in range(2 * HOPS_PER_QUERY):
                frontier = _expand_frontier(salted_join.join(edges, frontier))
            reached = materialise(frontier)
            results.append(reached.filter(col("steps") > steps))
            steps += 2 * HOPS_PER_QUERY
            frontier = reached.filter(col("steps") == steps)
            visited = reached.filter(col("steps") < steps).select(*_FROM)
            remaining_edges = edges.join(visited, _FROM, "left_anti").join(
                visited.toDF(*_TO), _TO, "left_anti"
            )
            edges = replace_checkpoint(edges, remaining_edges)
        nodes = union_all(results).filter(~col("is_group"))
        distances = nodes.select("id", shiftright("steps", 1), "via").toDF(
            "node", "hops", "via"
        )
        return scratch_scope.spare(materialise(distances))


def _arcs(members: DataFrame) -> DataFrame:
    """Build edges in both directions per membership, plus self-loops that retain reached vertices."""

    def build_edge(source: str, target: str) -> Column:
        fields = (
            lit(source == "group"),
            col(source),
            lit(target == "group"),
            col(target),
        )
        return struct(*(field.alias(name) for field, name in zip(fields, _FROM + _TO)))

    sides = ("node", "group")
    return members.select(
        inline(array(*(build_edge(a, b) for a in sides for b in sides)))
    ).distinct()


def _expand_frontier(frontier_edges: DataFrame) -> DataFrame:
    changes_side = col("is_group") != col("to_group")
    predecessor = when(changes_side & col("to_group"), col("id")).otherwise(col("via"))
    candidates = frontier_edges.select(
        *_TO, col("steps") + changes_side.cast("int"), predecessor
    )
    return first_per_group(
        candidates.toDF(*_FROM, "steps", "via"), _FROM, ["steps", "via"]
    )
