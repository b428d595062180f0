from cinestrata.operators.graph.network import compute_node_stats
from cinestrata.operators.graph.pagerank import pagerank
from cinestrata.runtime.scratch import materialise
from tests.traffic import measure_shuffles, create_no_broadcast_session


def test_pagerank_iteration_limits_shuffle_bytes_per_membership(spark):
    ids_df = create_no_broadcast_session(spark).range(200_000)
    memberships_df = materialise(
        ids_df.selectExpr("id div 4 AS group", "id * 7919 % 70001 AS node")
    )
    nodes_df = materialise(compute_node_stats(memberships_df))

    def count_shuffled_bytes(iterations):
        return sum(
            measure_shuffles(
                lambda: pagerank(memberships_df, nodes_df, iterations)
            ).sizes
        )

    assert (count_shuffled_bytes(4) - count_shuffled_bytes(2)) / 2 < 20 * 200_000
