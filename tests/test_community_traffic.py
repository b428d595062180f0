from cinestrata.operators.graph.communities import detect_communities
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows
from tests.traffic import measure_shuffles, create_no_broadcast_session


def test_community_detection_limits_shuffle_size_for_overlapping_groups(spark):
    # In each 25-node community, every pair of nodes shares exactly one of 30 groups.
    memberships = [
        (
            slope * 1000
            + node // 25 * 5
            + (node // 5 + slope * node if slope < 5 else node) % 5,
            node,
        )
        for slope in range(6)
        for node in range(1000)
    ]
    session = create_no_broadcast_session(spark)
    # Disable coalescing so a node's groups span multiple tasks, as they would in a large graph.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    memberships_df = create_small_dataframe(
        session, memberships, "group bigint, node bigint"
    )

    def check_communities():
        assert_rows(
            detect_communities(memberships_df),
            ((node, node // 25 * 25, 25) for node in range(1000)),
        )

    assert sum(measure_shuffles(check_communities).sizes) < 780 * len(memberships)
