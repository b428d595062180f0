from cinestrata.operators.graph.cores import core_numbers
from cinestrata.operators.graph.network import with_degrees
from cinestrata.runtime.actions import create_small_dataframe
from tests import brute_graph
from tests.comparing import assert_rows
from tests.traffic import measure_shuffles, create_no_broadcast_session

RING_MEMBERSHIPS = [
    (group, node % 3000) for group in range(3000) for node in (group, group + 1)
]


def test_extra_core_iterations_do_not_reshuffle_graph(spark):
    session = spark.newSession()
    # High enough to broadcast one iteration's changes, but not the full node table.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")

    def count_shuffled_rows(chain_length):
        memberships = RING_MEMBERSHIPS + [
            (-edge, node)
            for edge in range(1, chain_length)
            for node in (-edge, 1 - edge)
        ]
        df = create_small_dataframe(session, memberships, "group bigint, node bigint")
        expected = brute_graph.cores(brute_graph.weights(memberships)).items()
        metrics = measure_shuffles(
            lambda: assert_rows(core_numbers(df, 0).drop("degree"), expected)
        )
        return sum(metrics.rows)

    assert count_shuffled_rows(12) - count_shuffled_rows(7) < 3000


def test_degree_count_shuffles_narrow_rows_for_small_groups(spark):
    df = create_small_dataframe(
        create_no_broadcast_session(spark),
        RING_MEMBERSHIPS,
        "group bigint, node bigint",
    )

    def check_degrees():
        assert_rows(with_degrees(df).groupBy("degree").count(), [(2, 3000)])

    assert sum(measure_shuffles(check_degrees).sizes) < 300 * len(RING_MEMBERSHIPS)
