from collections import Counter
from pathlib import Path
from random import Random

import pytest

from cinestrata.network import queries
from cinestrata.operators.graph.communities import detect_communities
from cinestrata.operators.graph.components import assign_clusters
from cinestrata.operators.graph.cores import build_bounds_and_edges, core_numbers
from cinestrata.operators.graph.distances import shortest_paths_from
from cinestrata.operators.graph.network import with_degrees
from cinestrata.operators.graph.pagerank import pagerank
from cinestrata.quality.queries import duplicate_record_clusters
from cinestrata.runtime.actions import create_small_dataframe
from tests import brute_graph
from tests.comparing import assert_rows, run_subtests, rows, fetch_sql_rows
from tests.needs import link_required_tables

MEMBER_COLUMNS = "group bigint, node bigint"


def check_components(result, graph):
    assert_rows(result, brute_graph.connected_components(graph))


def check_influence(result, graph):
    ranks = brute_graph.pagerank(graph, 20) if graph else {}
    assert_rows(
        result, ((node, rank, len(graph[node])) for node, rank in ranks.items())
    )


def check_cores(result, graph):
    expected = brute_graph.cores(graph)
    assert_rows(
        result, ((node, len(graph[node]), core) for node, core in expected.items())
    )


def check_communities(result, graph):
    actual = rows(result)
    community = {node: community_id for node, community_id, _ in actual}
    component = {
        node: component_id
        for node, component_id, _ in brute_graph.connected_components(graph)
    }
    sizes = Counter(community.values())
    assert [node for node, _, _ in actual] == sorted(graph)
    for node, community_id, size in actual:
        assert community[community_id] == community_id <= node
        assert component[community_id] == component[node]
        assert size == sizes[community_id]
    if len(graph) >= 1000:
        assert brute_graph.modularity(graph, community) >= 0.7


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_network_queries_match_brute_force(spark, request, subtests, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    media_stars = fetch_sql_rows("FROM stored_media_stars", data_dir)
    costar_graph = brute_graph.weights(media_stars)

    def check_separation(result, graph):
        credit_counts = Counter(star for _, star in media_stars)
        hops = (
            brute_graph.hops(graph, max(sorted(credit_counts), key=credit_counts.get))
            if graph
            else {}
        )

        def get_predecessor(star):
            predecessors = (
                neighbor
                for neighbor in graph[star]
                if star in hops and hops[neighbor] < hops[star]
            )
            return min(predecessors, default=None)

        assert_rows(
            result, ((star, hops.get(star), get_predecessor(star)) for star in graph)
        )

    def check_duplicates(result, _):
        fields = "record_pos, payload.poster_link, payload.series_title, payload.released_year"
        key_record_pairs = []
        for position, poster, title, year in fetch_sql_rows(
            f"SELECT {fields} FROM raw_media", data_dir
        ):
            key_record_pairs.append((poster or position, position))
            key_record_pairs.append(
                ((title, year) if title and year else position, position)
            )
        check_components(result, brute_graph.weights(key_record_pairs))

    checks = {
        queries.costar_core: check_cores,
        queries.star_influence: check_influence,
        queries.costar_communities: check_communities,
        queries.costar_components: check_components,
        queries.degrees_of_separation: check_separation,
        duplicate_record_clusters: check_duplicates,
    }

    def check(query):
        checks[query](
            query(spark, link_required_tables(query, data_dir, tmp_path)), costar_graph
        )

    run_subtests(subtests, checks, check)


def test_long_chain_forms_single_cluster(spark):
    members_df = spark.range(5000).selectExpr(
        "id AS group", "explode(array(id, id + 1)) AS node"
    )
    result = assign_clusters(spark.range(5002).toDF("node"), members_df, ["group"])
    assert_rows(result, [*((node, 0, 5001) for node in range(5001)), (5001, 5001, 1)])


def test_overlapping_casts_and_salted_hubs_match_brute_force(spark, subtests):
    rng = Random(3)
    members = sorted(
        {
            (group, node)
            for group in range(14)
            for node in rng.sample(range(40), group % 9 + 1)
        }
        | {(group, 0) for group in range(1, 14, 2)}
        | {
            (group, node)
            for group in (97, 98, 99)
            for node in rng.sample(range(25, 200), 95)
        }
    )
    graph = brute_graph.weights(members)
    members_df = create_small_dataframe(spark, members, MEMBER_COLUMNS)

    def check_pagerank():
        ranks_df = pagerank(
            members_df, with_degrees(members_df), iterations=3, lane_size=3
        )
        assert_rows(ranks_df, brute_graph.pagerank(graph, 3).items())

    def check_core_numbers():
        check_cores(core_numbers(members_df, lane_size=3), graph)

    def check_shortest_paths():
        result = shortest_paths_from(
            spark.range(1).toDF("node"), members_df, lane_size=3
        )
        assert_rows(result.drop("via"), brute_graph.hops(graph, 0).items())

    run_subtests(
        subtests,
        [check_pagerank, check_core_numbers, check_shortest_paths],
        lambda check: check(),
    )


def test_core_numbers_converge_with_frontier_updates(spark):
    # Updates propagate from the chain's leaf, one node per iteration, until they reach the large cast.
    chain = [(edge, node) for edge in range(1, 9) for node in (-edge, 1 - edge)]
    members = [*((0, node) for node in range(100)), *chain]
    cycle = [
        (1000 + edge, 1000 + node % 90)
        for edge in range(90)
        for node in (edge, edge + 1)
    ]
    members_df = create_small_dataframe(spark, members + cycle, MEMBER_COLUMNS)
    check_cores(
        core_numbers(members_df, frontier_min_edges=0),
        brute_graph.weights(members + cycle),
    )


def test_large_overlapping_casts_are_not_expanded_into_pairs(spark):
    large_casts_df = spark.range(120_000).selectExpr(
        "-(id div 50000) AS group", "id % 50000 AS node"
    )
    members_df = large_casts_df.union(
        create_small_dataframe(spark, [(1, 7), (1, 8), (1, -1)], MEMBER_COLUMNS)
    )
    assert build_bounds_and_edges(members_df)[1].count() <= 6
    assert_rows(
        core_numbers(members_df).groupBy("degree", "core").count(),
        [(2, 2, 1), (49_999, 49_999, 49_998), (50_000, 49_999, 2)],
    )


def test_large_clique_with_leaf_neighbors_materializes_no_edges(spark):
    members_df = spark.range(1, 20_001).selectExpr("stack(3, 0L, id, id, id, id, -id)")
    bounds_df, edges_df = build_bounds_and_edges(members_df.toDF("group", "node"))
    assert edges_df.isEmpty()
    expected = [(1, 1, 20_000), (20_000, 19_999, 20_000)]
    assert_rows(bounds_df.groupBy("degree", "core").count(), expected)


def test_shortest_paths_have_no_hop_limit_and_retain_one_checkpoint(spark):
    members_df = spark.range(21).selectExpr(
        "id AS group", "explode(array(id, id + 1)) AS node"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = shortest_paths_from(spark.range(1).toDF("node"), members_df)
    assert_rows(
        result, ((node, node, node - 1 if node else None) for node in range(22))
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_detects_planted_communities(spark):
    cliques = [
        (clique, clique * 10 + offset) for clique in range(5) for offset in range(6)
    ]
    bridges = [
        (100 + clique, clique * 10 + offset)
        for clique in range(4)
        for offset in (1, 12)
    ]
    members_df = create_small_dataframe(
        spark, cliques + bridges, MEMBER_COLUMNS
    ).repartition(3)
    assert_rows(
        detect_communities(members_df),
        ((node, clique * 10, 6) for clique, node in cliques),
    )


def test_guest_and_recurring_stars_share_community_regardless_of_cast_size(
    spark, subtests
):
    def check(cast_size):
        members = [
            (title, star)
            for title in range(1, 6)
            for star in (-title, *range(cast_size - 1))
        ]
        result = detect_communities(
            create_small_dataframe(spark, members, MEMBER_COLUMNS)
        )
        assert_rows(result.drop("node").distinct(), [(-5, cast_size + 4)])

    run_subtests(
        subtests, ["64", "65", "5000"], lambda cast_size: check(int(cast_size))
    )
