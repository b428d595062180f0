"""Co-star pairs, cast similarity and per-star graph metrics.

Functions that take ``media_stars`` use the bridge table as is, without validating its foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cinestrata.operators.graph.communities import detect_communities
from cinestrata.operators.graph.components import assign_clusters
from cinestrata.operators.graph.cores import core_numbers
from cinestrata.operators.graph.distances import shortest_paths_from
from cinestrata.operators.graph.network import with_degrees
from cinestrata.operators.graph.pagerank import pagerank
from cinestrata.operators.pairs import generate_unordered_pairs
from cinestrata.operators.similarity import find_most_similar
from cinestrata.runtime.scratch import materialise, release
from cinestrata.sources.catalog import Catalog


def pairs(catalog: Catalog) -> DataFrame:
    """Return each co-star pair's shared title count, Jaccard overlap, and first and last year."""
    media_stars = materialise(catalog.known_links("star", "released_year"))
    credit_counts = materialise(media_stars.groupBy("star_id").count())
    pair_stats = (
        generate_unordered_pairs(media_stars, "media_id", "star_id")
        .groupBy("star_id_a", "star_id_b")
        .agg(
            count("*").alias("titles"),
            F.min("released_year").alias("first_year"),
            F.max("released_year").alias("last_year"),
        )
    )
    for side in "ab":
        join_key = f"star_id_{side}"
        pair_stats = pair_stats.join(
            credit_counts.toDF(join_key, f"titles_{side}"), join_key
        )
    jaccard = col("titles") / (col("titles_a") + col("titles_b") - col("titles"))
    return pair_stats.select(
        "star_id_a",
        "star_id_b",
        "titles",
        jaccard.alias("overlap"),
        "first_year",
        "last_year",
    )


def find_similar_casts(catalog: Catalog, k: int = 5, min_shared: int = 2) -> DataFrame:
    """For each title, return the ``k`` titles with the most similar cast."""
    casts = (
        catalog.known_links("star")
        .select("media_id", "star_id")
        .toDF("set_id", "member")
    )
    return find_most_similar(casts, k, min_shared).toDF(
        "media_id", "place", "similar_id", "shared_stars", "similarity"
    )


def find_components(media_stars: DataFrame) -> DataFrame:
    """Return each star's connected component, identified by its smallest star id."""
    members = media_stars.select("media_id", "star_id").toDF("group", "node")
    return assign_clusters(members.select("node").distinct(), members, ["group"]).toDF(
        "star_id", "component_id", "component_size"
    )


def influence(media_stars: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each star's weighted PageRank and number of co-stars."""
    members = _build_memberships(media_stars)
    nodes = with_degrees(members)
    ranked = pagerank(members, nodes, iterations).join(nodes, "node")
    release(members)
    return ranked.select("node", "rank", "degree").toDF(
        "star_id", "influence", "costars"
    )


def compute_degrees_of_separation(media_stars: DataFrame) -> DataFrame:
    """Return each star's hop count from the most credited star, or null if unreachable."""
    members = _build_memberships(media_stars)
    credit_counts = members.groupBy("node").count()
    source = credit_counts.orderBy(desc("count"), "node").limit(1)
    distances = credit_counts.select("node").join(
        shortest_paths_from(source, members), "node", "left"
    )
    return distances.toDF("star_id", "hops", "via_star_id")


def compute_core_numbers(media_stars: DataFrame) -> DataFrame:
    """Return each star's number of co-stars and core number."""
    return core_numbers(_build_memberships(media_stars)).toDF(
        "star_id", "costars", "core_number"
    )


def find_communities(media_stars: DataFrame) -> DataFrame:
    """Assign each star to a community of stars who mostly work with each other."""
    return detect_communities(_build_memberships(media_stars)).withColumnRenamed(
        "node", "star_id"
    )


def _build_memberships(media_stars: DataFrame) -> DataFrame:
    return materialise(
        media_stars.select("media_id", "star_id").distinct().toDF("group", "node")
    )
