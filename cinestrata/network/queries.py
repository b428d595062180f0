"""Co-star network queries over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestrata.network import costars
from cinestrata.sources.inputs import Inputs


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-star pair with its shared title count and year range."""
    return costars.pairs(Inputs(spark, data_dir).catalog)


def similar_titles_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, return the five titles with the most similar cast."""
    return costars.find_similar_casts(Inputs(spark, data_dir).catalog)


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components: groups of stars linked through shared titles."""
    return costars.find_components(Inputs(spark, data_dir).catalog.media_stars)


def star_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star's centrality, measured by weighted PageRank."""
    return costars.influence(Inputs(spark, data_dir).catalog.media_stars)


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of co-star hops from the most credited star to every other star."""
    return costars.compute_degrees_of_separation(
        Inputs(spark, data_dir).catalog.media_stars
    )


def costar_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star's core number, which distinguishes dense subgraphs from the periphery."""
    return costars.compute_core_numbers(Inputs(spark, data_dir).catalog.media_stars)


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each star to a community of stars who mostly work with each other."""
    return costars.find_communities(Inputs(spark, data_dir).catalog.media_stars)
