"""Genre reports. A title with multiple genres is counted once in each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
)

from cinestrata.functions.rounding import exact_mean, ratio
from cinestrata.functions.text import words
from cinestrata.operators.keys import lookup_name, filter_matched_rows
from cinestrata.operators.pairs import generate_unordered_pairs
from cinestrata.operators.selection import filter_not_null, top_per_group
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog


def year_trend(catalog: Catalog) -> DataFrame:
    """Compute title share, gross, YoY gross change and 5-year rolling rating per genre and year."""
    links = catalog.links("genre", "released_year", "gross_revenue_usd", "user_rating")
    yearly = (
        filter_not_null(links, "released_year")
        .groupBy("genre_id", "released_year")
        .agg(
            count("*").alias("titles"),
            F.sum("gross_revenue_usd").alias("total_gross"),
            F.sum("user_rating").alias("rating_sum"),
            count("user_rating").alias("rated"),
        )
    )
    release_counts = catalog.media.groupBy("released_year").agg(
        count("*").alias("released")
    )
    # Pre-aggregating by year keeps window partitions small, even for the largest genre.
    window = Window.partitionBy("genre_id").orderBy(col("released_year").cast("long"))
    prev_year = window.rangeBetween(-1, -1)
    trailing_5y = window.rangeBetween(-4, 0)
    rating_5y = ratio(
        F.sum("rating_sum").over(trailing_5y), F.sum("rated").over(trailing_5y)
    )
    return (
        lookup_name(yearly, catalog.genres, "genre", "inner")
        .join(release_counts, "released_year")
        .select(
            "genre_id",
            "released_year",
            "genre",
            "titles",
            ratio("titles", "released").alias("year_share"),
            "total_gross",
            (col("total_gross") - F.sum("total_gross").over(prev_year)).alias(
                "gross_change"
            ),
            rating_5y.alias("rating_5y"),
        )
    )


def top_titles(catalog: Catalog, k: int) -> DataFrame:
    """Return the top ``k`` titles by rating per genre, joining names only after filtering."""
    rated = filter_not_null(
        catalog.links("genre", "user_rating", "no_of_votes"), "user_rating"
    )
    order_by = [desc("user_rating"), desc_nulls_last("no_of_votes"), "media_id"]
    top_k = materialise(
        lookup_name(
            top_per_group(rated, ["genre_id"], order_by, k),
            catalog.genres,
            "genre",
            "inner",
        )
    )
    with_titles = top_k.join(catalog.titles("title", "director_id"), "media_id")
    return lookup_name(with_titles, catalog.directors, "director").select(
        "genre_id",
        "place",
        "genre",
        "media_id",
        "title",
        "director",
        "user_rating",
        "no_of_votes",
    )


def pairs(catalog: Catalog) -> DataFrame:
    """Compute the shared title count, lift and mean rating for each pair of co-occurring genres."""
    links = materialise(catalog.known_links("genre", "user_rating"))
    genre_counts = lookup_name(
        links.groupBy("genre_id").count(), catalog.genres, "genre"
    )
    pair_stats = (
        generate_unordered_pairs(links, "media_id", "genre_id")
        .groupBy("genre_id_a", "genre_id_b")
        .agg(count("*").alias("titles"), exact_mean("user_rating").alias("mean_rating"))
    )
    for suffix in "ab":
        renamed = genre_counts.toDF(
            *(f"{name}_{suffix}" for name in genre_counts.columns)
        )
        pair_stats = pair_stats.join(renamed, f"genre_id_{suffix}")
    linked_title_count = links.agg(count_distinct("media_id")).scalar()
    lift = ratio("titles", "count_a") * ratio(linked_title_count, "count_b")
    return pair_stats.withColumn("lift", lift).select(
        "genre_id_a",
        "genre_id_b",
        "genre_a",
        "genre_b",
        "titles",
        "lift",
        "mean_rating",
    )


def keywords(catalog: Catalog, k: int = 20, smoothing: int = 10) -> DataFrame:
    """Return the top ``k`` overview keywords per genre. ``smoothing`` down-weights rare words."""
    title_words = catalog.titles(array_distinct(words("overview")).alias("words"))
    # A null genre_id represents the whole catalogue, so each overview is tokenised only once.
    genre_links = filter_matched_rows(
        catalog.media_genres, "genre_id", catalog.genres
    ).unionByName(catalog.titles(), allowMissingColumns=True)
    word_counts = materialise(
        title_words.join(genre_links, "media_id")
        .select("genre_id", explode("words").alias("word"))
        .groupBy("genre_id", "word")
        .agg(count("*").alias("genre_titles"))
    )
    overall_counts = word_counts.filter(col("genre_id").isNull()).select(
        "word", col("genre_titles").alias("all_titles")
    )
    scored = (
        filter_not_null(word_counts, "genre_id")
        .join(overall_counts, "word")
        .withColumn("score", col("genre_titles") / (col("all_titles") + smoothing))
    )
    top_k = top_per_group(scored, ["genre_id"], [desc("score"), "word"], k)
    return lookup_name(top_k, catalog.genres, "genre").select(
        "genre_id", "place", "genre", "word", "genre_titles", "all_titles", "score"
    )
