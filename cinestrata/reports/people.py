"""Reports on directors and stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnull,
    lag,
    struct,
    when,
    zeroifnull,
)

from cinestrata.functions.rounding import exact_mean, ratio
from cinestrata.operators.keys import lookup_name
from cinestrata.operators.ordering import (
    RangeOrder,
    add_row_numbers,
    running_row_number,
    running_sum,
    with_trailing_window,
)
from cinestrata.operators.quantiles import aggregate_with_median
from cinestrata.operators.selection import filter_not_null
from cinestrata.plans.gold import director_metrics
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog
from cinestrata.tables import MEASURES


def director_ranking(catalog: Catalog) -> DataFrame:
    """Rank directors by their gold-layer mean rating, then by mean gross."""
    metrics = director_metrics(catalog.media).drop("mean_meta_score")
    with_names = lookup_name(metrics, catalog.directors, "director", "inner")
    order_by = [desc("mean_user_rating"), desc("mean_gross_revenue_usd"), "director_id"]
    return add_row_numbers(with_names, order_by, "place").select(
        "director_id",
        "director",
        "place",
        "titles",
        "mean_user_rating",
        "mean_gross_revenue_usd",
    )


def director_careers(media: DataFrame) -> DataFrame:
    """Number each director's titles chronologically and add cumulative and rolling metrics."""
    titles = filter_not_null(media, "director_id", "released_year").select(
        "id", "director_id", "released_year", "user_rating", "gross_revenue_usd"
    )
    numbered = RangeOrder(titles, ["released_year", "id"], ["director_id"]).scan(
        titles,
        career_no=running_row_number(),
        running_gross=running_sum("gross_revenue_usd"),
    )
    year = col("released_year").cast("long")
    rolling_metrics = with_trailing_window(
        numbered,
        ["director_id"],
        "career_no",
        reach=2,
        columns=lambda window: {
            "years_since_last": year - lag(year).over(window),
            "recent_mean_rating": avg(col("user_rating").cast("double")).over(
                window.rowsBetween(-2, 0)
            ),
        },
    )
    prior_years = (
        Window.partitionBy("director_id")
        .orderBy("released_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_mean = ratio(
        F.sum("rating_sum").over(prior_years), F.sum("rated").over(prior_years)
    )
    prior_ratings = _rating_totals(titles, "director_id", "released_year").withColumn(
        "prior_mean_rating", prior_mean
    )
    return rolling_metrics.join(prior_ratings, ["director_id", "released_year"]).select(
        "id",
        "director_id",
        "career_no",
        "years_since_last",
        "prior_mean_rating",
        "recent_mean_rating",
        "running_gross",
    )


def star_metrics(catalog: Catalog) -> DataFrame:
    """Aggregate title count, ratings, gross, active years and top-rated title for each star."""
    credits = catalog.links("star", *MEASURES)
    top_rated = F.min(struct(isnull("user_rating"), -col("user_rating"), "media_id"))
    agg_exprs = [
        count("*").alias("titles"),
        exact_mean("user_rating").alias("mean_user_rating"),
        F.sum("gross_revenue_usd").alias("total_gross_revenue_usd"),
        F.min("released_year").alias("first_year"),
        F.max("released_year").alias("last_year"),
        top_rated["media_id"].alias("best_media_id"),
    ]
    metrics = aggregate_with_median(
        credits, ["star_id"], agg_exprs, "meta_score", values_from=catalog.media
    )
    return lookup_name(metrics, catalog.stars, "star", "inner").select(
        "star_id",
        "star",
        "titles",
        "mean_user_rating",
        "median_meta_score",
        "total_gross_revenue_usd",
        "first_year",
        "last_year",
        "best_media_id",
    )


def star_active_periods(catalog: Catalog, max_gap_years: int = 5) -> DataFrame:
    """Sessionise each star's career into active periods, split at gaps over ``max_gap_years``."""
    # Pre-aggregate by star and year to keep window partitions small regardless of title count.
    yearly_counts = (
        filter_not_null(catalog.known_links("star", "released_year"), "released_year")
        .groupBy("star_id", "released_year")
        .count()
    )
    window = Window.partitionBy("star_id").orderBy("released_year")
    gap_years = col("released_year").cast("long") - lag("released_year").over(window)
    return (
        yearly_counts.withColumn(
            "break_years", when(gap_years > max_gap_years, gap_years)
        )
        .withColumn("spell_no", (count("break_years").over(window) + 1).cast("int"))
        .groupBy("star_id", "spell_no")
        .agg(
            F.min("released_year").alias("first_year"),
            F.max("released_year").alias("last_year"),
            F.sum("count").alias("titles"),
            F.max("break_years").alias("break_years"),
        )
    )


def partnerships(catalog: Catalog, min_titles: int = 2) -> DataFrame:
    """Compare each recurring director-star pair's mean rating with the director's other titles."""
    credits = catalog.links("star", "director_id", "user_rating", "gross_revenue_usd")
    pair_stats = (
        filter_not_null(credits, "director_id")
        .groupBy("director_id", "star_id")
        .agg(
            count("*").alias("titles"),
            F.sum("gross_revenue_usd").alias("total_gross"),
            F.sum("user_rating").alias("shared_sum"),
            count("user_rating").alias("shared_rated"),
        )
        .filter(col("titles") >= min_titles)
    )
    director_totals = _rating_totals(catalog.media, "director_id")
    directors = materialise(
        lookup_name(director_totals, catalog.directors, "director", "inner")
    )
    rating_without_star = ratio(
        col("rating_sum") - zeroifnull("shared_sum"), col("rated") - col("shared_rated")
    )
    return (
        lookup_name(pair_stats, catalog.stars, "star", "inner")
        .join(directors, "director_id")
        .select(
            "director_id",
            "star_id",
            "director",
            "star",
            "titles",
            "total_gross",
            ratio("shared_sum", "shared_rated").alias("rating_together"),
            rating_without_star.alias("rating_apart"),
        )
    )


def person_roles(catalog: Catalog) -> DataFrame:
    """Full outer join directors and stars on exact name and classify each person by role."""

    def count_credits(
        dimension: DataFrame, role: str, credits: DataFrame, alias: str
    ) -> DataFrame:
        key = f"{role}_id"
        people = dimension.groupBy(col(role).alias("person")).agg(
            F.min("id").alias(key)
        )
        return people.join(
            credits.groupBy(key).agg(count("*").alias(alias)), key, "left"
        )

    credits = catalog.links("star", "director_id")
    pair_counts = credits.groupBy("director_id", "star_id").agg(
        count("*").alias("self_directed")
    )
    is_director = col("directed") > 0
    is_star = col("starred") > 0
    role = (
        when(is_director & is_star, "both")
        .when(is_director, "director")
        .when(is_star, "star")
    )
    return (
        count_credits(catalog.directors, "director", catalog.media, "directed")
        .join(
            count_credits(catalog.stars, "star", credits, "starred"), "person", "full"
        )
        .join(pair_counts, ["director_id", "star_id"], "left")
        .fillna(0, ["directed", "starred", "self_directed"])
        .select(
            "person",
            "director_id",
            "star_id",
            "directed",
            "starred",
            "self_directed",
            role.otherwise("unused").alias("kind"),
        )
    )


def _rating_totals(titles: DataFrame, *group_cols: str) -> DataFrame:
    return titles.groupBy(*group_cols).agg(
        F.sum("user_rating").alias("rating_sum"), count("user_rating").alias("rated")
    )
