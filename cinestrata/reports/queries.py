"""Query entry points that build each report from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestrata.operators.correlation import compute_correlations
from cinestrata.reports import charts, genres, people, titles
from cinestrata.sources.inputs import Inputs
from cinestrata.tables import MEASURES


def weighted_rating_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by Bayesian average, which shrinks ratings with few votes towards the mean."""
    return titles.weighted_chart(Inputs(spark, data_dir).catalog.media)


def critic_audience_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's critic-audience score gap with other titles from the same decade."""
    return titles.critic_audience_gaps(Inputs(spark, data_dir).catalog.media)


def gross_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing gross with the median of comparable titles and flag which median was used."""
    return titles.impute_gross(Inputs(spark, data_dir).catalog.media)


def gross_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration using the cumulative share of gross across titles."""
    return titles.gross_concentration(Inputs(spark, data_dir).catalog.media)


def gross_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose gross is an outlier for their release year."""
    return titles.gross_outliers(Inputs(spark, data_dir).catalog.media)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between year, runtime, ratings, votes and gross."""
    media = Inputs(spark, data_dir).catalog.media
    return compute_correlations(media, MEASURES).withColumnRenamed("rows", "titles")


def certificate_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate titles by age certificate and rating band."""
    return titles.rating_bands(Inputs(spark, data_dir).catalog)


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of genre, decade and certificate."""
    return titles.cube(Inputs(spark, data_dir).catalog)


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title share, gross, YoY gross change and 5-year rolling rating per genre and year."""
    return genres.year_trend(Inputs(spark, data_dir).catalog)


def top_titles_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by rating per genre, with their directors."""
    return genres.top_titles(Inputs(spark, data_dir).catalog, k)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared title count, lift and mean rating for each pair of co-occurring genres."""
    return genres.pairs(Inputs(spark, data_dir).catalog)


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most distinctive overview keywords for each genre."""
    return genres.keywords(Inputs(spark, data_dir).catalog)


def director_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank directors by mean rating, then by mean gross."""
    return people.director_ranking(Inputs(spark, data_dir).catalog)


def director_career_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each director's titles chronologically and add cumulative and rolling metrics."""
    return people.director_careers(Inputs(spark, data_dir).catalog.media)


def director_star_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recurring director-star pair's mean rating with the director's other titles."""
    return people.partnerships(Inputs(spark, data_dir).catalog)


def star_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title count, ratings, gross, active years and top-rated title for each star."""
    return people.star_metrics(Inputs(spark, data_dir).catalog)


def star_career_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each star's career into active periods and report the gaps between them."""
    return people.star_active_periods(Inputs(spark, data_dir).catalog)


def acting_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all directors and stars with their roles and self-directed title counts."""
    return people.person_roles(Inputs(spark, data_dir).catalog)


def weekly_chart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the chart as of the end of each week."""
    return charts.weekly_chart(Inputs(spark, data_dir).readings)


def weekly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rank gains and the ten largest rank drops for each week."""
    reader = Inputs(spark, data_dir)
    return charts.weekly_movers(reader.readings, reader.catalog.media)
