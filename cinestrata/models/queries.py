"""Queries that run the models on an input directory. Models are saved in a temporary store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestrata.models import (
    casting,
    classification,
    forecast,
    regression,
    segments,
    themes,
)
from cinestrata.models.store import ModelStore
from cinestrata.sources.inputs import Inputs


def gross_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's gross revenue to estimate missing values."""
    return regression.predict_gross(
        Inputs(spark, data_dir).catalog, ModelStore.temporary(spark)
    )


def meta_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's critic score with a 90% prediction interval."""
    catalog = Inputs(spark, data_dir).catalog
    return regression.predict_meta_score(catalog, ModelStore.temporary(spark))


def certificate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's age certificate, training on titles that have one."""
    catalog = Inputs(spark, data_dir).catalog
    return classification.suggest_certificates(catalog, ModelStore.temporary(spark))


def genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's genre from its overview alone."""
    catalog = Inputs(spark, data_dir).catalog
    return classification.suggest_genres(catalog, ModelStore.temporary(spark))


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into eight segments by release year, runtime, rating and popularity."""
    media = Inputs(spark, data_dir).catalog.media
    return segments.segment_titles(media, ModelStore.temporary(spark))


def overview_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the overviews and return each title's topic distribution."""
    return themes.compute_topic_distributions(
        Inputs(spark, data_dir).catalog.media, ModelStore.temporary(spark)
    )


def casting_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten stars that each director has not worked with."""
    return casting.recommend_stars(
        Inputs(spark, data_dir).catalog, ModelStore.temporary(spark)
    )


def vote_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's vote growth and forecast its vote count one week ahead."""
    return forecast.forecast_votes(Inputs(spark, data_dir).readings)
