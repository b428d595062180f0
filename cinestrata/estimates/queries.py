"""Approximate aggregations exposed as queries over an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestrata.estimates import sketches
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import RAW_FIELDS


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw fields with approximate distinct counts and string lengths."""
    return sketches.profile_columns(Inputs(spark, data_dir).records.select(*RAW_FIELDS))


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stars and directors per genre."""
    return sketches.estimate_genre_cardinalities(Inputs(spark, data_dir).catalog)


def approx_gross_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gross revenue percentiles per genre."""
    return sketches.estimate_gross_quantiles(Inputs(spark, data_dir).catalog)


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent directors and stars in the raw records."""
    return sketches.find_frequent_names(Inputs(spark, data_dir).records)


def approx_weekly_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative counts of distinct titles with readings."""
    warehouse = Warehouse.temporary(spark)
    daily_sketches = sketches.build_daily_sketches(Inputs(spark, data_dir).readings)
    warehouse.replace(sketches.DAILY_SKETCHES, daily_sketches)
    return sketches.estimate_title_counts(warehouse.read(sketches.DAILY_SKETCHES))
