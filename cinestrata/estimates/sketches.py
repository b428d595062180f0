"""Aggregations that shuffle one bounded-size sketch per task and group instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from cinestrata.functions.dates import to_utc_date
from cinestrata.operators.keys import lookup_name
from cinestrata.operators.reshape import melt
from cinestrata.operators.selection import filter_not_null
from cinestrata.plans.records import mentions
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.sources.catalog import Catalog
from cinestrata.tables import Table

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Pre-aggregate large sketches into buckets so no task receives one from every upstream task.
MERGE_BUCKETS = 256

DAILY_SKETCHES = Table(
    "gold",
    "daily_title_sketches",
    "fetch_day date, delivered_rows bigint, titles binary",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column.

    The non-null count and maximum length are exact; the distinct count and median length are
    approximate.
    """
    length = F.length("field_value")
    column_stats = (
        filter_not_null(melt(df, df.columns), "field_value")
        .groupBy("column_name")
        .agg(
            count("*").alias("non_null_count"),
            F.max(length).alias("max_length"),
            # Hash the values first because the sketch ignores empty strings.
            _approx_count_distinct(xxhash64("field_value")).alias("approx_distinct"),
            percentile_approx(length, 0.5, QUANTILE_ACCURACY).alias(
                "approx_median_length"
            ),
        )
    )
    column_names = create_small_dataframe(
        df.sparkSession, ((name,) for name in df.columns), "column_name string"
    )
    return column_names.join(column_stats, "column_name", "left").fillna(
        0, ["non_null_count", "approx_distinct"]
    )


def estimate_genre_cardinalities(catalog: Catalog) -> DataFrame:
    """Return the title count and approximate distinct star and director counts per genre."""
    director_counts = (
        catalog.links("genre", "director_id")
        .groupBy("genre_id")
        .agg(
            count("*").alias("titles"),
            _approx_count_distinct(col("director_id")).alias("approx_directors"),
        )
    )
    star_counts = (
        catalog.links("star")
        .join(catalog.media_genres, "media_id")
        .groupBy("genre_id")
        .agg(_approx_count_distinct(col("star_id")).alias("approx_stars"))
    )
    return (
        lookup_name(director_counts, catalog.genres, "genre", "inner")
        .join(star_counts, "genre_id", "left")
        .fillna({"approx_stars": 0})
        .select("genre_id", "genre", "titles", "approx_stars", "approx_directors")
    )


def estimate_gross_quantiles(
    catalog: Catalog, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate gross revenue percentiles per genre."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("gross_revenue_usd", probabilities, QUANTILE_ACCURACY)
    return (
        filter_not_null(
            catalog.known_links("genre", "gross_revenue_usd"), "gross_revenue_usd"
        )
        .groupBy("genre_id")
        .agg(count("*").alias("titles"), quantiles.alias("approx_gross"))
        .withColumn("pct", lit(list(percentiles)))
        .select("genre_id", "titles", inline(arrays_zip("pct", "approx_gross")))
        .select("genre_id", "pct", "titles", "approx_gross")
    )


def find_frequent_names(records: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find directors and stars with at least roughly ``min_support`` of their dimension's mentions.

    A frequent-items sketch with m counters overcounts by at most 2.7 / m of all mentions and never
    undercounts. With 30 / ``min_support`` counters there are no false negatives, and no false
    positives with a frequency below 0.9 * ``min_support``.
    """
    num_counters = math.ceil(30 / min_support)
    k = math.ceil(1 / (0.9 * min_support))
    partial_sketch = call_function("approx_top_k_accumulate", "name", lit(num_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    top_k = call_function("approx_top_k_estimate", "sketch", lit(k))
    return (
        mentions(records, ["director", "star"])
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("dimension", "lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("mentions"))
        .groupBy(col("dimension").alias("kind"))
        .agg(merged_sketch.alias("sketch"), F.sum("mentions").alias("total_mentions"))
        .select(
            "kind", inline(top_k).alias("name", "approx_mentions"), "total_mentions"
        )
        .filter(col("approx_mentions") / col("total_mentions") >= min_support)
    )


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build the ``DAILY_SKETCHES`` rows: a row count and an HLL sketch of title ids per UTC day."""
    return (
        filter_not_null(readings, "media_id", "fetched_at")
        .groupBy(to_utc_date("fetched_at").alias("fetch_day"))
        .agg(
            count("*").alias("delivered_rows"),
            hll_sketch_agg("media_id", HLL_LG_CONFIG_K).alias("titles"),
        )
    )


def estimate_title_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct title counts."""
    # An unpartitioned window is safe because the input has only one row per calendar day.
    window = Window.orderBy(unix_date("fetch_day"))

    def estimate_distinct_since(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("titles").over(window.rangeBetween(start, 0))
        )

    return daily_sketches.select(
        "fetch_day",
        "delivered_rows",
        hll_sketch_estimate("titles").alias("approx_day"),
        estimate_distinct_since(-6).alias("approx_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("approx_to_date"),
    )


def _approx_count_distinct(value: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(value, HLL_LG_CONFIG_K))
