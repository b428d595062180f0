"""Cluster titles into segments by release year, runtime, rating and popularity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from cinestrata.models.store import ModelStore
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime.scratch import materialise

FEATURE_COLUMNS = ("year", "rating", "log_runtime", "log_votes")


def segment_titles(
    media: DataFrame,
    store: ModelStore,
    num_segments: int = 8,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each title's k-means ``segment`` and its ``distance`` to that segment's centroid.

    Titles with a null feature are excluded. Segments are numbered from 0 in order of their smallest
    title id. Saves the ``scaling`` and ``centres`` tables, which suffice to assign new titles.
    """
    feature_exprs = (
        col("released_year").cast("double"),
        col("user_rating").cast("double"),
        log("runtime_minutes"),
        log("no_of_votes"),
    )
    complete_titles = filter_not_null(
        media.select("id", *feature_exprs).toDF("id", *FEATURE_COLUMNS),
        *FEATURE_COLUMNS,
    )
    scaling_stats = (
        store.save_table("scaling", _compute_scaling_stats(complete_titles))
        .first()
        .asDict()
    )
    standardised = {
        feature: zeroifnull((col(feature) - stats.mean) / stats.deviation)
        for feature, stats in scaling_stats.items()
    }
    points = materialise(complete_titles.withColumns(standardised).hint("rebalance"))
    if any(stats.deviation for stats in scaling_stats.values()):
        vectors = points.withColumn(
            "features", array_to_vector(array(*FEATURE_COLUMNS))
        )
        model = KMeans(k=num_segments, seed=1, maxIter=max_iterations, tol=0.01).fit(
            vectors
        )
        store.report_fit(model.summary.numIter, max_iterations)
        assignments = model.transform(vectors)
    else:
        # Spark's k-means fails with fewer than two distinct points.
        assignments = points.withColumn("prediction", lit(0))
    centroids = store.save_table("centres", _compute_centroids(assignments))
    distance = sqrt(
        sum(
            (col(feature) - col(f"centre_{feature}")) ** 2
            for feature in FEATURE_COLUMNS
        )
    )
    return assignments.join(centroids, "prediction").select(
        "id", "segment", distance.alias("distance")
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    centroids = assignments.groupBy("prediction").agg(
        F.min("id").alias("first_id"),
        *(avg(feature).alias(f"centre_{feature}") for feature in FEATURE_COLUMNS),
    )
    sorted_centroids = sort_array(
        collect_list(struct(*centroids.columns[1:], "prediction"))
    )
    return (
        centroids.agg(sorted_centroids.alias("centres"))
        .select(posexplode("centres").alias("segment", "centre"))
        .select("segment", "centre.*")
    )


def _compute_scaling_stats(points: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation (null if it is constant)."""
    stat_exprs = (
        struct(
            avg(feature).alias("mean"),
            when(F.min(feature) < F.max(feature), stddev_pop(feature)).alias(
                "deviation"
            ),
        ).alias(feature)
        for feature in FEATURE_COLUMNS
    )
    return points.agg(*stat_exprs)
