"""Predict a title's gross revenue and critic score from its other attributes.

Both use a linear model plus a per-director effect. The number of directors grows with the
catalogue, so their effects are joined from a table rather than stored as coefficients that would
have to fit on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    lit,
    log,
    percentile,
    sqrt,
    when,
    zeroifnull,
)

from cinestrata.models.features import build_title_features, build_feature_stages
from cinestrata.models.store import ModelStore
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog

# Pseudo-count of zero-residual titles that shrinks each director's effect towards zero.
DIRECTOR_SHRINKAGE = 5
L2_PENALTY = 1e-4
# Target fraction of true values that fall within the prediction interval.
INTERVAL_COVERAGE = 0.9


def predict_gross(
    catalog: Catalog, store: ModelStore, *, train: bool = True
) -> DataFrame:
    """Return each title's actual and predicted log gross revenue.

    If ``train`` is false, the model already in the store is used.
    """
    titles = build_title_features(catalog, "gross_revenue_usd")
    scored = _predict(
        titles.withColumn("label", log("gross_revenue_usd")), store, train
    )
    store.report(_evaluate_rmse(scored))
    return scored.select("id", "held_out", "label", "prediction").toDF(
        "id", "held_out", "log_gross", "predicted_log_gross"
    )


def predict_meta_score(
    catalog: Catalog, store: ModelStore, *, train: bool = True
) -> DataFrame:
    """Predict each title's critic score with a prediction interval, both clipped to [0, 100]."""
    titles = build_title_features(catalog, "meta_score")
    score = col("meta_score")
    prediction = col("prediction")
    margin = col("margin")
    scored = _predict(
        titles.withColumn("label", _clip_score(score)), store, train
    ).withColumns(
        {
            "prediction": _clip_score(prediction),
            "low_score": _clip_score(prediction - margin),
            "high_score": _clip_score(prediction + margin),
        }
    )
    in_interval = score.between(col("low_score"), col("high_score"))
    store.report(_evaluate_rmse(scored, avg(in_interval.cast("int")).alias("coverage")))
    return scored.select(
        "id",
        "held_out",
        "meta_score",
        prediction.alias("predicted_score"),
        "low_score",
        "high_score",
    )


def _predict(titles: DataFrame, store: ModelStore, train: bool) -> DataFrame:
    """Add ``prediction`` and ``margin``, both null if the training set is empty."""
    titles = materialise(titles)
    if train:
        training = filter_not_null(titles, "label").filter(~col("held_out"))
        if training.isEmpty():
            null_double = lit(None).cast("double")
            return titles.withColumns(
                {"prediction": null_double, "margin": null_double}
            )
        _fit(training, store)
    director_effect = zeroifnull(col("residual_sum") / col("weight"))
    return (
        store.load_model(PipelineModel)
        .transform(titles)
        .join(store.load_table("director_effects"), "director_id", "left")
        .withColumn("prediction", col("prediction") + director_effect)
        .withColumn("margin", store.load_table("margin").scalar())
    )


def _fit(training: DataFrame, store: ModelStore) -> None:
    model = Pipeline(
        stages=[*build_feature_stages(), LinearRegression(regParam=L2_PENALTY)]
    ).fit(training)
    store.save_model(model)
    residual = col("label") - col("prediction")
    fitted = model.transform(training)
    director_effects = store.save_table(
        "director_effects",
        filter_not_null(fitted, "director_id")
        .groupBy("director_id")
        .agg(
            F.sum(residual).alias("residual_sum"),
            (count("*") + DIRECTOR_SHRINKAGE).alias("weight"),
        ),
    )
    # Use a leave-one-out director effect to avoid underestimating each title's error.
    error = residual - zeroifnull(
        (col("residual_sum") - residual) / (col("weight") - 1)
    )
    # Both targets are bounded, so rounding keeps cardinality low enough for an exact percentile.
    margin = percentile(bround(F.abs(error), 2), INTERVAL_COVERAGE).alias("margin")
    store.save_table(
        "margin", fitted.join(director_effects, "director_id", "left").agg(margin)
    )


def _evaluate_rmse(scored: DataFrame, *extra_metrics: Column) -> DataFrame:
    """Compute held-out RMSE for the model and a baseline that predicts the training mean."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("label")) ** 2))

    training_mean = scored.filter(~col("held_out")).agg(avg("label")).scalar()
    return (
        filter_not_null(scored, "label")
        .filter("held_out")
        .withColumn("training_mean", training_mean)
        .agg(
            count("*").alias("held_out_titles"),
            rmse("prediction").alias("rmse"),
            rmse("training_mean").alias("baseline_rmse"),
            *extra_metrics,
        )
    )


def _clip_score(score: Column) -> Column:
    return when(score < 0, 0.0).when(score > 100, 100.0).otherwise(score)
