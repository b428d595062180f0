"""Classifiers that predict missing certificates and genres."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    floor,
    lit,
    log,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
)

from cinestrata.functions.text import words
from cinestrata.models.features import (
    build_title_features,
    build_feature_stages,
    is_held_out,
)
from cinestrata.models.store import ModelStore
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog

SMOOTHING = 0.5

# Sentinel token added to every title, so its counts per genre give the class priors.
_PRIOR_TOKEN = ""
# Fixed-point scale for log probabilities. Integer sums do not depend on summation order.
_UNITS_PER_NAT = 1_000_000


def suggest_certificates(
    catalog: Catalog,
    store: ModelStore,
    *,
    train: bool = True,
    max_iterations: int = 100,
) -> DataFrame:
    """Predict each title's most likely certificate and its probability with logistic regression.

    Both are null if the training set is empty. If ``train`` is false, the model already in the
    store is used.
    """
    certificate_ids = catalog.certificates.select(col("id").alias("known_id"))
    features = build_title_features(catalog, "certificate_id")
    titles = materialise(
        features.join(
            certificate_ids, features.certificate_id == certificate_ids.known_id, "left"
        )
    )
    labelled = filter_not_null(titles, "known_id").withColumnRenamed(
        "known_id", "class_id"
    )
    training = labelled.filter(~col("held_out"))
    if train and training.isEmpty():
        scored = titles
        predicted_class = lit(None)
        confidence = lit(None)
    else:
        if train:
            _fit_certificate_model(training, store, max_iterations)
        scored = store.load_model(PipelineModel).transform(titles)
        predicted_class = col("class")
        confidence = array_max(vector_to_array("probability"))
    output_columns = {
        "predicted_id": predicted_class.cast("long"),
        "confidence": confidence.cast("double"),
    }
    scored = scored.withColumns(output_columns)
    predictions = materialise(
        scored.select("id", "held_out", "known_id", *output_columns)
    )
    store.report(_evaluate_accuracy(predictions, labelled))
    return predictions


def suggest_genres(
    catalog: Catalog, store: ModelStore, *, train: bool = True
) -> DataFrame:
    """Predict a genre for each title with an overview, using naive Bayes on its distinct words.

    The model is a table with one row per training word (no frequency cutoff), applied with a join.
    """
    links = (
        catalog.known_links("genre")
        .select("media_id", "genre_id")
        .toDF("id", "class_id")
    )
    genre_counts = links.groupBy("id").agg(count("*").cast("int").alias("known_genres"))
    tokens = array_union(words("overview"), array(lit(_PRIOR_TOKEN)))
    titles = materialise(
        catalog.media.filter(col("overview") != "")
        .select("id", is_held_out().alias("held_out"), tokens.alias("words"))
        .join(genre_counts, "id", "left")
        .fillna({"known_genres": 0})
    )
    labelled = titles.join(links, "id")
    if train:
        store.save_table(
            "word_weights", _fit_word_weights(labelled.filter(~col("held_out")))
        )
    predicted_classes = _predict_classes(titles, store.load_table("word_weights"))
    predictions = materialise(
        titles.drop("words").join(predicted_classes, "id", "left")
    )
    store.report(_evaluate_accuracy(predictions, labelled))
    return predictions.withColumnRenamed("predicted_id", "predicted_genre_id")


def _fit_certificate_model(
    training: DataFrame, store: ModelStore, max_iterations: int
) -> None:
    indexer = StringIndexer(inputCol="class_id", outputCol="label").fit(training)
    classifier = LogisticRegression(
        family="multinomial", regParam=0.01, tol=1e-4, maxIter=max_iterations
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="class", labels=indexer.labels
    )
    model = Pipeline(stages=[*build_feature_stages(), classifier, label_decoder]).fit(
        indexer.transform(training)
    )
    store.report_fit(model.stages[-2].summary.totalIterations, max_iterations)
    store.save_model(model)


def _fit_word_weights(training: DataFrame) -> DataFrame:
    """Return each ``word`` with ``weights``, a map from class to the word's log probability."""
    counts = materialise(
        training.select("class_id", explode("words").alias("word"))
        .groupBy("word", "class_id")
        .count()
    )
    is_prior = col("word") == _PRIOR_TOKEN
    vocab_size = counts.select("word").distinct().count()
    smoothed_total = (
        F.sum(when(is_prior, 0).otherwise(col("count"))) + SMOOTHING * vocab_size
    )

    def collect_class_map(value_col: str) -> Column:
        return map_from_entries(collect_list(struct("class_id", value_col)))

    def compute_weight(class_id: Column, class_total: Column) -> Column:
        smoothed_count = coalesce(try_element_at("seen", class_id), lit(0)) + SMOOTHING
        return floor(
            log(smoothed_count / when(is_prior, 1).otherwise(class_total))
            * _UNITS_PER_NAT
        )

    class_totals = (
        counts.groupBy("class_id")
        .agg(smoothed_total.alias("size"))
        .agg(collect_class_map("size"))
    )
    return (
        counts.groupBy("word")
        .agg(collect_class_map("count").alias("seen"))
        .withColumn("sizes", class_totals.scalar())
        .select("word", transform_values("sizes", compute_weight).alias("weights"))
    )


def _predict_classes(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Return the class with the highest total weight per ``id``, breaking ties by lowest class id.

    A title's class scores are aggregated in one row, so a task holds one aggregation entry per
    title rather than per title and class.
    """
    sorted_entries = sort_array(map_entries("weights"))
    first_row = model.select(sorted_entries["key"]).first()
    classes = first_row[0] if first_row else [None]
    class_scores = array(*(F.sum(col("weights")[i]) for i in range(len(classes))))
    best_position = array_position("sums", array_max("sums")).cast("int")
    return (
        titles.select("id", explode("words").alias("word"))
        .join(model.select("word", sorted_entries["value"].alias("weights")), "word")
        .groupBy("id")
        .agg(class_scores.alias("sums"))
        .select(
            "id",
            element_at(lit(classes), best_position).cast("long").alias("predicted_id"),
        )
    )


def _evaluate_accuracy(predictions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute held-out accuracy for the model and a majority-class baseline.

    A prediction is correct if it matches any of the title's classes.
    """
    class_counts = labelled.filter(~col("held_out")).groupBy("class_id").count()
    majority_class = (
        class_counts.orderBy(desc("count"), "class_id").limit(1).select("class_id")
    )
    outcomes = (
        labelled.filter("held_out")
        .select("id", "class_id", majority_class.scalar().alias("commonest_id"))
        .join(predictions, "id")
        .groupBy("id")
        .agg(
            bool_or(col("class_id") == col("predicted_id")).alias("right"),
            bool_or(col("class_id") == col("commonest_id")).alias("baseline_right"),
        )
    )
    return outcomes.agg(
        count("*").alias("held_out_titles"),
        avg(col("right").cast("int")).alias("accuracy"),
        avg(col("baseline_right").cast("int")).alias("baseline_accuracy"),
    )
