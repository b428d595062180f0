"""Topic modelling of title overviews with latent Dirichlet allocation (LDA).

Each training pass reads all titles and uses the term counts of all words except stop words.
Feature hashing keeps the model size fixed even though the vocabulary is unbounded.
Each task infers the topic distributions of its titles, so only model-sized aggregates are shuffled.
Based on Hoffman, Blei and Bach, "Online learning for latent Dirichlet allocation" (2010).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    unwrap_udt,
)

from cinestrata.functions.text import words
from cinestrata.models import inference
from cinestrata.models.store import ModelStore
from cinestrata.operators.selection import last_per_group
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.scratch import materialise

cloudpickle.register_pickle_by_value(inference)

WORD_BUCKETS = 1 << 14
LABEL_WORDS = 6
# The learning rate for pass n is (LEARNING_OFFSET + n) ** -LEARNING_DECAY.
LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.51

TOPIC_DISTRIBUTION_COLUMNS = "id bigint, theme int, share double, theme_words string"
WEIGHT_COLUMNS = "theme int, weights array<double>"


def compute_topic_distributions(
    media: DataFrame,
    store: ModelStore,
    themes: int = 16,
    passes: int = 12,
    buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Return one row per title and topic, with the topic's ``share`` of the overview and top words.

    A title's shares sum to 1 and are uniform if its overview has no tokens after stop word removal.
    The result is empty if no overview has any. The model is saved as the ``theme_weights`` table.
    """
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=buckets)
    # Rebalance because inference is expensive per title and each pass waits for its slowest task.
    overviews = media.select("id", "overview").hint("rebalance")
    titles = materialise(hashing_tf.transform(tokenize_overviews(overviews)))
    if titles.filter(size("words") > 0).isEmpty():
        return create_small_dataframe(
            media.sparkSession, [], TOPIC_DISTRIBUTION_COLUMNS
        )

    features = unwrap_udt("features")
    term_counts = titles.select(
        "id", *(features[field].alias(field) for field in ("indices", "values"))
    )
    # With maxIter=0, LDA only reads the feature count from one title and initialises random weights.
    initial_weights = (
        LDA(k=themes, maxIter=0, seed=1).fit(titles.limit(1)).topicsMatrix().toArray().T
    )
    weights = _fit(term_counts.drop("id"), initial_weights, passes)
    weights_df = create_small_dataframe(
        media.sparkSession, enumerate(weights.tolist()), WEIGHT_COLUMNS
    )
    store.save_table("theme_weights", weights_df)
    labels = store.save_table("themes", _label_topics(weights, hashing_tf, titles))

    infer = partial(inference.shares, inference.compute_word_likelihoods(weights))
    return (
        term_counts.mapInArrow(
            infer, f"id {dict(term_counts.dtypes)['id']}, shares array<double>"
        )
        .select("id", posexplode("shares").alias("theme", "share"))
        .join(labels, "theme")
        .select("id", "theme", "share", "theme_words")
    )


def tokenize_overviews(media: DataFrame) -> DataFrame:
    """Return each title's ``id`` and overview ``words``, removing stop words but not duplicates."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = F.filter(words("overview"), lambda word: ~word.isin(stop_words))
    return media.select("id", tokens.alias("words"))


def _fit(
    term_counts: DataFrame, initial_weights: np.ndarray, passes: int
) -> np.ndarray:
    """Estimate the Dirichlet parameters of each topic's distribution over the hash buckets."""
    weights = initial_weights.copy()
    for iteration in range(1, passes + 1):
        infer = partial(
            inference.expected_counts, inference.compute_word_likelihoods(weights)
        )
        partial_sums = term_counts.mapInArrow(infer, WEIGHT_COLUMNS)
        totals = (
            partial_sums.groupBy("theme")
            .applyInArrow(inference.add_up, WEIGHT_COLUMNS)
            .toArrow()
        )
        target = np.stack(totals.sort_by("theme")["weights"].to_numpy()) + 1 / len(
            weights
        )
        weights += (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY * (target - weights)
    return weights


def _label_topics(
    weights: np.ndarray, hashing_tf: HashingTF, titles: DataFrame
) -> DataFrame:
    """Label each topic with the most frequent word in each of its highest-weighted buckets."""
    word_counts = titles.select(explode("words").alias("word")).groupBy("word").count()
    hashed = hashing_tf.transform(word_counts.withColumn("words", array("word")))
    bucket = unwrap_udt("features")["indices"][0].alias("bucket")
    bucket_words = last_per_group(
        hashed.select(bucket, "count", "word"), ["bucket"], ["count", "word"]
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    top_buckets = enumerate(
        np.argsort(-weights, kind="stable")[:, :LABEL_WORDS].tolist()
    )
    return (
        create_small_dataframe(
            titles.sparkSession, top_buckets, "theme int, buckets array<int>"
        )
        .select("theme", posexplode("buckets").alias("place", "bucket"))
        .join(bucket_words, "bucket", "left")
        .groupBy("theme")
        .agg(array_join(sorted_words, ", ").alias("theme_words"))
    )
