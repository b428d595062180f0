from math import exp, lgamma

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from cinestrata.models import inference, themes
from cinestrata.models.store import ModelStore

exp_digamma = np.vectorize(lambda x: exp((lgamma(x + 1e-5) - lgamma(x - 1e-5)) / 2e-5))


def test_batch_inference_matches_per_document_inference():
    rng = np.random.default_rng(5)
    weights = 0.25 + rng.gamma(0.2, 50, (4, 30))
    reference_likelihoods = exp_digamma(weights) / exp_digamma(
        weights.sum(axis=1, keepdims=True)
    )
    term_indices = [rng.choice(30, title % 7, replace=False) for title in range(21)]
    term_counts = [
        rng.integers(1, 4, len(indices)).astype(float) for indices in term_indices
    ]
    expected_shares = []
    expected_totals = np.zeros(weights.shape)
    for indices, counts in zip(term_indices, term_counts):
        doc_topic_weights = np.ones(4)
        for _ in range(300):
            topic_term_counts = (
                reference_likelihoods[:, indices]
                * exp_digamma(doc_topic_weights)[:, None]
            )
            topic_term_counts *= counts / topic_term_counts.sum(axis=0)
            doc_topic_weights = 0.25 + topic_term_counts.sum(axis=1)
        expected_shares.append(doc_topic_weights / doc_topic_weights.sum())
        expected_totals[:, indices] += topic_term_counts

    batch = pa.record_batch(
        {"id": range(21), "indices": term_indices, "values": term_counts}
    )
    batches = [batch.take(np.arange(21 * 200) % 21)] * 10
    likelihoods = inference.compute_word_likelihoods(weights)
    actual = pa.Table.from_batches(
        inference.shares(likelihoods, iter(batches))
    ).to_pydict()
    assert len(actual["id"]) == 21 * 2000
    assert (
        np.abs(
            np.array(actual["shares"]) - np.array(expected_shares)[actual["id"]]
        ).max()
        < 0.01
    )
    (actual_totals,) = inference.expected_counts(likelihoods, iter(batches))
    assert np.array(actual_totals["weights"].to_pylist()) / 2000 == pytest.approx(
        expected_totals, abs=0.03
    )


def test_saved_topic_weights_account_for_all_tokens(spark):
    media_df = spark.range(3000, numPartitions=3).withColumn(
        "overview", lit("A ship, a ship sank")
    )
    store = ModelStore.temporary(spark)
    assert (
        themes.compute_topic_distributions(
            media_df, store, themes=2, passes=3, buckets=8
        ).count()
        == 6000
    )
    weights_df = store.load_table("theme_weights").select(
        explode("weights").alias("weight")
    )
    assert weights_df.agg(F.sum("weight")).first()[0] == pytest.approx(
        9000 + 8, rel=1e-3
    )
