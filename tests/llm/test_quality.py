"""Tests for the quality rules, quality classifier and language model."""

import math
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from cinestrata.llm import language_model, quality_classifier, quality_rules
from cinestrata.llm.corpus import flag_trusted
from tests.comparing import assert_rows
from tests.llm import brute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    junk,
    paragraph,
)


def generate_mixed_quality_corpus(
    good_in_ten: int, seed: int, size: int = 1000
) -> dict[int, str]:
    """Generate texts by ID: high quality if ``doc_id % 10 < good_in_ten``, otherwise junk."""
    rng = Random(seed)
    return {
        doc_id: (paragraph if doc_id % 10 < good_in_ten else junk)(
            rng, rng.randint(30, 120)
        )
        for doc_id in range(size)
    }


def trusted_ids(spark):
    return spark.range(10_000).filter("id % 10 < 2").toDF("doc_id")


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_trusted_rows_are_flagged_with_and_without_broadcast_join(spark, broadcast_ids):
    docs = make_documents_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    flagged_df = flag_trusted(docs, docs.filter("text <> 'c'"), broadcast_ids).drop(
        "doc_id"
    )
    assert_rows(flagged_df, [("a", True), ("b", True), ("c", False), ("d", False)])


def test_text_stats_match_brute_force_at_boundary_values(spark):
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(100)]
    repeated_passage = " ".join(unique_words[:15])
    cases = [
        *EDGE_CASE_TEXTS,
        *(" ".join(unique_words[:size]) for size in (7, 8, 9, 19, 20)),
        *(
            f"{repeated_passage} {' '.join(unique_words[15:end])} {repeated_passage}"
            for end in (84, 85)
        ),
        "a " * 8,
        "a " * 9,
        "same\nsame\n same\n \n \n\nsame\r\nsame",
        *(" ".join(rng.choices("ab", k=size)) for size in range(10, 80)),
        paragraph(rng, 50_000) * 2,
    ]
    scored_rows = quality_rules.apply_quality_rules(
        make_documents_df(spark, enumerate(cases)), [0]
    ).collect()
    assert len(scored_rows) == len(cases)
    for row in scored_rows:
        assert brute.compute_text_stats(row.text).items() <= row.asDict().items()
        assert row.kept != row.base_failed


def test_log_ratio_separates_unseen_documents_by_quality(spark):
    weights = quality_rules.fit_weights(
        make_documents_df(spark, generate_mixed_quality_corpus(7, 1)),
        trusted_ids(spark),
        bits=10,
    )
    scored_df = quality_rules.apply_quality_rules(
        make_documents_df(spark, generate_mixed_quality_corpus(7, 2)), weights
    )
    assert (
        mean(
            is_kept == (i % 10 < 7) for i, is_kept in column(scored_df, "kept").items()
        )
        > 0.98
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_log_ratio_is_averaged_over_unigrams_and_bigrams(spark):
    docs = make_documents_df(spark, {0: "a a", 5: "b b", 6: "b b", 7: "b b"})
    weights = quality_rules.fit_weights(docs, trusted_ids(spark), bits=7)
    log_ratios = column(quality_rules.apply_quality_rules(docs, weights), "log_ratio")
    assert log_ratios[0] == pytest.approx(math.log((12 + 128) / (3 + 128)), abs=1e-4)
    assert log_ratios[5] == pytest.approx(math.log(128 / (3 + 128)), abs=1e-4)


@pytest.mark.parametrize("good_in_ten", [4, 8, 10])
def test_classifier_learns_prior_and_classes_without_negative_labels(
    spark, good_in_ten
):
    # The estimator needs about 1,000 trusted rows for its error bound to fall below the tolerance.
    docs = make_documents_df(
        spark, generate_mixed_quality_corpus(good_in_ten, 1, size=6000)
    )
    model = quality_classifier.fit(docs, trusted_ids(spark))
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.1)
    held_out_df = quality_classifier.classify(
        make_documents_df(spark, generate_mixed_quality_corpus(good_in_ten, 2)), model
    )
    predictions = column(held_out_df, "predicted")
    assert (
        mean(
            predicted == (i % 10 < good_in_ten) for i, predicted in predictions.items()
        )
        > 0.98
    )


def test_classifier_scores_are_insensitive_to_warm_start_size(spark):
    docs = make_documents_df(spark, generate_mixed_quality_corpus(7, 1))
    scores = [
        column(quality_classifier.classify(docs, model), "score")
        for size in (3, 1000)
        for model in [
            quality_classifier.fit(docs, trusted_ids(spark), 0.65, warm_start_rows=size)
        ]
    ]
    assert scores[0] == pytest.approx(scores[1], abs=0.05)


def test_empty_trusted_set_rejects_no_documents(spark):
    docs = make_documents_df(spark, generate_mixed_quality_corpus(7, 1))
    empty_ids_df = trusted_ids(spark).limit(0)
    classified_df = quality_classifier.classify(
        docs, quality_classifier.fit(docs, empty_ids_df)
    )
    assert_rows(classified_df.select("score", "predicted").distinct(), [(0.5, 1)])
    assert set(quality_rules.fit_weights(docs, empty_ids_df)) == {0}


@pytest.mark.parametrize("order", [2, 4])
def test_automaton_scores_match_recursive_kneser_ney(spark, order):
    rng = Random(order)
    small_vocab_texts = (
        " ".join(rng.choices("aAbcé", k=rng.randrange(200))) for _ in range(80)
    )
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *small_vocab_texts,
                paragraph(rng, 20_000),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    input_rows = [*texts.items(), *[(13, texts[13])] * 300]
    model = brute.KneserNey([text for doc_id, text in input_rows if doc_id % 3], order)
    scored_rows = language_model.score_documents(
        make_documents_df(spark, input_rows),
        col("doc_id") % 3 != 0,
        order,
        shelf_bytes=20_000,
    ).collect()
    assert len(scored_rows) == len(input_rows)
    for row in set(scored_rows):
        expected = model.scores(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_kneser_ney_probabilities_sum_to_one_for_each_context():
    model = brute.KneserNey(["a b a b c", "b a", "", "c c c"], 3)
    vocabulary = [*model.occurrences, "unknown"]
    for context in [(model.START, model.START), ("a", "b"), ("c", "a"), ("x", "y")]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = language_model.score_documents(
        make_documents_df(spark, {1: "a b"}), lit(None)
    )
    assert_rows(scored_df, [(1, "a b", 3, 0, 0, 0.0, 0.0)])
