"""Test holdout performance on realistic titles and output validity on edge-case and empty tables."""

from collections import Counter, defaultdict
from decimal import Decimal
from math import sqrt
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinestrata import tables
from cinestrata.models import casting, classification, queries, regression, themes
from cinestrata.models.features import (
    build_title_features,
    build_feature_stages,
    is_held_out,
)
from cinestrata.models.store import ModelStore
from cinestrata.reports.sql import GENRE_TITLES
from cinestrata.sources.inputs import Inputs
from tests.building import write_inputs
from tests.comparing import assert_rows, run_subtests, rows, run_sql, fetch_sql_rows
from tests.needs import link_required_tables


class GroundTruth:
    """Reference data for validating predictions. Quality thresholds apply only to large datasets."""

    def __init__(self, data_dir):
        self.media = (
            run_sql("FROM stored_media ORDER BY id", data_dir)
            .to_pandas()
            .set_index("id")
        )
        self.is_large = len(self.media) >= 1000
        self.genres = defaultdict(set)
        genres_sql = f"WITH {GENRE_TITLES} SELECT id, genre_id FROM shelved"
        for title, genre in fetch_sql_rows(genres_sql, data_dir):
            self.genres[title].add(genre)
        credits_sql = """
        SELECT id, director_id, star_id FROM stored_media JOIN stored_media_stars ON media_id = id
        WHERE director_id IS NOT NULL
        """
        self.credits = fetch_sql_rows(credits_sql, data_dir)


def error_ratio(result, label_col, prediction_col):
    held_out = result[result.held_out].dropna(subset=label_col)
    baseline_errors = held_out[label_col] - result[~result.held_out][label_col].mean()
    return np.sqrt(
        ((held_out[label_col] - held_out[prediction_col]) ** 2).mean()
        / (baseline_errors**2).mean()
    )


def check_gross(result, truth):
    assert sorted(result.id) == list(truth.media.index)
    assert np.isfinite(result.predicted_log_gross).all()
    assert result.log_gross.count() == (truth.media.gross_revenue_usd > 0).sum()
    if truth.is_large:
        assert error_ratio(result, "log_gross", "predicted_log_gross") <= 0.7


def check_meta_score(result, truth):
    assert sorted(result.id) == list(truth.media.index)
    assert result.eval("0 <= low_score <= predicted_score <= high_score <= 100").all()
    if truth.is_large:
        held_out = result[result.held_out].dropna(subset="meta_score")
        assert error_ratio(result, "meta_score", "predicted_score") <= 0.65
        assert (
            0.85
            <= held_out.eval("low_score <= meta_score <= high_score").mean()
            <= 0.95
        )


def check_certificates(result, truth):
    train_labels = result[~result.held_out].known_id.dropna()
    assert sorted(result.id) == list(truth.media.index)
    assert (
        result.predicted_id.isin(train_labels).all()
        and result.confidence.between(0, 1).all()
    )
    if truth.is_large:
        held_out = result[result.held_out].dropna(subset="known_id")
        baseline_accuracy = (held_out.known_id == train_labels.mode()[0]).mean()
        assert (
            held_out.known_id == held_out.predicted_id
        ).mean() >= baseline_accuracy + 0.15


def check_genres(result, truth):
    train_counts = Counter(
        genre for title in result.id if title % 5 for genre in truth.genres[title]
    )
    assert sorted(result.id) == list(
        truth.media.index[truth.media.overview.fillna("") != ""]
    )
    assert list(result.known_genres) == [
        len(truth.genres[title]) for title in result.id
    ]
    assert result.predicted_genre_id.isin(train_counts).all()
    if truth.is_large:
        held_out = result[result.held_out & (result.known_genres > 0)]
        predictions = zip(held_out.id, held_out.predicted_genre_id)
        accuracy = np.mean(
            [genre in truth.genres[title] for title, genre in predictions]
        )
        top_genre = train_counts.most_common(1)[0][0]
        assert (
            accuracy
            >= np.mean([top_genre in truth.genres[title] for title in held_out.id])
            + 0.3
        )


def check_segments(result, truth):
    media = truth.media.dropna(subset=["released_year", "user_rating"])
    media = media[(media.runtime_minutes > 0) & (media.no_of_votes > 0)]
    result = result.sort_values("id")
    assert list(result.id) == list(media.index)
    if result.empty:
        return
    log_features = np.log(media[["runtime_minutes", "no_of_votes"]])
    features = np.column_stack(
        [media.released_year, media.user_rating, log_features]
    ).astype(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = (
        pd.DataFrame(features).groupby(result.segment.to_numpy()).mean().to_numpy()
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(result.segment.unique()) == list(range(8))
    assert list(result.distance) == pytest.approx(
        distances[range(len(features)), result.segment]
    )
    if truth.is_large:
        assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
        assert (result.distance**2).mean() <= 1.6


def check_themes(result, truth):
    totals = result.groupby("id").share.sum()
    assert list(totals) == pytest.approx([1] * len(totals))
    if truth.is_large:
        assert list(totals.index) == list(truth.media.index)
        # Genres are not a model input, so topics that separate them were learned from the text.
        dominant_topics = result.sort_values("share").groupby("id").theme.last()
        genres_by_topic = defaultdict(Counter)
        for title, topic in dominant_topics.items():
            genres_by_topic[topic].update(truth.genres[title])
        match_count = sum(
            max(counts.values(), default=0) for counts in genres_by_topic.values()
        )
        assert match_count >= max(
            sum(genres_by_topic.values(), Counter()).values()
        ) + 0.1 * len(dominant_topics)


def check_casting(result, truth):
    known_stars = defaultdict(set)
    held_out = set()
    popularity = Counter()
    for title, director, star in truth.credits:
        if title % 5:
            known_stars[director].add(star)
            popularity[star] += 1
        else:
            held_out.add((director, star))
    ranked_stars = sorted(popularity, key=lambda star: (-popularity[star], star))
    assert set(result.director_id) == {
        director
        for director in known_stars
        if len(known_stars[director]) < len(ranked_stars)
    }
    baseline = set()
    for director, recommendations in result.sort_values("place").groupby("director_id"):
        eligible = [star for star in ranked_stars if star not in known_stars[director]]
        assert list(recommendations.place) == list(range(1, min(10, len(eligible)) + 1))
        assert recommendations.star_id.is_unique and set(
            recommendations.star_id
        ) <= set(eligible)
        assert (
            recommendations.score.is_monotonic_decreasing
            and np.isfinite(recommendations.score).all()
        )
        baseline.update((director, star) for star in eligible[:10])
    if truth.is_large:
        hits = held_out.intersection(zip(result.director_id, result.star_id))
        assert len(hits) >= 4 * len(held_out & baseline)


CHECKS = {
    queries.certificate_model: check_certificates,
    queries.casting_recommendations: check_casting,
    queries.overview_topics: check_themes,
    queries.gross_model: check_gross,
    queries.meta_score_model: check_meta_score,
    queries.genre_from_overview: check_genres,
    queries.title_segments: check_segments,
}


@pytest.mark.parametrize("given", ["sample_dir", "awkward_dir", "empty_dir"])
def test_models(spark, request, subtests, tmp_path, given):
    data_dir = request.getfixturevalue(given)
    truth = GroundTruth(data_dir)

    def check(query):
        result = query(spark, link_required_tables(query, data_dir, tmp_path))
        CHECKS[query](result.toArrow().to_pandas(), truth)

    run_subtests(subtests, CHECKS, check)


def test_held_out_labels_do_not_leak_into_predictions(
    spark, subtests, small_sample_dir
):
    catalog = Inputs(spark, small_sample_dir).catalog
    label_specs = {
        regression.predict_gross: (tables.MEDIA, "gross_revenue_usd", "log_gross"),
        regression.predict_meta_score: (tables.MEDIA, "meta_score", "meta_score"),
        classification.suggest_certificates: (
            tables.MEDIA,
            "certificate_id",
            "known_id",
        ),
        classification.suggest_genres: (
            tables.MEDIA_GENRES,
            "genre_id",
            "known_genres",
        ),
        casting.recommend_stars: (tables.MEDIA_STARS, "star_id", ""),
    }

    def check(model):
        table, label_col, output_label_col = label_specs[model]
        shifted_label = col(label_col) + is_held_out(table.primary_key[0]).cast("int")
        modified_catalog = catalog.replacing(
            {table: catalog[table].withColumn(label_col, shifted_label)}
        )
        store = ModelStore.temporary(spark)
        expected = rows(model(catalog, store).drop(output_label_col))
        assert any(
            name.startswith("baseline") for name in store.load_table("report").columns
        )
        assert_rows(model(modified_catalog, store).drop(output_label_col), expected)

    run_subtests(subtests, label_specs, check)


def test_saved_model_scores_another_catalog(spark, small_sample_dir, awkward_dir):
    store = ModelStore.temporary(spark)
    catalog = Inputs(spark, small_sample_dir).catalog
    expected = rows(regression.predict_gross(catalog, store))
    predictions_df = regression.predict_gross(
        Inputs(spark, awkward_dir).catalog, store, train=False
    )
    check_gross(predictions_df.toArrow().to_pandas(), GroundTruth(awkward_dir))
    assert_rows(regression.predict_gross(catalog, store, train=False), expected)


@pytest.mark.parametrize("title_id", [1, 5], ids=["trains", "is held out"])
def test_models_handle_single_title(spark, subtests, tmp_path, title_id):
    data_dir = write_inputs(
        tmp_path,
        stored_media=[
            (title_id, 1, "Echo", 2001, "p", 3, 90, Decimal(7), "A ship", 74, 1, 60, 1)
        ],
        stored_certificates=[(3, "U")],
        stored_genres=[(4, "Drama")],
        stored_media_genres=[(title_id, 4)],
        stored_media_stars=[(title_id, 1)],
    )
    held_out = title_id == 5

    def build_expected(label, *predictions):
        return [
            (
                title_id,
                held_out,
                label,
                *(None if held_out else value for value in predictions),
            )
        ]

    expected = {
        queries.gross_model: build_expected(0.0, 0.0),
        queries.meta_score_model: build_expected(74, 74.0, 74.0, 74.0),
        queries.certificate_model: build_expected(3, 3, 1.0),
        queries.genre_from_overview: build_expected(1, 4),
        queries.title_segments: [(title_id, 0, 0.0)],
        queries.casting_recommendations: [],
    }
    run_subtests(
        subtests,
        expected,
        lambda query: assert_rows(query(spark, data_dir), expected[query]),
    )
    topics_by_title = queries.overview_topics(spark, data_dir).groupBy("id")
    assert_rows(
        topics_by_title.agg(F.sum("share"), F.max("theme_words")),
        [(title_id, 1.0, "ship")],
    )


def test_recommendations_match_brute_force(spark, tmp_path):
    rng = Random(4)
    stars = range(150)
    weights = [1 / (star + 1) for star in range(150)]
    directors = {
        title: rng.choice([0, *range(40)]) for title in range(200) if title % 5
    }
    cast_sizes = {title: rng.choice([3, 3, 4, 90]) for title in directors}
    casts = {
        title: set(rng.choices(stars, weights, k=size))
        for title, size in cast_sizes.items()
    }
    data_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": title, "director_id": director}
            for title, director in directors.items()
        ],
        stored_media_stars=[
            (title, star) for title, cast in casts.items() for star in cast
        ],
    )
    popularity = Counter(star for cast in casts.values() for star in cast)
    expected = []
    for director in set(directors.values()):
        collaborations = Counter(
            s for title in casts if directors[title] == director for s in casts[title]
        )
        scores = {
            star: -1 / count
            for star, count in popularity.items()
            if star not in collaborations
        }
        for cast in casts.values():
            if affinity := max(
                collaborations[star] / sqrt(popularity[star]) for star in cast
            ):
                for star in cast - collaborations.keys():
                    scores[star] = max(scores[star], affinity * sqrt(popularity[star]))
        top_stars = sorted(scores, key=lambda star: (-scores[star], star))[:10]
        expected += [
            (director, rank, star, scores[star])
            for rank, star in enumerate(top_stars, 1)
        ]
    assert_rows(queries.casting_recommendations(spark, data_dir), expected)


def test_recommends_costars_regardless_of_cast_size(spark, tmp_path):
    media, media_stars = [], []
    for size in (64, 65, 5000):
        base_id = size * 10_000
        media += [
            {"id": base_id + 1, "director_id": size},
            {"id": base_id + 2, "director_id": -size},
        ]
        media_stars += [
            (base_id + 1, base_id),
            *((base_id + 2, base_id + offset) for offset in range(size)),
        ]
    data_dir = write_inputs(
        tmp_path, stored_media=media, stored_media_stars=media_stars
    )
    result = (
        queries.casting_recommendations(spark, data_dir)
        .where("score > 0")
        .drop("score")
    )
    ranks = range(1, 11)
    assert_rows(
        result,
        (
            (size, rank, size * 10_000 + rank)
            for size in (64, 65, 5000)
            for rank in ranks
        ),
    )


def test_learns_rare_genre_from_rare_terms(spark, tmp_path):
    rare_overview = "zeppelin ballast mooring airship gondola helium"
    drama_titles = [
        {"id": title, "overview": "a family drama"} for title in range(10, 5010)
    ]
    data_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": 1, "overview": rare_overview},
            {"id": 5, "overview": rare_overview.upper()},
            *drama_titles,
        ],
        stored_genres=[(1, "Drama"), (2, "Aviation")],
        stored_media_genres=[(1, 2), *((title["id"], 1) for title in drama_titles)],
    )
    result = queries.genre_from_overview(spark, data_dir)
    assert_rows(result.where("predicted_genre_id = 2").select("id"), [(1,), (5,)])


def test_feature_vocabulary_includes_all_tags(spark, tmp_path):
    media_genres = [(1, genre) for genre in range(600)]
    data_dir = write_inputs(
        tmp_path, stored_media=[{"id": 1}], stored_media_genres=media_genres
    )
    features_df = build_title_features(Inputs(spark, data_dir).catalog, "meta_score")
    assert len(build_feature_stages()[0].fit(features_df).vocabulary) == 602


def test_tokenize_overviews_preserves_repeated_words(spark):
    media_df = spark.range(1).withColumn(
        "overview", lit("The ship and the other Ship sank")
    )
    assert_rows(themes.tokenize_overviews(media_df), [(0, ["ship", "ship", "sank"])])


def test_reports_non_convergence_at_max_iterations(spark, small_sample_dir):
    store = ModelStore.temporary(spark)
    catalog = Inputs(spark, small_sample_dir).catalog
    classification.suggest_certificates(catalog, store, max_iterations=2)
    assert_rows(store.load_table("fit"), [(2, False)])
