from cinestrata.models import queries
from tests.building import write_inputs
from tests.comparing import assert_rows
from tests.traffic import measure_shuffles


def test_scoring_does_not_shuffle_every_title_genre_pair(spark, tmp_path):
    genre_by_media = {media_id: media_id % 23 for media_id in range(1000)}
    input_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": media_id, "overview": "a" * (genre + 1)}
            for media_id, genre in genre_by_media.items()
        ],
        stored_genres=[(genre, f"Genre {genre}") for genre in range(23)],
        stored_media_genres=list(genre_by_media.items()),
    )

    def check_predictions():
        predictions_df = queries.genre_from_overview(spark, input_dir)
        assert_rows(
            predictions_df.select("id", "predicted_genre_id"), genre_by_media.items()
        )

    assert max(measure_shuffles(check_predictions).rows) <= 2 * len(genre_by_media)
