from random import Random

from cinestrata.models import queries
from tests.building import write_inputs
from tests.traffic import measure_shuffles


def test_candidates_that_cannot_reach_top_k_are_pruned_before_shuffle(spark, tmp_path):
    rng = Random(6)
    media_stars = [
        (title_id, star_id)
        for title_id in range(3000)
        for star_id in rng.sample(range(800), 4)
    ]
    input_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": title_id, "director_id": title_id // 10} for title_id in range(3000)
        ],
        stored_media_stars=media_stars,
    )

    def run_recommendations():
        assert (
            queries.casting_recommendations(spark, input_dir)
            .filter("score > 0")
            .count()
            == 3000
        )

    assert max(measure_shuffles(run_recommendations).rows) < 4 * len(media_stars)
