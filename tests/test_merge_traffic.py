from cinestrata.incremental import queries
from cinestrata.runtime.scratch import materialise
from tests.building import write_inputs
from tests.comparing import assert_rows
from tests.traffic import measure_shuffles, create_no_broadcast_session


def test_fact_upsert_shuffles_overviews_once_each_for_merge_and_name_lookup(
    spark, tmp_path
):
    film = {
        "released_year": "2001",
        "director": "Kim",
        "certificate": "U",
        "overview": "x" * 9000,
    }
    input_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": i, "title": str(i), "released_year": 2001} for i in range(50, 110)
        ],
        raw_media=[(i, {"series_title": str(i), **film}) for i in range(100)],
    )

    def check_upsert():
        fact_df = materialise(
            queries.fact_upsert(create_no_broadcast_session(spark), input_dir)
        )
        expected = [("inserted", "Kim", 50), ("kept", None, 10), ("matched", "Kim", 50)]
        assert_rows(fact_df.groupBy("origin", "director").count(), expected)

    assert sum(measure_shuffles(check_upsert).sizes) < 2.5 * 100 * 9000
