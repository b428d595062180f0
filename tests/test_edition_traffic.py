from cinestrata import tables
from cinestrata.incremental import editions
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from tests.building import write_inputs
from tests.comparing import assert_rows
from tests.traffic import measure_shuffles, create_no_broadcast_session


def test_merge_edition_shuffles_overviews_once(spark, tmp_path):
    film = {
        "released_year": "2001",
        "director": "Kim",
        "genre": "Drama",
        "overview": "x" * 20_000,
    }
    input_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": i, "title": str(i), "released_year": 2001} for i in range(50)
        ],
        raw_media=[(i, {"series_title": str(i), **film}) for i in range(100)],
    )
    inputs = Inputs(create_no_broadcast_session(spark), input_dir)
    warehouse = Warehouse.copy_of(inputs.spark, inputs.catalog, tables.SILVER_TABLES)
    metrics = measure_shuffles(
        lambda: editions.merge_edition(warehouse, inputs.records)
    )
    assert_rows(warehouse.read(tables.MEDIA_GENRES), ((i, 1) for i in range(100)))
    assert sum(metrics.sizes) < 1.5 * 100 * 20_000
