import json
from decimal import Decimal

from cinestrata import tables
from cinestrata.cli import main
from cinestrata.incremental.gold import YEARLY_MART
from cinestrata.plans.export import read_documents
from cinestrata.streaming.readings import LatestReading
from tests.building import reading, make_response, write_inputs
from tests.comparing import assert_rows

FILM = {
    "series_title": "Echo",
    "released_year": "2001",
    "director": "Lee",
    "genre": "Drama",
}


def test_refresh_and_incremental_commands_update_warehouse(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "input",
        api_responses=[make_response(1, [FILM])],
        raw_media=[
            (0, {**FILM, "series_title": "Orbit"}),
            (1, {**FILM, "star1": "Gus"}),
        ],
        rank_readings=[reading(1, 0, rating="8.4")],
    )
    commands = (
        "refresh",
        "merge-responses",
        "merge-edition",
        "merge-readings",
        "stream live_chart",
    )
    for command in commands:
        assert main([*command.split(), input_dir, warehouse.root.path], spark) == 0

    rating = Decimal("8.4")
    for mart in (tables.FLAT_MART, YEARLY_MART):
        assert_rows(
            warehouse.read(mart).select("id", "title", "star", "user_rating"),
            [(1, "Echo", "Gus", rating), (2, "Orbit", None, None)],
        )
    assert_rows(warehouse.read(tables.DIRECTOR_METRICS), [(1, None, rating, None)])
    chart_df = warehouse.read(LatestReading.table)
    assert_rows(chart_df.select("media_id", "user_rating"), [(1, rating)])


def test_streamed_responses_are_merged_and_can_be_queried(
    spark, warehouse, tmp_path, capsys
):
    input_dir = write_inputs(
        tmp_path / "input", api_responses=[make_response(1, [FILM])]
    )
    root = warehouse.root.path
    for command in (
        ["reset-silver", root],
        ["stream", "streamed_records", input_dir, root],
        ["merge-streamed", root],
        ["sql", root, "SELECT title, genre FROM gold.media_flat_mart"],
    ):
        assert main(command, spark) == 0
    assert "Echo|Drama" in capsys.readouterr().out


def test_json_files_are_loaded_repaired_and_exported(spark, warehouse, tmp_path):
    payloads = [
        {"Series_Title": title, "Released_Year": 2001, "Score": score, "Star1": star}
        for title, score, star in [
            ("Twin", 7.5, "Ann"),
            ("Twin", 8, "Bob"),
            ("Dud", 0.5, "Cy"),
        ]
    ]
    json_dir = tmp_path / "saved"
    root = warehouse.root.path
    output_dir = str(tmp_path / "output")
    json_dir.mkdir()
    (json_dir / "page.json").write_text(json.dumps({"result": payloads}))

    options = "--json-files --renamed-key User_Rating Score --rating-range 1 11".split()
    assert main(["refresh", str(json_dir), root, *options], spark) == 0
    for command in (
        ["repair-silver", root],
        ["export", root, output_dir],
        ["reset-silver", root],
    ):
        assert main(command, spark) == 0

    documents_df = read_documents(spark, output_dir).select(
        "title", "user_rating", "stars"
    )
    assert_rows(documents_df, [("Twin", Decimal("7.5"), ["Ann", "Bob"])])
    assert warehouse.read(tables.MEDIA).isEmpty()


def test_rejected_data_returns_nonzero_exit_code(spark, warehouse, awkward_dir, caplog):
    assert main(["refresh", "--strict", awkward_dir, warehouse.root.path], spark) == 1
    assert "bad_responses" in caplog.text


def test_queries_are_listed_and_saved(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "first_records" in capsys.readouterr().out
    output_dir = str(tmp_path / "result")
    assert (
        main(["query", "first_records", awkward_dir, "--output", output_dir], spark)
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 3
