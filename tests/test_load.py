"""Test the batch load on five handwritten records with manually computed expected tables."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from cinestrata import tables
from cinestrata.plans import (
    audit,
    bronze,
    export,
    gold,
    queries,
    records,
    refresh,
    silver,
)
from cinestrata.plans.refresh import RefreshFailed, RefreshOptions
from cinestrata.runtime.actions import map_concurrently
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import ConstraintViolation, LoadRejected, Warehouse
from tests.building import MONDAY, make_response, write_inputs
from tests.comparing import assert_rows, rows

FIELDS = (
    "list_rank series_title released_year certificate runtime genre user_rating meta_score "
    "director star1 star2 star3 star4 no_of_votes gross"
).split()

PAYLOADS = [
    {
        field: value
        for field, value in zip(FIELDS, line.split("|"), strict=True)
        if value
    }
    for line in (
        "2|Alpha|1994|A|142 min|Crime, Drama, Action|9.3|80|Dee|Ann|Bob|Cy|Dot|2000|2,000,000,000",
        "1|Twin|2013|U|161 min|Drama|8.2|81|Dee|Eve|Ann|Eve||300|900,000,001",
        "3|Twin|2015||163 min|Crime, Thriller|8.2||Kim|Bob|Fay|||40|",
        "4|Orbit|PG|U||Drama, Drama|7.6|n/a|Lee|||||5|100",
        "5|Echo|2001|R|90 min|Thriller|7.7|74|Lee|Gus||||60|203",
    )
]
REJECTED_PAYLOAD = {"series_title": "Odd", "gross": "$900"}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("hand_made"),
        api_responses=[
            make_response(30, [*PAYLOADS[2:], REJECTED_PAYLOAD]),
            make_response(10, PAYLOADS[:2]),
            make_response(20, PAYLOADS, status_code=503),
        ],
        raw_media=list(enumerate([*PAYLOADS, REJECTED_PAYLOAD])),
    )
    return Inputs(spark, input_dir)


@pytest.fixture(scope="module")
def loaded(spark, inputs):
    warehouse = Warehouse.temporary(spark)
    refresh.refresh(warehouse, inputs.responses, RefreshOptions(loaded_at=MONDAY))
    return warehouse


@pytest.fixture
def copy(loaded, warehouse):
    warehouse.replace_all({table: loaded.read(table) for table in tables.ALL_TABLES})
    return warehouse


def read_table_rows(warehouse, selected_tables=tables.ALL_TABLES):
    return map_concurrently(
        warehouse.spark, selected_tables, lambda table: rows(warehouse.read(table))
    )


def fail(*_arguments, **_options):
    raise OSError("planted failure")


def test_silver_ids_are_assigned_in_first_seen_order(loaded):
    catalog = loaded.catalog()
    assert_rows(catalog.directors, enumerate(["Dee", "Kim", "Lee"], 1))
    assert_rows(catalog.certificates, enumerate("AUR", 1))
    assert_rows(catalog.genres, enumerate(["Crime", "Drama", "Action", "Thriller"], 1))
    assert_rows(
        catalog.stars, enumerate(["Ann", "Eve", "Bob", "Gus", "Fay", "Cy", "Dot"], 1)
    )
    assert_rows(
        catalog.media_genres, zip([1, 1, 1, 2, 3, 3, 4, 5], [1, 2, 3, 2, 1, 4, 2, 4])
    )
    assert_rows(
        catalog.media_stars,
        zip([1, 1, 1, 1, 2, 2, 3, 3, 5], [1, 3, 6, 7, 1, 2, 3, 5, 4]),
    )
    assert_rows(
        catalog.media.drop("poster_link", "overview"),
        [
            (1, 2, "Alpha", 1994, 1, 142, Decimal("9.3"), 80, 1, 2000, 2_000_000_000),
            (2, 1, "Twin", 2013, 2, 161, Decimal("8.2"), 81, 1, 300, 900_000_001),
            (3, 3, "Twin", 2015, None, 163, Decimal("8.2"), None, 2, 40, None),
            (4, 4, "Orbit", None, 2, None, Decimal("7.6"), None, 3, 5, 100),
            (5, 5, "Echo", 2001, 3, 90, Decimal("7.7"), 74, 3, 60, 203),
        ],
    )


def test_gold_metrics_use_documented_rounding_and_weighting(loaded):
    mart_df = loaded.read(tables.FLAT_MART)
    assert_rows(mart_df.groupBy("id").count(), enumerate([12, 2, 4, 1, 1], 1))
    assert_rows(mart_df.select("median_gross_revenue_usd").distinct(), [(2e9,)])
    assert_rows(
        loaded.read(tables.DIRECTOR_METRICS),
        [
            (1, 1_450_000_000, Decimal("8.8"), 80),
            (2, None, Decimal("8.2"), None),
            (3, 152, Decimal("7.7"), 74),
        ],
    )
    assert_rows(
        loaded.read(tables.GENRE_METRICS),
        [
            (1, "Crime", 152, 2_000_000_000, Decimal("8.7"), 80, 2040, 2),
            (2, "Drama", 152, 2_900_000_101, Decimal("8.2"), 80, 2305, 3),
            (3, "Action", 142, 2_000_000_000, Decimal("9.3"), 80, 2000, 1),
            (4, "Thriller", 126, 203, Decimal("7.9"), 74, 100, 2),
        ],
    )


def test_load_writes_audit_log_and_quarantines_invalid_input(loaded):
    assert_rows(loaded.read(tables.AUDIT_LOG), [(1, "ranking api", MONDAY, 6)])
    bad_responses_df = loaded.quarantined(bronze.BAD_RESPONSES)
    assert_rows(bad_responses_df.select("response_id", "verdict"), [(20, "http_error")])
    assert_rows(
        loaded.quarantined(silver.REFUSED_RECORDS), [(6, "gross", "$900", "junk")]
    )


def test_failed_refresh_resumes_and_rerun_only_appends_audit_row(
    inputs, loaded, warehouse, monkeypatch
):
    options = RefreshOptions(loaded_at=MONDAY)
    with monkeypatch.context() as patch, pytest.raises(RefreshFailed) as exc_info:
        patch.setattr(silver, "load_bridges", fail)
        refresh.refresh(warehouse, inputs.responses, options)
    assert [stage.outcome for stage in exc_info.value.outcomes] == ["done"] * 4 + [
        "failed"
    ]
    assert not any(warehouse.has(table) for table in tables.GOLD_TABLES)

    resumed_stages = refresh.refresh(warehouse, inputs.responses, options)
    assert [stage.outcome for stage in resumed_stages] == ["done earlier"] * 4 + [
        "done"
    ] * 4
    assert {stage.ended_at.utcoffset() for stage in resumed_stages} == {timedelta(0)}
    expected = read_table_rows(loaded)
    assert read_table_rows(warehouse) == expected

    rerun_stages = refresh.refresh(warehouse, inputs.responses, options)
    assert {stage.outcome for stage in rerun_stages} == {"done"}
    expected[tables.AUDIT_LOG].append((2, "ranking api", MONDAY, 6))
    assert read_table_rows(warehouse) == expected


def test_changed_input_restarts_refresh_and_sql_reads_latest_data(
    spark, inputs, warehouse
):
    def read_genres():
        return rows(spark.table("gold.genre_metrics"), "genre")

    first_df, last_df = (
        inputs.responses.filter(f"response_id = {response_id}")
        for response_id in (10, 30)
    )
    refresh.refresh(warehouse, last_df, RefreshOptions(stop_after="silver_dimensions"))
    assert {stage.outcome for stage in refresh.refresh(warehouse, first_df)} == {"done"}
    assert read_genres() == [("Action",), ("Crime",), ("Drama",)]

    refresh.refresh(warehouse, last_df)
    assert read_genres() == [("Crime",), ("Drama",), ("Thriller",)]
    for table in tables.ALL_TABLES:
        assert spark.table(str(table)).dtypes == warehouse.read(table).dtypes
    silver.reset(warehouse)
    assert spark.sql("SELECT * FROM silver.ranked_media").isEmpty()


def test_titles_excluded_from_metrics_are_quarantined(loaded, warehouse):
    catalog = loaded.catalog()
    incomplete_catalog = catalog.replacing(
        {
            tables.DIRECTORS: catalog.directors.filter("id < 3"),
            tables.MEDIA_GENRES: catalog.media_genres.filter("media_id > 1"),
        }
    )
    gold.load_director_metrics(warehouse, incomplete_catalog)
    gold.load_genre_metrics(warehouse, incomplete_catalog)
    assert_rows(
        warehouse.quarantined(gold.WITHOUT_DIRECTOR), [(4, "Orbit", 3), (5, "Echo", 3)]
    )
    assert_rows(warehouse.quarantined(gold.WITHOUT_GENRE), [(1, "Alpha")])
    assert_rows(
        warehouse.read(tables.DIRECTOR_METRICS).select("director_id"), [(1,), (2,)]
    )


def test_log_load_once_is_idempotent_across_retries(warehouse, monkeypatch):
    marker_path = warehouse.root / "ticket.json"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(audit, "log_load", fail)
        audit.log_load_once(warehouse, marker_path, 2**33)
    audit.log_load(warehouse, 1, source_name="another job")
    audit.log_load_once(warehouse, marker_path, 2**33)
    audit.log_load_once(warehouse, marker_path, 2**33)

    audit_df = warehouse.read(tables.AUDIT_LOG)
    assert_rows(
        audit_df.drop("loaded_at"), [(1, "another job", 1), (2, "ranking api", 2**33)]
    )
    for (loaded_at,) in rows(audit_df, "loaded_at"):
        assert abs(datetime.now(UTC) - loaded_at) < timedelta(minutes=10)


def test_strict_mode_failure_leaves_tables_unchanged(inputs, copy):
    files_before = (
        copy.read(tables.RAW_RECORDS).inputFiles(),
        copy.read(tables.MEDIA).inputFiles(),
    )
    with pytest.raises(LoadRejected, match="responses"):
        bronze.ingest(copy, inputs.responses, strict=True)
    with pytest.raises(LoadRejected, match="records"):
        silver.load_fact(copy, records.with_fact_ids(inputs.records), strict=True)
    files_after = (
        copy.read(tables.RAW_RECORDS).inputFiles(),
        copy.read(tables.MEDIA).inputFiles(),
    )
    assert files_after == files_before
    assert copy.read(tables.AUDIT_LOG).count() == 1


def test_rating_range_filters_records_before_numbering(inputs, warehouse):
    bronze.load_raw(warehouse, inputs.responses, rating_range=(7.6, 9.3))
    raw_df = warehouse.read(tables.RAW_RECORDS).select(
        "record_no", "payload.series_title"
    )
    assert_rows(raw_df, enumerate(["Twin", "Twin", "Echo"], 1))
    assert set(tables.LAYERS) <= set(warehouse.root.children())


@pytest.mark.parametrize("parent", [tables.STARS, tables.MEDIA], ids=str)
def test_bridge_load_enforces_referential_integrity(inputs, loaded, copy, parent):
    copy.replace(parent, loaded.read(parent).filter("id > 1"))
    with pytest.raises(ConstraintViolation):
        silver.load_bridges(copy, records.with_fact_ids(inputs.records))
    assert read_table_rows(copy, tables.BRIDGES.values()) == read_table_rows(
        loaded, tables.BRIDGES.values()
    )


def test_load_checked_publishes_only_stages_that_pass_validation(loaded, copy):
    catalog = loaded.catalog()
    incomplete_catalog = catalog.replacing(
        {
            tables.MEDIA: catalog.media.filter("id > 1"),
            tables.DIRECTORS: catalog.directors.filter("id < 3"),
        }
    )
    assert gold.load_checked(copy, incomplete_catalog) == [
        ("media_flat_mart", "mart", 8, 0, True),
        ("directors", "director", 2, 0, False),
        ("director_metrics", "director", 3, 1, False),
        ("genre_metrics", "genre", 3, 0, True),
    ]
    rejected_tables = [tables.GOLD_DIRECTORS, tables.DIRECTOR_METRICS]
    assert read_table_rows(copy, rejected_tables) == read_table_rows(
        loaded, rejected_tables
    )
    assert copy.read(tables.GENRE_METRICS).count() == 3


def test_reset_truncates_only_silver_tables(loaded, copy):
    silver.reset(copy)
    assert read_table_rows(copy) == {
        **read_table_rows(loaded),
        **dict.fromkeys(tables.SILVER_TABLES, []),
    }


def test_reset_preserves_table_schemas(spark, awkward_dir):
    schema_rows = rows(queries.silver_reset(spark, awkward_dir))
    assert len(schema_rows) == 25
    assert {row_count for *_, row_count in schema_rows} == {0}
    assert ("ranked_media", 8, "user_rating", "decimal(2,1)", 0) in schema_rows
    assert ("media_stars", 2, "star_id", "bigint", 0) in schema_rows


def test_export_overwrites_previous_output(spark, loaded, tmp_path):
    for _ in range(2):
        export.write_documents(loaded.catalog(), str(tmp_path))
    assert_rows(
        export.read_documents(spark, str(tmp_path))
        .filter("id > 2")
        .select("genres", "stars"),
        [
            (["Crime", "Thriller"], ["Bob", "Fay"]),
            (["Drama"], []),
            (["Thriller"], ["Gus"]),
        ],
    )
