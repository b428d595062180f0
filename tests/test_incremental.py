import pytest
from pyspark.sql.functions import col, when

from cinestrata import tables
from cinestrata.incremental import editions, readings, repair, sql
from cinestrata.incremental import gold as updates
from cinestrata.plans import gold, silver
from cinestrata.runtime.actions import map_concurrently
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from tests.building import write_inputs
from tests.comparing import assert_rows, rows, fetch_sql_rows


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_merge_edition_is_idempotent(spark, inputs):
    warehouse = Warehouse.copy_of(spark, inputs.catalog, tables.SILVER_TABLES)

    def merge_and_collect():
        editions.merge_edition(warehouse, inputs.records)
        return map_concurrently(
            spark, tables.SILVER_TABLES, lambda table: rows(warehouse.read(table))
        )

    first_result = merge_and_collect()
    assert set(rows(inputs.catalog.stars)) < set(first_result[tables.STARS])
    assert merge_and_collect() == first_result


def test_new_dimension_row_does_not_reuse_dangling_foreign_key(spark, tmp_path):
    new_film = {"series_title": "New", "released_year": "2001", "director": "Kim"}
    input_dir = write_inputs(
        tmp_path,
        stored_media=[{"id": 1, "director_id": 2}],
        stored_directors=[(1, "Dee")],
        raw_media=[
            (0, new_film),
            (1, {"series_title": "No year"}),
            (2, {**new_film, "gross": ""}),
        ],
    )
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse.copy_of(spark, inputs.catalog, tables.SILVER_TABLES)
    editions.upsert_fact(warehouse, inputs.records)
    assert_rows(warehouse.read(tables.DIRECTORS), [(1, "Dee"), (3, "Kim")])
    assert_rows(
        warehouse.read(tables.MEDIA).select("id", "director_id"), [(1, 2), (2, 3)]
    )
    assert_rows(
        warehouse.quarantined(silver.REFUSED_RECORDS),
        [(1, "released_year", None, "missing"), (2, "gross", "", "junk")],
    )


def test_repair_deduplicates_films_and_clears_dangling_keys(spark, tmp_path):
    film = {"title": "Twin", "released_year": 2013}
    input_dir = write_inputs(
        tmp_path,
        stored_media=[
            {"id": 1, "director_id": 9, **film},
            {"id": 2, **film},
            {"id": 3},
            {"id": 4},
        ],
        stored_stars=[(1, "Ann"), (2, "Bob")],
        stored_media_stars=[(1, 1), (2, 1), (2, 2), (3, 9), (9, 1)],
    )
    warehouse = Warehouse.copy_of(
        spark, Inputs(spark, input_dir).catalog, tables.SILVER_TABLES
    )
    repair.repair_silver(warehouse)
    media_df = warehouse.read(tables.MEDIA)
    assert_rows(media_df.select("id", "director_id"), [(1, None), (3, None), (4, None)])
    assert_rows(warehouse.read(tables.MEDIA_STARS), [(1, 1), (1, 2)])
    assert_rows(
        warehouse.quarantined(repair.MERGED_DUPLICATES).select("id", "kept_id"),
        [(2, 1)],
    )
    assert warehouse.quarantined(repair.DANGLING_KEYS).count() == 3


def test_merge_readings_is_order_independent_and_idempotent(spark, inputs, awkward_dir):
    warehouse = Warehouse.copy_of(spark, inputs.catalog, [tables.MEDIA])
    for load_filter in ("load_id > 4", "load_id < 3", "load_id BETWEEN 2 AND 6"):
        readings.merge_readings(warehouse, inputs.readings.filter(load_filter))

    media_df = warehouse.read(tables.MEDIA)
    expected = fetch_sql_rows(sql.READINGS_MERGE, awkward_dir)
    assert_rows(
        media_df.select("id", *tables.READING_VALUES), (row[:4] for row in expected)
    )
    assert warehouse.read(readings.APPLIED_READINGS).count() == sum(
        row[4] for row in expected
    )
    unchanged_df = inputs.catalog.media.drop(*tables.READING_VALUES)
    assert_rows(media_df.drop(*tables.READING_VALUES), rows(unchanged_df))
    reasons_df = (
        warehouse.quarantined(readings.INVALID_READINGS).select("reason").distinct()
    )
    assert_rows(reasons_df, [("no_time",), ("unknown_title",)])


def test_incremental_director_metrics_match_full_rebuild(inputs, warehouse):
    catalog = inputs.catalog
    updated_media_df = readings.with_latest_values(catalog.media, inputs.readings)
    gold.load_director_metrics(
        warehouse, catalog.replacing({tables.MEDIA: updated_media_df})
    )
    rebuilt_rows = rows(warehouse.read(tables.DIRECTOR_METRICS))

    gold.load_director_metrics(warehouse, catalog)
    assert rows(warehouse.read(tables.DIRECTOR_METRICS)) != rebuilt_rows
    changed_titles_df = readings.find_changed_titles(catalog.media, updated_media_df)
    for _ in range(2):
        updates.update_director_metrics(warehouse, updated_media_df, changed_titles_df)
        assert rows(warehouse.read(tables.DIRECTOR_METRICS)) == rebuilt_rows


def test_only_changed_year_partitions_are_rewritten(inputs, warehouse):
    catalog = inputs.catalog
    updates.load_yearly_mart(warehouse, catalog)
    files_before = set(warehouse.read(updates.YEARLY_MART).inputFiles())

    votes = when(col("released_year") != 1995, col("no_of_votes")).otherwise(123)
    new_catalog = catalog.replacing(
        {tables.MEDIA: catalog.media.withColumn("no_of_votes", votes)}
    )
    changed_titles_df = readings.find_changed_titles(catalog.media, new_catalog.media)
    updates.refresh_mart_years(warehouse, new_catalog, changed_titles_df)

    mart_df = warehouse.read(updates.YEARLY_MART)
    rewritten = {
        path.split("/")[-2] for path in files_before ^ set(mart_df.inputFiles())
    }
    assert rewritten == {
        "released_year=1995",
        "released_year=__HIVE_DEFAULT_PARTITION__",
    }
    assert_rows(mart_df, rows(gold.build_flat_mart(new_catalog)))
