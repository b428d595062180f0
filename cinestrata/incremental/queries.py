"""Incremental jobs exposed as queries over an input directory.

Each query runs its job on writable copies of the stored tables in a temporary warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cinestrata import tables
from cinestrata.incremental import editions, gold, readings, repair
from cinestrata.operators.keys import lookup_name
from cinestrata.plans.gold import load_director_metrics
from cinestrata.plans.refresh import get_row_counts
from cinestrata.plans.silver import FACT_DIMENSIONS
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed responses into the stored tables, preserving ids, and return the flat mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.copy_of(spark, inputs.catalog, tables.SILVER_TABLES)
    warehouse.replace(tables.AUDIT_LOG, inputs.log)
    gold.apply_responses(spark, data_dir, warehouse.root.path)
    return warehouse.read(tables.FLAT_MART)


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw records with the stored catalog to find added, dropped and changed films."""
    inputs = Inputs(spark, data_dir)
    return editions.diff_snapshot(inputs.records, inputs.catalog.media)


def dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions after merging new names from the raw records, preserving ids."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.copy_of(spark, inputs.catalog, tables.DIMENSIONS.values())
    inserts = editions.merge_dimensions(warehouse, inputs.records)
    new_members = (
        Catalog(inserts.__getitem__)
        .members()
        .drop("name")
        .withColumn("is_new", lit(True))
    )
    members = warehouse.catalog().members()
    return members.join(new_members, ["dimension", "id"], "left").fillna(
        {"is_new": False}
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records and return the fact table with foreign keys resolved to names."""
    inputs = Inputs(spark, data_dir)
    tables_to_copy = (tables.MEDIA, tables.CERTIFICATES, tables.DIRECTORS)
    warehouse = Warehouse.copy_of(spark, inputs.catalog, tables_to_copy)
    origins = editions.upsert_fact(warehouse, inputs.records)
    fact = warehouse.read(tables.MEDIA)
    # Resolve names on a narrow projection so that full rows are shuffled only by id.
    names = fact.select("id", *(f"{kind}_id" for kind in FACT_DIMENSIONS))
    for kind in FACT_DIMENSIONS:
        names = lookup_name(names, warehouse.read(tables.DIMENSIONS[kind]), kind)
    fact = fact.join(names.select("id", *FACT_DIMENSIONS), "id").join(origins, "id")
    return fact.select(
        *(name.removesuffix("_id") for name in tables.MEDIA.schema.names), "origin"
    )


def star_bridge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the star bridge table with the raw records and return the inserts and deletes."""
    return _bridge_sync(Inputs(spark, data_dir), "star")


def genre_bridge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the genre bridge table with the raw records and return the inserts and deletes."""
    return _bridge_sync(Inputs(spark, data_dir), "genre")


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact and bridge row counts after deduplicating films and clearing orphaned keys."""
    warehouse = Warehouse.copy_of(
        spark, Inputs(spark, data_dir).catalog, tables.SILVER_TABLES
    )
    repair.repair_silver(warehouse)
    return get_row_counts(warehouse, [tables.MEDIA, *tables.BRIDGES.values()])


def readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored title's rank, rating and votes after merging the readings feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.copy_of(spark, inputs.catalog, [tables.MEDIA])
    readings.merge_readings(warehouse, inputs.readings)
    reading_stats = (
        warehouse.read(readings.APPLIED_READINGS)
        .groupBy(col("media_id").alias("id"))
        .agg(count("*").alias("readings"), F.max("fetched_at").alias("refreshed_at"))
    )
    titles = warehouse.read(tables.MEDIA).select("id", *tables.READING_VALUES)
    return titles.join(reading_stats, "id", "left").fillna({"readings": 0})


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rating history with validity intervals (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    history = readings.build_rating_history(Inputs(spark, data_dir).readings)
    warehouse.replace(readings.RATING_HISTORY, history)
    return warehouse.read(readings.RATING_HISTORY)


def director_metrics_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's published mean rating before and after applying the latest ratings."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog
    warehouse = Warehouse.temporary(spark)

    def read_mean_ratings(alias: str) -> DataFrame:
        metrics = warehouse.read(tables.DIRECTOR_METRICS)
        return metrics.select("director_id", col("mean_user_rating").alias(alias))

    load_director_metrics(warehouse, catalog)
    old_ratings = materialise(read_mean_ratings("old_mean_rating"))
    updated_media = readings.with_latest_values(
        catalog.media, inputs.readings, ["user_rating"]
    )
    changed = readings.find_changed_titles(
        catalog.media, updated_media, ["user_rating"]
    )
    gold.update_director_metrics(warehouse, updated_media, changed)

    change_counts = changed.groupBy("director_id").agg(
        count("*").alias("titles_changed")
    )
    return (
        old_ratings.join(read_mean_ratings("new_mean_rating"), "director_id")
        .join(change_counts, "director_id", "left")
        .fillna({"titles_changed": 0})
    )


def mart_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest load's votes to the year-partitioned mart and summarize each partition."""
    inputs = Inputs(spark, data_dir)
    catalog, feed = inputs.catalog, inputs.readings
    previous_loads = feed.filter(col("load_id") < feed.agg(F.max("load_id")).scalar())
    previous_media = readings.with_latest_values(
        catalog.media, previous_loads, ["no_of_votes"]
    )
    updated_media = readings.with_latest_values(catalog.media, feed, ["no_of_votes"])
    changed = materialise(
        readings.find_changed_titles(previous_media, updated_media, ["no_of_votes"])
    )

    warehouse = Warehouse.temporary(spark)
    gold.load_yearly_mart(warehouse, catalog.replacing({tables.MEDIA: previous_media}))
    gold.refresh_mart_years(
        warehouse, catalog.replacing({tables.MEDIA: updated_media}), changed
    )

    return (
        warehouse.read(gold.YEARLY_MART)
        .groupBy("id", "released_year", "no_of_votes")
        .count()
        .join(changed.select("id", lit(True).alias("changed")), "id", "left")
        .groupBy("released_year")
        .agg(
            F.sum("count").alias("mart_rows"),
            count("*").alias("titles"),
            F.sum("no_of_votes").alias("total_votes"),
            (count("changed") > 0).alias("rewritten"),
        )
    )


def _bridge_sync(inputs: Inputs, kind: str) -> DataFrame:
    catalog = inputs.catalog
    tables_to_copy = (tables.DIMENSIONS[kind], tables.BRIDGES[kind])
    warehouse = Warehouse.copy_of(inputs.spark, catalog, tables_to_copy)
    return editions.sync_bridge(warehouse, inputs.records, catalog.media, kind)
