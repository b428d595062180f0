"""Propagate merged changes to the gold layer, rebuilding only the affected data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinestrata import tables
from cinestrata.incremental.editions import merge_edition
from cinestrata.incremental.readings import merge_readings
from cinestrata.operators.keys import filter_matched_rows
from cinestrata.plans import bronze, gold
from cinestrata.runtime import scratch
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse

YEARLY_MART = replace(
    tables.FLAT_MART, name="media_flat_mart_by_year", partitioned_by=("released_year",)
)


def apply_responses(spark: SparkSession, input_dir: str, warehouse_dir: str) -> None:
    """Ingest responses from ``input_dir`` into bronze, merge them into silver and rebuild gold.

    Existing ids are preserved. If a stage fails, downstream stages do not run. Reloading the same
    responses changes only the audit table, so a failed run can be safely retried.
    """
    warehouse = Warehouse.for_writing(spark, warehouse_dir)
    with scratch.scope():
        bronze.ingest(warehouse, Inputs(spark, input_dir).responses)
        apply_snapshot(warehouse, bronze.read_records(warehouse).drop("id"))


def apply_snapshot(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge raw records into silver, preserving ids, and rebuild gold from the result."""
    merge_edition(warehouse, records)
    gold.load_all(warehouse)
    if warehouse.has(YEARLY_MART):
        load_yearly_mart(warehouse, warehouse.catalog())


def apply_readings(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge readings into silver and propagate them to both metrics tables and both marts.

    Every title in the feed is treated as changed, so a retry completes a partially failed run.
    """
    merge_readings(warehouse, feed)
    catalog = warehouse.catalog()
    media_ids = feed.select(col("media_id").alias("id")).distinct()
    affected_titles = catalog.media.join(media_ids, "id", "left_semi")
    update_director_metrics(warehouse, catalog.media, affected_titles)
    gold.load_genre_metrics(warehouse, catalog)
    yearly_mart_is_current = warehouse.is_newer(YEARLY_MART, than=tables.FLAT_MART)
    gold.load_flat_mart(warehouse, catalog)
    if yearly_mart_is_current:
        refresh_mart_years(warehouse, catalog, affected_titles)
        warehouse.location(YEARLY_MART).mark_committed()
    else:
        load_yearly_mart(warehouse, catalog)


def update_director_metrics(
    warehouse: Warehouse, media: DataFrame, changed: DataFrame
) -> None:
    """Recompute metrics from ``media`` for the directors of ``changed`` titles and upsert them."""
    with scratch.scope():
        directors = warehouse.read(tables.GOLD_DIRECTORS)
        affected_ids = scratch.materialise(
            filter_matched_rows(
                changed.select("director_id").distinct(), "director_id", directors
            )
        )
        recomputed = gold.director_metrics(
            media.join(affected_ids, "director_id", "left_semi")
        )
        unchanged = warehouse.read(tables.DIRECTOR_METRICS).join(
            affected_ids, "director_id", "left_anti"
        )
        merged = unchanged.union(recomputed.select(*unchanged.columns))
        warehouse.publish("director_update", {tables.DIRECTOR_METRICS: merged})


def load_yearly_mart(warehouse: Warehouse, catalog: Catalog) -> None:
    """Write the full flat mart, partitioned by release year."""
    warehouse.replace(YEARLY_MART, gold.build_flat_mart(catalog))


def refresh_mart_years(
    warehouse: Warehouse, catalog: Catalog, changed: DataFrame
) -> None:
    """Overwrite only the year partitions that contain ``changed`` titles.

    Assumes only ranks, ratings and votes have changed. These cannot move a title to another
    partition or affect the median gross revenue, which is stored on every row.
    """
    with scratch.scope():
        years = scratch.materialise(
            changed.select(col("released_year").alias("year")).distinct()
        )
        if years.isEmpty():
            return
        median_gross = (
            warehouse.read(YEARLY_MART).select("median_gross_revenue_usd").first()[0]
        )
        join_condition = col("released_year").eqNullSafe(col("year"))
        titles = scratch.materialise(
            catalog.media.join(years, join_condition, "left_semi")
        )
        filtered_bridges = {
            bridge: filter_matched_rows(catalog[bridge], "media_id", titles)
            for bridge in tables.BRIDGES.values()
        }
        filtered_catalog = catalog.replacing({tables.MEDIA: titles, **filtered_bridges})
        mart_rows = gold.build_flat_mart(
            filtered_catalog, median_gross=lit(median_gross).cast("double")
        )
        warehouse.replace_partitions(YEARLY_MART, mart_rows)
