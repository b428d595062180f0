"""Repair constraint violations in a silver layer that was written without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cinestrata import tables
from cinestrata.incremental.editions import FILM_KEY
from cinestrata.operators.keys import filter_matched_rows
from cinestrata.operators.selection import filter_not_null
from cinestrata.quality.integrity import dangling_keys
from cinestrata.runtime import scratch
from cinestrata.sources.warehouse import Warehouse

DANGLING_KEYS = "dangling_keys"
MERGED_DUPLICATES = "folded_titles"


def repair_silver(warehouse: Warehouse) -> None:
    """Deduplicate films, keeping the smallest id, and clear dangling foreign keys.

    Duplicates are quarantined with their ``kept_id``, and their bridge rows are remapped to it.
    Dangling keys are set to null in the fact table, and bridge rows with dangling keys are dropped.
    """
    catalog = warehouse.catalog()
    with scratch.scope():
        titles = _with_canonical_ids(catalog.media)
        is_canonical = col("id") == col("kept_id")
        media = titles.filter(is_canonical)
        for foreign_key, parent in tables.MEDIA.foreign_keys:
            media = _nullify_dangling_keys(media, foreign_key, catalog[parent])

        repaired = {tables.MEDIA: media}
        for dimension, bridge in tables.BRIDGES.items():
            valid_links = filter_matched_rows(
                catalog[bridge],
                f"{dimension}_id",
                catalog[tables.DIMENSIONS[dimension]],
            )
            mapped_links = valid_links.join(
                titles.select(col("id").alias("media_id"), "kept_id"), "media_id"
            )
            repaired[bridge] = mapped_links.withColumn(
                "media_id", col("kept_id")
            ).distinct()

        quarantined = {
            MERGED_DUPLICATES: titles.filter(~is_canonical),
            DANGLING_KEYS: dangling_keys(catalog),
        }
        warehouse.publish("silver_repair", repaired, set_aside=quarantined)


def _with_canonical_ids(media: DataFrame) -> DataFrame:
    duplicate_keys = scratch.materialise(
        filter_not_null(media, *FILM_KEY)
        .groupBy(*FILM_KEY)
        .agg(F.min("id").alias("kept_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    canonical_id = coalesce("kept_id", "id").alias("kept_id")
    return media.join(duplicate_keys, FILM_KEY, "left").select(
        *media.columns, canonical_id
    )


def _nullify_dangling_keys(
    df: DataFrame, foreign_key: str, parent: DataFrame
) -> DataFrame:
    parent_ids = parent.select(col("id").alias("_known"))
    joined = df.join(parent_ids, col(foreign_key) == col("_known"), "left")
    return joined.withColumn(foreign_key, col("_known")).drop("_known")
