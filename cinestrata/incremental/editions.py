"""Merge a new snapshot of the ranked list into the silver tables, preserving existing ids.

A film's natural key is its exact title and release year. Records with the same key are
deduplicated by keeping the last one.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, equal_null, lit, when

from cinestrata import tables
from cinestrata.operators.keys import get_max_id, lookup_id, lookup_name
from cinestrata.operators.ordering import add_row_numbers
from cinestrata.operators.reshape import melt
from cinestrata.operators.selection import (
    filter_not_null,
    first_per_group,
    last_per_group,
)
from cinestrata.plans import records as raw
from cinestrata.plans import silver
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import map_concurrently
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import Table

FILM_KEY = ["title", "released_year"]
COMPARED_COLUMNS = ("user_rating", "meta_score", "no_of_votes", "gross_revenue_usd")

# Sequential ids never get this large, and continuing the sequence from such a key could overflow.
_SENTINEL_ID = 1 << 62


def diff_snapshot(records: DataFrame, media: DataFrame) -> DataFrame:
    """Classify each film as added, dropped, changed or the same in the new snapshot."""
    value_columns = [*COMPARED_COLUMNS, "list_rank"]
    incoming = _deduplicate_films(
        raw.parse_valid_records(records).select(*FILM_KEY, "record_pos", *value_columns)
    )
    existing = first_per_group(
        filter_not_null(media, *FILM_KEY).select(*FILM_KEY, "id", *value_columns),
        FILM_KEY,
        ["id"],
    )
    column_diffs = (
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in COMPARED_COLUMNS
    )
    changed_columns = concat_ws(",", *column_diffs)
    change_type = (
        when(col("id").isNull(), "added")
        .when(col("record_pos").isNull(), "dropped")
        .when(changed_columns != "", "changed")
        .otherwise("same")
    )
    return (
        existing.alias("old")
        .join(incoming.alias("new"), FILM_KEY, "full")
        .select(
            *FILM_KEY,
            change_type.alias("verdict"),
            col("id").alias("media_id"),
            "record_pos",
            when(change_type == "changed", changed_columns).alias("changed_columns"),
            (col("old.list_rank").cast("long") - col("new.list_rank")).alias(
                "rank_gain"
            ),
        )
    )


def merge_dimensions(
    warehouse: Warehouse, records: DataFrame, kinds: Collection[str] = tables.DIMENSIONS
) -> dict[Table, DataFrame]:
    """Append new names to the dimension tables and return the inserted rows.

    New ids continue from the maximum id returned by ``get_used_ids``.
    """

    def build_new_rows(kind: str) -> DataFrame:
        return silver.dimension_rows(records, kind, get_used_ids(warehouse, kind))

    rows_by_kind = map_concurrently(warehouse.spark, kinds, build_new_rows)
    inserts = {tables.DIMENSIONS[kind]: df for kind, df in rows_by_kind.items()}
    warehouse.extend("dimension_merge", inserts)
    return inserts


def get_used_ids(warehouse: Warehouse, kind: str) -> DataFrame:
    """Return a dimension's rows, plus its maximum foreign key as a row with a null name.

    New ids must also exceed orphaned foreign keys, which could otherwise end up referencing
    unrelated new rows.
    """
    dimension = warehouse.read_or_empty(tables.DIMENSIONS[kind])
    child_table = tables.BRIDGES.get(kind, tables.MEDIA)
    foreign_key = col(f"{kind}_id")
    if not warehouse.has(child_table):
        return dimension
    max_foreign_key = (
        warehouse.read(child_table)
        .filter(foreign_key < _SENTINEL_ID)
        .agg(F.max(foreign_key).alias("id"))
    )
    return dimension.unionByName(max_foreign_key, allowMissingColumns=True)


def upsert_fact(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert films into the fact table without deleting any rows.

    Returns each fact ``id`` with its ``origin``: matched, kept or inserted. Ids and foreign keys
    are resolved on a narrow projection, so full records are shuffled and written only once.
    """
    parsed = raw.parse_valid_records(records).drop("genre", *tables.STAR_FIELDS)
    key_columns = [*FILM_KEY, "record_pos", *silver.FACT_DIMENSIONS]
    merge_dimensions(warehouse, records, silver.FACT_DIMENSIONS)

    catalog = warehouse.catalog()
    target = catalog.media
    source_keys = silver.with_foreign_keys(
        _deduplicate_films(parsed.select(*key_columns)), catalog
    )
    source_keys = materialise(source_keys.drop(*silver.FACT_DIMENSIONS))
    flagged_keys = source_keys.withColumn("origin", lit("matched"))
    target_keys = (
        target.select("id", *FILM_KEY)
        .join(flagged_keys, FILM_KEY, "left")
        .fillna({"origin": "kept"})
    )
    target_keys = materialise(target_keys)
    matched = target_keys.filter(col("origin") == "matched")
    unmatched = source_keys.join(
        matched.select(*FILM_KEY).distinct(), FILM_KEY, "left_anti"
    )
    inserted = add_row_numbers(
        unmatched, ["record_pos"], "id", after=get_max_id(target)
    )
    inserted = inserted.withColumn("origin", lit("inserted"))

    films = _deduplicate_films(
        parsed.select(*key_columns, *parsed.drop("id", *key_columns).columns)
    )
    unchanged = target.join(source_keys, FILM_KEY, "left_anti").withColumn(
        "origin", lit("kept")
    )
    upserted = (
        matched.unionByName(inserted).join(films, FILM_KEY).select(*unchanged.columns)
    )

    rejected = {
        silver.REFUSED_RECORDS: raw.get_rejection_reasons(records).union(
            _find_missing_keys(parsed)
        )
    }
    merged = {tables.MEDIA: unchanged.union(upserted)}
    new_rows = {tables.MEDIA: matched.unionByName(inserted)}
    warehouse.publish("fact_upsert", merged, set_aside=rejected, new_rows=new_rows)
    scratch.release(source_keys)
    return target_keys.unionByName(inserted).select("id", "origin")


def sync_bridge(
    warehouse: Warehouse,
    records: DataFrame,
    media: DataFrame,
    kind: str,
    *,
    exact: bool = False,
) -> DataFrame:
    """Sync the genre or star bridge table with the new records and return the inserts and deletes.

    Titles without a new record keep their links. Links with orphaned dimension keys are also kept
    unless ``exact`` is set. Existing links are deduplicated.
    """
    bridge = tables.BRIDGES[kind]
    dimension = tables.DIMENSIONS[kind]
    foreign_key = f"{kind}_id"
    films = _deduplicate_films(
        raw.parse_valid_records(records).select(
            *FILM_KEY, "record_pos", *raw.NAME_FIELDS[kind]
        )
    )
    media_keys = media.select(col("id").alias("media_id"), *FILM_KEY)
    matched = materialise(media_keys.join(films, FILM_KEY))

    links = warehouse.read(bridge)
    matched_links = links.join(matched, "media_id", "left_semi")
    existing = lookup_name(
        matched_links, warehouse.read(dimension), kind, "left" if exact else "inner"
    )
    incoming = raw.explode_linked_names(matched, ["media_id"], kind).withColumn(
        "wanted", lit(True)
    )
    change_kind = when(col(foreign_key).isNull(), "insert").when(
        col("wanted").isNull(), "delete"
    )
    diff = existing.join(incoming, ["media_id", kind], "full").withColumn(
        "change_kind", change_kind
    )
    changes = materialise(filter_not_null(diff, "change_kind").distinct())

    merge_dimensions(warehouse, matched, [kind])
    inserts = lookup_id(
        changes.filter("wanted").drop(foreign_key), warehouse.read(dimension), kind
    )
    retained = links.join(
        filter_not_null(changes, foreign_key), ["media_id", foreign_key], "left_anti"
    ).distinct()
    synced = retained.union(inserts.select("media_id", foreign_key))
    new_rows = {bridge: inserts} if warehouse.has(tables.MEDIA) else {}
    warehouse.publish(f"{kind}_bridge_sync", {bridge: synced}, new_rows=new_rows)
    return changes.select("media_id", kind, "change_kind")


def merge_edition(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge a snapshot into the silver layer: dimensions, fact table and both bridge tables."""
    with scratch.scope():
        upsert_fact(warehouse, records)
        merge_dimensions(warehouse, records, tables.BRIDGES)
        sync = partial(
            sync_bridge, warehouse, records, warehouse.read(tables.MEDIA), exact=True
        )
        map_concurrently(warehouse.spark, tables.BRIDGES, sync)


def _deduplicate_films(parsed: DataFrame) -> DataFrame:
    return last_per_group(filter_not_null(parsed, *FILM_KEY), FILM_KEY, ["record_pos"])


def _find_missing_keys(parsed: DataFrame) -> DataFrame:
    """Return a rejection row for each null title or release year in otherwise valid records."""
    keys = parsed.select(
        "record_pos",
        col("title").alias("series_title"),
        col("released_year").cast("string"),
    )
    return (
        melt(keys, keys.columns[1:], ["record_pos"])
        .filter(col("field_value").isNull())
        .select("record_pos", "column_name", "field_value", lit("missing"))
        .toDF("record_pos", "field_name", "raw_value", "problem")
    )
