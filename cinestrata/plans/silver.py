"""Silver layer: raw records normalised into four dimensions, a fact table and two bridge tables.

All stages take flattened raw records. The fact and bridge stages also require each record's ``id``
and read the tables written by upstream stages.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from cinestrata import tables
from cinestrata.operators.keys import assign_surrogate_keys, lookup_id
from cinestrata.operators.reshape import explode_list, explode_slots
from cinestrata.plans import records as raw
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import map_concurrently
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.warehouse import LoadRejected, Warehouse

REFUSED_RECORDS = "refused_records"
FACT_DIMENSIONS = ("certificate", "director")


def reset(warehouse: Warehouse) -> None:
    """Recreate the seven silver tables as empty typed tables. Other layers are unaffected."""
    warehouse.replace_all(
        {table: warehouse.empty(table) for table in tables.SILVER_TABLES}
    )


def load_dimensions(
    warehouse: Warehouse, records: DataFrame, kinds: Collection[str] = tables.DIMENSIONS
) -> None:
    """Overwrite the dimensions with the names from all records, including rejected ones."""
    with scratch.scope():
        dimensions = map_concurrently(
            warehouse.spark, kinds, partial(dimension_rows, records)
        )
        frames = {tables.DIMENSIONS[kind]: df for kind, df in dimensions.items()}
        warehouse.publish("silver_dimensions", frames)


def load_fact(
    warehouse: Warehouse, records: DataFrame, *, strict: bool = False
) -> None:
    """Overwrite the fact table. Rejected records are quarantined and fail a ``strict`` load."""
    rejections = raw.get_rejection_reasons(records)
    if strict and not rejections.isEmpty():
        warehouse.quarantine(REFUSED_RECORDS, rejections)
        raise LoadRejected(
            f"some records cannot be typed; see the quarantine {REFUSED_RECORDS}"
        )
    fact = with_foreign_keys(raw.parse_valid_records(records), warehouse.catalog())
    warehouse.publish(
        "silver_fact", {tables.MEDIA: fact}, set_aside={REFUSED_RECORDS: rejections}
    )


def load_bridges(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the bridge tables, publishing both or neither.

    The stage fails if a name is missing from its dimension (a null in the primary key) or a record
    is missing from the fact table (a foreign key violation).
    """
    catalog = warehouse.catalog()
    valid_records = records.filter(~raw.is_rejected()).withColumnRenamed(
        "id", "media_id"
    )
    bridges = {
        bridge: lookup_id(
            raw.explode_linked_names(valid_records, ["media_id"], kind),
            catalog[tables.DIMENSIONS[kind]],
            kind,
        )
        for kind, bridge in tables.BRIDGES.items()
    }
    warehouse.publish("silver_bridges", bridges)


def dimension_rows(
    records: DataFrame, kind: str, known: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows for names not in ``known``, with surrogate keys in first-seen order."""
    if kind == "star":
        # Order by slot first, so all first-billed stars get keys before any second-billed star.
        names = explode_slots(records, ["record_pos"], tables.STAR_FIELDS, kind)
        return assign_surrogate_keys(names, kind, ["slot", "record_pos"], known)
    if kind == "genre":
        names = explode_list(records, ["record_pos"], kind, tables.GENRE_SEPARATOR)
        return assign_surrogate_keys(names, kind, ["record_pos", "item"], known)
    return assign_surrogate_keys(records, kind, ["record_pos"], known)


def with_foreign_keys(parsed_records: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the certificate and director foreign keys to the parsed records."""
    for kind in FACT_DIMENSIONS:
        parsed_records = lookup_id(
            parsed_records, catalog[tables.DIMENSIONS[kind]], kind
        )
    return parsed_records
