"""Catalogue lookups and duplicate detection for raw names and records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from cinestrata import tables
from cinestrata.functions.text import normalize_name
from cinestrata.operators import keys
from cinestrata.operators.graph.components import assign_clusters
from cinestrata.operators.reshape import explode_slots, union_all
from cinestrata.plans import records as raw
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.warehouse import LoadRejected, Warehouse

UNKNOWN_NAMES = "unknown_names"
UNMATCHED_ROWS = "unmatched_rows"


def resolve_or_null(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Look up each record's certificate, director and media ids; null if missing or ambiguous."""
    resolved = records.select(
        "record_pos", "certificate", "director", col("series_title").alias("title")
    )
    resolved = keys.lookup_or_null(
        resolved, catalog.certificates, "certificate", "certificate_id"
    )
    resolved = keys.lookup_or_null(
        resolved, catalog.directors, "director", "director_id"
    )
    resolved = keys.lookup_or_null(resolved, catalog.media, "title", "media_id")
    return resolved.select("record_pos", "certificate_id", "director_id", "media_id")


def resolve_or_quarantine(
    warehouse: Warehouse, records: DataFrame, catalog: Catalog, *, strict: bool = False
) -> DataFrame:
    """Return the stored genre and star ids for records whose names all resolve.

    Other records are quarantined with their unmatched names, and in ``strict`` mode fail the job.
    """

    def lookup_member_ids(kind: str) -> DataFrame:
        names = raw.explode_linked_names(records, ["record_pos"], kind)
        with_ids = keys.lookup_min_id(
            names, catalog[tables.DIMENSIONS[kind]], [kind], "member_id"
        )
        return with_ids.select(
            "record_pos", lit(kind).alias("kind"), "member_id", col(kind).alias("name")
        )

    lookup_results = materialise(union_all(map(lookup_member_ids, tables.BRIDGES)))
    unmatched = lookup_results.filter(col("member_id").isNull()).drop("member_id")
    warehouse.quarantine(UNKNOWN_NAMES, unmatched)
    if strict and not unmatched.isEmpty():
        raise LoadRejected(
            f"some names are unknown; see the quarantine {UNKNOWN_NAMES}"
        )
    return lookup_results.join(unmatched, "record_pos", "left_anti")


def require_match(
    warehouse: Warehouse,
    df: DataFrame,
    key: str,
    parent: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the rows whose foreign key ``key`` matches an id in ``parent``.

    Unmatched rows, including null keys, are quarantined, and in ``strict`` mode fail the job.
    """
    warehouse.quarantine(UNMATCHED_ROWS, keys.filter_orphan_rows(df, key, parent))
    if strict and not warehouse.quarantined(UNMATCHED_ROWS).isEmpty():
        raise LoadRejected(
            f"some {key} values match nothing; see the quarantine {UNMATCHED_ROWS}"
        )
    return keys.filter_matched_rows(df, key, parent)


def build_star_credits(records: DataFrame) -> DataFrame:
    """Return one credit per non-null star slot, flagging names repeated from an earlier slot."""
    star_cols = tables.STAR_FIELDS
    first_slot = array_position(array(*star_cols), col("star"))
    return explode_slots(records, ["record_pos", *star_cols], star_cols, "star").select(
        "record_pos", "slot", "star", (first_slot < col("slot")).alias("is_repeat")
    )


def name_variants(records: DataFrame) -> DataFrame:
    """Find spellings of people's names that differ only in case, spacing or Unicode composition.

    The most frequent spelling is ``preferred``. Each distinct spelling is normalized only once.
    """
    spellings = materialise(
        raw.mentions(records, ["director", "star"])
        .groupBy(col("name").alias("spelling"))
        .agg(count("*").alias("mentions"))
        .withColumn("folded_name", normalize_name("spelling"))
        .filter(col("folded_name") != "")
    )
    preferred_spelling = F.min(struct(-col("mentions"), "spelling"))["spelling"]
    variant_groups = materialise(
        spellings.groupBy("folded_name")
        .agg(preferred_spelling.alias("preferred"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    return spellings.join(variant_groups, "folded_name").select(
        "spelling", "folded_name", "mentions", "preferred"
    )


def find_duplicate_clusters(records: DataFrame) -> DataFrame:
    """Cluster records into connected components, matching on poster or on title and year."""
    poster, title, year = (
        col(name) for name in ("poster_link", "series_title", "released_year")
    )

    def build_match_key(first: Column, second: Column) -> Column:
        return struct(first.alias("first"), second.alias("second"))

    # A title key always has a non-empty year, so it cannot collide with a poster key.
    match_keys = array(
        when(poster != "", build_match_key(poster, lit(""))),
        when((title != "") & (year != ""), build_match_key(title, year)),
    )
    nodes = records.withColumnRenamed("record_pos", "node")
    node_keys = nodes.select("node", inline(array_compact(match_keys)))
    return assign_clusters(nodes.select("node"), node_keys, ["first", "second"]).toDF(
        "record_pos", "cluster_id", "cluster_size"
    )
