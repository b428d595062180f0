"""Exploration and data quality queries over an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinestrata.functions.numbers import parse_double
from cinestrata.operators import constraints, profiling
from cinestrata.operators.reshape import union_all
from cinestrata.plans import records
from cinestrata.quality import editions, integrity, matching, responses
from cinestrata.sources.inputs import RAW_MEDIA, STORED_TABLES, Inputs
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import MEDIA, RAW_FIELDS


def first_records(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Preview the first ``n`` raw records in source order."""
    return Inputs(spark, data_dir).records.orderBy("record_pos").limit(n)


def title_lookup(
    spark: SparkSession, data_dir: str, title: str = "Night Ferry to Ombrelk"
) -> DataFrame:
    """Return raw records with exactly this title, to distinguish remakes from duplicates."""
    return Inputs(spark, data_dir).records.filter(col("series_title") == title)


def rating_range_filter(
    spark: SparkSession, data_dir: str, lower: float = 1, upper: float = 11
) -> DataFrame:
    """Return raw records with a rating strictly between ``lower`` and ``upper``."""
    rating = col("user_rating")
    filtered = Inputs(spark, data_dir).records.filter(
        records.rating_between(rating, lower, upper)
    )
    return filtered.select(
        "record_pos", "series_title", parse_double(rating).alias("rating")
    )


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field's data type and its non-null, null and distinct counts."""
    return profiling.profile_columns(
        Inputs(spark, data_dir).records.select(*RAW_FIELDS)
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each title, certificate and genre list, ranked by frequency."""
    raw = Inputs(spark, data_dir).records
    return profiling.compute_value_frequencies(
        raw, ["series_title", "certificate", "genre"]
    )


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate titles, excluding the first occurrence of each."""
    return profiling.find_duplicates(
        Inputs(spark, data_dir).records, "series_title", "record_pos"
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by their combination of null fields."""
    return profiling.summarize_null_patterns(
        Inputs(spark, data_dir).records, RAW_FIELDS, "record_pos"
    )


def star_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four star columns into credit rows, preserving the billing order."""
    return matching.build_star_credits(Inputs(spark, data_dir).records)


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed response, flagging failed, malformed and duplicate fetches."""
    return responses.validate_responses(
        Warehouse.temporary(spark), Inputs(spark, data_dir).responses
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source's keys and JSON types to detect new or renamed fields and type changes."""
    return responses.detect_schema_drift(Inputs(spark, data_dir).responses)


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid numeric values that cause a record to be rejected or silently become null."""
    return records.find_field_errors(Inputs(spark, data_dir).records)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations on title and year in the raw records."""
    key_cols = ["series_title", "released_year"]
    violations = constraints.primary_key_violations(
        Inputs(spark, data_dir).records,
        key_cols,
        F.min("record_pos").alias("first_pos"),
    )
    return violations.select(
        "first_pos", *key_cols, "problem", col("rows").alias("records")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ranks and poster links."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.records
    return union_all(
        [
            integrity.find_duplicate_values(raw, RAW_MEDIA, "list_rank", "record_pos"),
            integrity.find_duplicate_values(
                raw, RAW_MEDIA, "poster_link", "record_pos"
            ),
            integrity.find_duplicate_values(
                inputs.catalog.media, STORED_TABLES[MEDIA], "poster_link", "id"
            ),
        ]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the stored silver tables that reference a missing parent row."""
    return integrity.dangling_keys(
        Inputs(spark, data_dir).catalog, STORED_TABLES.__getitem__
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged and delivered row counts for each load, including unlogged loads."""
    inputs = Inputs(spark, data_dir)
    return integrity.reconcile_loads(inputs.log, inputs.readings)


def rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the raw load's rank sequence, which indicate missing pages."""
    return editions.find_rank_gaps(Inputs(spark, data_dir).records)


def edition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's distribution and null share between the raw load and stored data."""
    inputs = Inputs(spark, data_dir)
    return editions.measure_drift(inputs.records, inputs.catalog.media)


def lookup_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw certificates, directors and titles to stored ids; null if missing or ambiguous."""
    inputs = Inputs(spark, data_dir)
    return matching.resolve_or_null(inputs.records, inputs.catalog)


def lookup_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw genres and stars to stored ids, quarantining any record with an unknown name."""
    inputs = Inputs(spark, data_dir)
    return matching.resolve_or_quarantine(
        Warehouse.temporary(spark), inputs.records, inputs.catalog
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of a person's name that exact matching misses, with the preferred spelling."""
    return matching.name_variants(Inputs(spark, data_dir).records)


def duplicate_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records for the same film, even when reissues change the poster or title."""
    return matching.find_duplicate_clusters(Inputs(spark, data_dir).records)
