"""Queries that each run one ETL step on an input directory to show its input and output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, lit

from cinestrata import tables
from cinestrata.functions import numbers, rounding
from cinestrata.functions.dates import load_time
from cinestrata.operators import (
    constraints,
    keys,
    ordering,
    profiling,
    quantiles,
    reshape,
)
from cinestrata.operators.selection import filter_not_null
from cinestrata.plans import gold, records
from cinestrata.plans.queries import SNAPSHOT_LOADED_AT
from cinestrata.quality import matching
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.sources import responses
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse


def json_envelope_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from valid API responses, before they are numbered and stored."""
    decoded = responses.with_records(Inputs(spark, data_dir).responses)
    return reshape.flatten(responses.explode_records(decoded), "payload")


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch and load timestamps of each response."""
    loaded_at = load_time(SNAPSHOT_LOADED_AT).alias("loaded_at")
    return Inputs(spark, data_dir).responses.select(
        "response_id", "fetched_at", loaded_at
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored fact table with its declared schema."""
    return Inputs(spark, data_dir).catalog.media


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the director dimension, keeping only directors referenced by a title."""
    catalog = Inputs(spark, data_dir).catalog
    warehouse = Warehouse.copy_of(spark, catalog, [tables.DIRECTORS])
    referenced_ids = catalog.media.select(col("director_id").alias("id")).distinct()
    warehouse.replace(
        tables.DIRECTORS,
        keys.filter_matched_rows(catalog.directors, "id", referenced_ids),
    )
    return warehouse.read(tables.DIRECTORS)


def typed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ingestion log to an empty audit table, casting to the table's schema."""
    warehouse = Warehouse.temporary(spark)
    warehouse.append(tables.AUDIT_LOG, Inputs(spark, data_dir).log)
    return warehouse.read(tables.AUDIT_LOG)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested raw records into one column per field."""
    return Inputs(spark, data_dir).records


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text fields of valid records, renamed to match the fact table."""
    valid_df = records.parse_valid_records(Inputs(spark, data_dir).records)
    return valid_df.select("record_pos", "title", "poster_link", "overview")


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select certificates for their dimension, dropping nulls but keeping empty strings."""
    raw_df = Inputs(spark, data_dir).records
    return filter_not_null(raw_df, "certificate").select("record_pos", "certificate")


def equality_filter(
    spark: SparkSession, data_dir: str, genre: str = "Drama"
) -> DataFrame:
    """Return the raw records whose entire genre string equals ``genre``."""
    return Inputs(spark, data_dir).records.filter(col("genre") == genre)


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored title has a non-null gross revenue."""
    has_gross = col("gross_revenue_usd").isNotNull().alias("gross_given")
    return Inputs(spark, data_dir).catalog.media.select("id", has_gross)


def split_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's genre list into one row per element, with its position."""
    raw_df = Inputs(spark, data_dir).records
    return reshape.explode_list(raw_df, ["record_pos"], "genre", tables.GENRE_SEPARATOR)


def unpivot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record's star columns into one row per populated slot."""
    raw_df = Inputs(spark, data_dir).records
    return reshape.explode_slots(raw_df, ["record_pos"], tables.STAR_FIELDS, "star")


def union_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names across the four star columns."""
    return unpivot_slots(spark, data_dir).select("star").distinct()


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null director names in the raw records."""
    return (
        filter_not_null(Inputs(spark, data_dir).records, "director")
        .select("director")
        .distinct()
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated (record, star) pairs."""
    return records.explode_linked_names(
        Inputs(spark, data_dir).records, ["record_pos"], "star"
    )


def strict_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rank and report any error."""
    return _parse_field(Inputs(spark, data_dir), "list_rank")


def parse_leading_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw runtime and report any error."""
    return _parse_field(Inputs(spark, data_dir), "runtime")


def parse_grouped_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw gross revenue and report any error."""
    return _parse_field(Inputs(spark, data_dir), "gross")


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw Metascore and report any error."""
    return _parse_field(Inputs(spark, data_dir), "meta_score")


def coerce_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw user rating and report any error."""
    return _parse_field(Inputs(spark, data_dir), "user_rating")


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential fact IDs to the raw records in position order."""
    return records.with_fact_ids(Inputs(spark, data_dir).records.select("record_pos"))


def first_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to directors in order of first occurrence."""
    return keys.assign_surrogate_keys(
        Inputs(spark, data_dir).records, "director", ["record_pos"]
    )


def require_match(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flag whether each star bridge row matched a title or was quarantined."""
    catalog = Inputs(spark, data_dir).catalog
    warehouse = Warehouse.temporary(spark)
    matched_df = matching.require_match(
        warehouse, catalog.media_stars, "media_id", catalog.media, strict=strict
    )
    unmatched_df = warehouse.quarantined(matching.UNMATCHED_ROWS).withColumn(
        "matched", lit(False)
    )
    return matched_df.withColumn("matched", lit(True)).union(unmatched_df)


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored title to the director dimension to look up the director's name."""
    catalog = Inputs(spark, data_dir).catalog
    return keys.lookup_name(
        catalog.titles("director_id"), catalog.directors, "director"
    )


def bridge_fanout_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to both bridge tables to get the title, genre and star IDs of each mart row."""
    catalog = Inputs(spark, data_dir).catalog
    with_genres = catalog.titles().join(catalog.media_genres, "media_id", "left")
    return with_genres.join(catalog.media_stars, "media_id", "left")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw record count that a load would log."""
    return Inputs(spark, data_dir).records.agg(count("*").alias("row_count"))


def round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Metascore per director, before and after half-even rounding."""
    means = _aggregate_by_director(
        Inputs(spark, data_dir), rounding.exact_mean("meta_score").alias("exact")
    )
    return means.withColumn("rounded", rounding.nearest_int("exact"))


def group_mean_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean runtime per director, in whole minutes."""
    mean = rounding.mean_int("runtime_minutes").alias("mean_runtime_minutes")
    return _aggregate_by_director(Inputs(spark, data_dir), mean)


def group_mean_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per director, to one decimal place."""
    mean = rounding.mean_rating("user_rating").alias("mean_user_rating")
    return _aggregate_by_director(Inputs(spark, data_dir), mean)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross revenue and votes per genre."""
    return _select_genre_metrics(
        Inputs(spark, data_dir), "total_gross_revenue_usd", "total_votes"
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles per genre."""
    return _select_genre_metrics(Inputs(spark, data_dir), "genre_count_in_dataset")


def group_median_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median Metascore per genre, with half-even rounding."""
    return _select_genre_metrics(Inputs(spark, data_dir), "median_meta_score")


def group_median_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median rating per genre, truncated to one decimal place."""
    return _select_genre_metrics(Inputs(spark, data_dir), "median_user_rating")


def global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's gross revenue with the medians over all titles and all mart rows."""
    catalog = Inputs(spark, data_dir).catalog
    return catalog.media.select(
        "id",
        "gross_revenue_usd",
        quantiles.overall_median(catalog.media, "gross_revenue_usd").alias(
            "title_median"
        ),
        gold.mart_median_gross(gold.count_title_links(catalog)).alias("mart_median"),
    )


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate poster links, excluding the first occurrence of each."""
    return profiling.find_duplicates(
        Inputs(spark, data_dir).records, "poster_link", "record_pos"
    )


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored titles by ascending rank, nulls last."""
    titles = Inputs(spark, data_dir).catalog.media.select("id", "list_rank")
    return ordering.add_row_numbers(
        titles, [asc_nulls_last("list_rank"), "id"], "place"
    )


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored titles by rating and then gross revenue, descending with nulls last."""
    titles = Inputs(spark, data_dir).catalog.media.select(
        "id", "user_rating", "gross_revenue_usd"
    )
    order_by = [
        desc_nulls_last("user_rating"),
        desc_nulls_last("gross_revenue_usd"),
        "id",
    ]
    return ordering.add_row_numbers(titles, order_by, "place")


def head(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Preview the first ``n`` stored titles, ordered by ID."""
    return Inputs(spark, data_dir).catalog.media.orderBy("id").limit(n)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table column: ordinal, data type, and non-null and null counts."""
    return profiling.compute_column_counts(Inputs(spark, data_dir).catalog.media)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw field."""
    raw_df = Inputs(spark, data_dir).records.select(*tables.RAW_FIELDS)
    return profiling.compute_column_counts(raw_df).select("column_name", "null_count")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find media IDs referenced by readings but missing from the stored fact table."""
    inputs = Inputs(spark, data_dir)
    return constraints.foreign_key_violations(
        inputs.readings, "media_id", inputs.catalog.media
    )


def check_type_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values in the seven numeric fields that overflow their declared types."""
    field_types = [
        (
            spec.field,
            spec.column,
            tables.MEDIA.schema[spec.column].dataType.simpleString(),
        )
        for spec in records.NUMERIC_FIELDS
    ]
    types_df = create_small_dataframe(
        spark, field_types, "field_name string, column_name string, data_type string"
    )
    errors = records.find_field_errors(Inputs(spark, data_dir).records)
    overflows = errors.filter(col("problem") == numbers.OUT_OF_RANGE).join(
        types_df, "field_name"
    )
    return overflows.select("record_pos", "column_name", "data_type", "raw_value")


def _parse_field(inputs: Inputs, field: str) -> DataFrame:
    parsed = next(
        spec.parsed() for spec in records.NUMERIC_FIELDS if spec.field == field
    )
    raw_df = inputs.records.select("record_pos", field)
    return raw_df.withColumns({"parsed": parsed.value, "problem": parsed.problem})


def _aggregate_by_director(inputs: Inputs, measure: Column) -> DataFrame:
    return inputs.catalog.media.groupBy("director_id").agg(measure)


def _select_genre_metrics(inputs: Inputs, *measures: str) -> DataFrame:
    return gold.genre_metrics(inputs.catalog).select("genre_id", "genre", *measures)
