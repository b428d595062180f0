"""Pipeline stages exposed as queries over an input directory.

Each query runs its job in a temporary warehouse and returns the output.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, inline, lit, size

from cinestrata import tables
from cinestrata.operators.keys import lookup_id
from cinestrata.operators.reshape import flatten, narrow_to_int, union_all
from cinestrata.plans import (
    audit,
    bronze,
    export,
    gold,
    lineage,
    records,
    refresh,
    silver,
)
from cinestrata.runtime.actions import run_concurrently, create_small_dataframe
from cinestrata.runtime.scratch import materialise, new_folder
from cinestrata.sources.inputs import INPUT_SCHEMAS, RAW_MEDIA, Inputs
from cinestrata.sources.responses import with_records, with_verdicts
from cinestrata.sources.warehouse import Warehouse

SNAPSHOT_LOADED_AT = datetime(2025, 3, 11, tzinfo=UTC)

# Only warehouse_sql_access registers tables, since doing so rebinds the session's table names.
_NO_REGISTER_OPTIONS = refresh.RefreshOptions(register=False)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses into all thirteen tables and return their row counts."""
    warehouse = _warehouse_with_log(Inputs(spark, data_dir))
    refresh.refresh_folder(spark, data_dir, warehouse.root.path, _NO_REGISTER_OPTIONS)
    return refresh.get_row_counts(warehouse)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the fact stage, resume it and return the director metrics."""
    warehouse = _warehouse_with_log(Inputs(spark, data_dir))
    partial_run_options = replace(_NO_REGISTER_OPTIONS, stop_after="silver_fact")
    refresh.refresh_folder(spark, data_dir, warehouse.root.path, partial_run_options)
    refresh.refresh_folder(spark, data_dir, warehouse.root.path, _NO_REGISTER_OPTIONS)
    directors = warehouse.read(tables.GOLD_DIRECTORS).withColumnRenamed(
        "id", "director_id"
    )
    audit_row_count = warehouse.read(tables.AUDIT_LOG).agg(count("*")).scalar()
    metrics = directors.join(warehouse.read(tables.DIRECTOR_METRICS), "director_id")
    return metrics.withColumn("audit_rows", audit_row_count)


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse and return each record's rejected fields or downstream row counts."""
    warehouse = _warehouse_with_log(Inputs(spark, data_dir))
    refresh.refresh_folder(spark, data_dir, warehouse.root.path, _NO_REGISTER_OPTIONS)
    return lineage.trace_records(warehouse)


def warehouse_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables in this session and count rows with SQL before and after a refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.copy_of(spark, inputs.catalog, tables.SILVER_TABLES)
    # An exported raw table has only the position and payload columns.
    raw_table = replace(tables.RAW_RECORDS, columns=INPUT_SCHEMAS[RAW_MEDIA])
    warehouse.replace_all(
        {raw_table: inputs.read(RAW_MEDIA), tables.AUDIT_LOG: inputs.log}
    )
    gold.load_all(warehouse)
    warehouse.register(
        [raw_table, tables.AUDIT_LOG, *tables.SILVER_TABLES, *tables.GOLD_TABLES]
    )

    def count_rows(count_column: str) -> DataFrame:
        queries = (
            f"SELECT '{table}', count(*) FROM {table}" for table in tables.ALL_TABLES
        )
        return materialise(
            spark.sql(" UNION ALL ".join(queries)).toDF("sql_name", count_column)
        )

    counts_before = count_rows("rows_before")
    refresh.refresh_folder(spark, data_dir, warehouse.root.path)
    return counts_before.join(count_rows("rows_after"), "sql_name")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses into the raw table, one numbered record per row, and log the load."""
    warehouse = Warehouse.temporary(spark)
    bronze.ingest(warehouse, Inputs(spark, data_dir).responses)
    return flatten(warehouse.read(tables.RAW_RECORDS).drop("members"), "payload")


def response_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's top-level metadata and the number of raw rows storing each member."""
    responses = Inputs(spark, data_dir).responses
    warehouse = Warehouse.temporary(spark)
    bronze.load_raw(warehouse, responses)
    source_members, stored_members = (
        df.select("response_id", inline("members"))
        for df in (with_records(responses), warehouse.read(tables.RAW_RECORDS))
    )
    join_keys = ["response_id", "member_name"]
    counts = stored_members.groupBy(*join_keys).agg(count("*").alias("raw_rows"))
    return source_members.join(counts, join_keys, "left").fillna({"raw_rows": 0})


def ingestion_audit(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = SNAPSHOT_LOADED_AT
) -> DataFrame:
    """Log one load of all responses and return the audit table."""
    inputs = Inputs(spark, data_dir)
    warehouse = _warehouse_with_log(inputs)
    row_count = with_verdicts(inputs.responses).agg(F.sum("records")).first()[0]
    audit.log_load(warehouse, row_count or 0, loaded_at)
    return narrow_to_int(warehouse.read(tables.AUDIT_LOG), "row_count")


def silver_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a populated silver layer and return each table's schema and row count."""
    warehouse = Warehouse.copy_of(
        spark, Inputs(spark, data_dir).catalog, tables.SILVER_TABLES
    )
    silver.reset(warehouse)
    columns = create_small_dataframe(
        spark,
        (
            (table.name, ordinal, *column_info)
            for table in tables.SILVER_TABLES
            for ordinal, column_info in enumerate(
                warehouse.stored_types(table), start=1
            )
        ),
        "table_name string, ordinal int, column_name string, data_type string",
    )
    counts = refresh.get_row_counts(warehouse, tables.SILVER_TABLES)
    return columns.join(counts.drop("layer"), "table_name")


def silver_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four dimensions, with dense surrogate keys in order of first appearance."""
    warehouse = Warehouse.temporary(spark)
    silver.load_dimensions(warehouse, Inputs(spark, data_dir).records)
    return warehouse.catalog().members()


def silver_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed fact table, quarantining records that fail validation."""
    warehouse = Warehouse.temporary(spark)
    raw = Inputs(spark, data_dir).records
    _load_dimensions_and_fact(warehouse, raw, silver.FACT_DIMENSIONS)
    return warehouse.read(tables.MEDIA)


def silver_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer and return the union of the genre and star bridge tables."""
    warehouse = Warehouse.temporary(spark)
    raw = Inputs(spark, data_dir).records
    records_with_ids = _load_dimensions_and_fact(warehouse, raw, tables.DIMENSIONS)
    silver.load_bridges(warehouse, records_with_ids)
    return union_all(
        warehouse.read(bridge).select(
            lit(kind).alias("bridge"), "media_id", col(f"{kind}_id").alias("member_id")
        )
        for kind, bridge in tables.BRIDGES.items()
    )


def gold_flat_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard mart: one row per title, genre and star, with the median gross."""
    warehouse = Warehouse.temporary(spark)
    gold.load_flat_mart(warehouse, Inputs(spark, data_dir).catalog)
    return warehouse.read(tables.FLAT_MART)


def gold_director_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each director's mean gross, audience rating and critics' score."""
    warehouse = Warehouse.temporary(spark)
    gold.load_director_metrics(warehouse, Inputs(spark, data_dir).catalog)
    return warehouse.read(tables.DIRECTOR_METRICS)


def gold_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each genre's runtime, gross, votes, median ratings and title count."""
    warehouse = Warehouse.temporary(spark)
    gold.load_genre_metrics(warehouse, Inputs(spark, data_dir).catalog)
    return narrow_to_int(warehouse.read(tables.GENRE_METRICS), "genre_count_in_dataset")


def checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each gold stage that passes its constraint checks and return the load report."""
    warehouse = Warehouse.temporary(spark)
    gold.load_checked(warehouse, Inputs(spark, data_dir).catalog)
    return warehouse.read(gold.LOAD_REPORT)


def raw_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre metrics directly from raw records, without building a warehouse."""
    raw = Inputs(spark, data_dir).records
    genres, measures = run_concurrently(
        spark,
        [
            lambda: silver.dimension_rows(raw, "genre"),
            lambda: gold.compute_genre_measures(
                materialise(gold.compute_raw_genre_partials(raw)), "genre"
            ),
        ],
    )
    metrics = lookup_id(measures, genres, "genre").select(
        *tables.GENRE_METRICS.schema.names
    )
    return narrow_to_int(metrics, "genre_count_in_dataset")


def catalog_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as nested JSON and read it back, with each array joined by '|'."""
    export_dir = new_folder(spark, "export").path
    export.write_documents(Inputs(spark, data_dir).catalog, export_dir)
    return export.read_documents(spark, export_dir).withColumns(
        {
            "genres": array_join("genres", "|"),
            "stars": array_join("stars", "|"),
            "genre_count": size("genres"),
            "star_count": size("stars"),
        }
    )


def _load_dimensions_and_fact(
    warehouse: Warehouse, raw: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Load the given dimensions and the fact table, and return the records with their ids."""
    records_with_ids, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: records.with_fact_ids(raw),
            lambda: silver.load_dimensions(warehouse, raw, kinds),
        ],
    )
    silver.load_fact(warehouse, records_with_ids)
    return records_with_ids


def _warehouse_with_log(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    warehouse.replace(tables.AUDIT_LOG, inputs.log)
    return warehouse
