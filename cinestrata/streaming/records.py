"""Streaming jobs over API responses and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinestrata import tables
from cinestrata.incremental.editions import get_used_ids
from cinestrata.operators.keys import assign_surrogate_keys
from cinestrata.operators.ordering import add_row_numbers
from cinestrata.operators.reshape import flatten
from cinestrata.plans import audit, gold
from cinestrata.plans import records as raw
from cinestrata.runtime.actions import map_concurrently
from cinestrata.sources import responses
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.inputs import RAW_MEDIA, RESPONSES
from cinestrata.sources.warehouse import Warehouse
from cinestrata.streaming.job import StreamJob, UpsertJob
from cinestrata.streaming.sinks import BatchLog, UpsertTable
from cinestrata.tables import Table


class BronzeIngest(StreamJob):
    """Appends each response's records to a raw table exactly once, with an audit row per batch."""

    sources = (RESPONSES,)
    table = Table(
        "bronze",
        "streamed_records",
        f"response_id bigint, item_index int, payload {tables.PAYLOAD_TYPE}",
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.records = BatchLog(warehouse.location(self.table), self.table.columns)
        self.quarantine = BatchLog(
            warehouse.quarantine_location("streamed_bad_responses"),
            "response_id bigint, status_code int, body string, verdict string",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self.detach(responses.with_records(batch_df))
        self.quarantine.write(batch_id, responses.filter_unusable(parsed_df))
        self.records.write(batch_id, responses.explode_records(parsed_df))
        audit_marker = self.folder / "audit" / f"{batch_id}.json"
        audit.log_load_once(
            self.warehouse, audit_marker, self.records.read([batch_id]).count()
        )

    def edition(self) -> DataFrame:
        """Return all ingested records, numbered in source order, for silver stages and merges."""
        numbered_df = add_row_numbers(
            self.result(), ["response_id", "item_index"], "record_pos"
        )
        return flatten(numbered_df.select("record_pos", "payload"), "payload")


class DimensionKeys(UpsertJob):
    """Appends each batch's new names to the four silver dimensions with new surrogate keys.

    Replaying a batch is idempotent because its names already exist. The job's own table tracks
    each name's first position, which a late-arriving record can still lower.
    """

    sources = (RAW_MEDIA,)
    output_mode = "update"
    table = Table(
        "silver",
        "first_mentions",
        "dimension string, name string, first_pos bigint",
        primary_key=("dimension", "name"),
    )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        mentions_df = raw.mentions(flatten(records_df, "payload"))
        return mentions_df.groupBy("dimension", "name").agg(
            F.min("record_pos").alias("first_pos")
        )

    def changes(self, names_df: DataFrame) -> dict[UpsertTable, DataFrame]:
        for table in tables.DIMENSIONS.values():
            # A previous attempt may have failed while creating the table.
            if not self.warehouse.has(self.table) and self.warehouse.is_half_written(
                table
            ):
                self.warehouse.append(table, self.warehouse.empty(table))

        def build_dimension_rows(dimension: str) -> DataFrame:
            dimension_df = names_df.filter(
                col("dimension") == dimension
            ).withColumnRenamed("name", dimension)
            return assign_surrogate_keys(
                dimension_df,
                dimension,
                ["first_pos"],
                get_used_ids(self.warehouse, dimension),
            )

        rows_by_dimension = map_concurrently(
            self.warehouse.spark, tables.DIMENSIONS, build_dimension_rows
        )
        inserts = {
            tables.DIMENSIONS[dimension]: df
            for dimension, df in rows_by_dimension.items()
        }
        self.warehouse.extend("stream_dimensions", inserts)
        return {self.rows: names_df}

    def result(self) -> DataFrame:
        members_df = Catalog(self.warehouse.read_or_empty).members()
        return members_df.join(super().result(), ["dimension", "name"])


class GenreMetrics(StreamJob):
    """Maintains exact genre metrics by merging partial aggregates across batches."""

    sources = (RAW_MEDIA,)
    table = Table(
        "gold", "live_genre_metrics", f"genre string, {tables.GENRE_MEASURES}"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.cells = BatchLog(
            self.folder / "cells", f"genre string, {gold.GENRE_PARTIAL_COLUMNS}"
        )
        self.quarantine = BatchLog(
            warehouse.quarantine_location("streamed_refused_records"),
            "record_pos bigint, field_name string, raw_value string, problem string",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = flatten(batch_df, "payload")
        self.quarantine.write(batch_id, raw.get_rejection_reasons(records_df))
        previous_df = self.cells.read([batch_id - 1]).drop("batch")
        partials_df = previous_df.unionByName(
            gold.compute_raw_genre_partials(records_df)
        )
        self.cells.write(batch_id, gold.merge_genre_partials(partials_df, "genre"))
        metrics_df = gold.compute_genre_measures(self.cells.read([batch_id]), "genre")
        self.warehouse.replace(self.table, metrics_df)
