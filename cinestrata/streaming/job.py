"""Base classes for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cinestrata.runtime import scratch
from cinestrata.runtime.actions import map_concurrently
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from cinestrata.streaming.sinks import PartitionRewrite, UpsertTable, key_bucket
from cinestrata.tables import Table


class StreamJob(ABC):
    """Base class for jobs that stream the ``sources`` input tables into ``table``.

    Checkpoints and state are stored in ``<warehouse>/_streams/<table>``, so a new instance on the
    same warehouse resumes where the previous one stopped.
    """

    sources: ClassVar[tuple[str, ...]]
    table: ClassVar[Table]
    output_mode: ClassVar[str] = "append"
    # Key column for deduplicating redelivered rows, for jobs that must process each row once.
    delivery_id: ClassVar[str | None] = None

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.folder = warehouse.root / "_streams" / self.table.name

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any that use Spark's state store."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent when the latest batch is replayed."""

    def result(self) -> DataFrame:
        """Return the output table as of the latest batch, or an empty one before the first."""
        return self.warehouse.read_or_empty(self.table)

    def start(
        self,
        inputs: Inputs,
        interval: str | None = None,
        files_per_batch: int | None = None,
        redelivery_horizon: str | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or if unset, process available files and stop.

        Deduplication state is retained indefinitely by default. Set ``redelivery_horizon`` (e.g.
        "30 days") if the source only redelivers rows within that period. The watermark uses arrival
        time, so late rows are not dropped. It cannot be added or removed once the job has run.
        """
        streams = [inputs.stream(name, files_per_batch) for name in self.sources]
        if self.delivery_id:
            streams = [
                _deduplicate_deliveries(stream, self.delivery_id, redelivery_horizon)
                for stream in streams
            ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_in_scope)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def drain(self, inputs: Inputs) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(inputs).awaitTermination()

    def detach(self, df: DataFrame) -> DataFrame:
        """Materialise a micro-batch and bind it to the warehouse's SparkSession.

        A stateful stream's session has adaptive query execution disabled, so it cannot split
        skewed partitions.
        """
        return scratch.materialise(df, self.warehouse.spark)

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            self.apply(batch, batch_id)


class UpsertJob(StreamJob):
    """Base class for jobs that upsert or delete rows by primary key.

    Partition rewrites for all tables are staged and recorded in a manifest before any is committed.
    A replayed batch therefore either finds the tables unchanged or completes the commit from the
    manifest.
    """

    # Internal state columns needed by later batches but not by readers of the table.
    working_columns: ClassVar[str] = ""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.rows = UpsertTable(warehouse, self.table, self.part, self.working_columns)
        self._tables = {self.table.name: self.rows}

    def part(self) -> Column:
        """Return the partition expression for the output table."""
        return key_bucket(*self.table.primary_key)

    def changes(self, batch: DataFrame) -> Mapping[UpsertTable, DataFrame]:
        """Return the rows to upsert or delete in each of the job's tables for this batch."""
        return {self.rows: batch}

    def working_table(
        self,
        name: str,
        schema: str,
        primary_key: str,
        partition_fn: Callable[[], Column],
    ) -> UpsertTable:
        """Register an internal state table that only this job reads."""
        spec = Table("_streams", f"{self.table.name}/{name}", schema, (primary_key,))
        self._tables[spec.name] = UpsertTable(self.warehouse, spec, partition_fn)
        return self._tables[spec.name]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully consumed, or Spark's state store cannot commit.
        batch_df = self.detach(batch)
        spark = self.warehouse.spark
        manifest, commit_marker = (
            self.folder / "batches" / f"{batch_id}.{ext}" for ext in ("json", "done")
        )
        if commit_marker.exists():
            return
        if not manifest.exists():
            changes = self.changes(batch_df)
            staged = map_concurrently(
                spark, changes, lambda sink: sink.prepare(changes[sink])
            )
            manifest.create_json(
                {sink.table.name: rewrite for sink, rewrite in staged.items()}
            )
        rewrites = {
            self._tables[name]: PartitionRewrite(*entry)
            for name, entry in manifest.read_json().items()
        }
        map_concurrently(spark, rewrites, lambda sink: sink.install(rewrites[sink]))
        commit_marker.create_json(True)


def _deduplicate_deliveries(
    stream: DataFrame, key_column: str, watermark_delay: str | None
) -> DataFrame:
    if watermark_delay is None:
        return stream.dropDuplicates([key_column])
    return (
        stream.withColumn("arrived_at", current_timestamp())
        .withWatermark("arrived_at", watermark_delay)
        .dropDuplicatesWithinWatermark([key_column])
        .drop("arrived_at")
    )
