"""Exactly-once sinks on plain Parquet.

After a failure, Spark replays the last micro-batch with the same id. Each sink is idempotent: the
replay writes what the first attempt wrote, or would have written.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_date
from pyspark.sql.types import StructType

from cinestrata.functions import ColumnOrName
from cinestrata.functions.dates import to_utc_date
from cinestrata.operators.reshape import conform_to_schema
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.files import Location
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import Table

KEY_BUCKETS = 32
_NULL_DAY_PARTITION = -(2**31) + 1


def key_bucket(*key: str) -> Column:
    """Return a hash bucket partition expression for rows that are looked up by ``key``."""
    return pmod(F.hash(*key), lit(KEY_BUCKETS))


def day_number(timestamp: ColumnOrName) -> Column:
    """Return a UTC day partition expression for rows that arrive mostly in ``timestamp`` order."""
    return coalesce(unix_date(to_utc_date(timestamp)), lit(_NULL_DAY_PARTITION))


class BatchLog:
    """A table with one ``batch=<id>`` partition per micro-batch, overwritten on replay."""

    def __init__(self, location: Location, columns: str) -> None:
        self._folder = location
        self._columns = columns

    def write(self, batch_id: int, df: DataFrame) -> None:
        conformed_df = conform_to_schema(df, StructType.fromDDL(self._columns))
        conformed_df.write.mode("overwrite").parquet(self._partition(batch_id).path)
        self._folder.mark_committed()

    def has(self, batch_id: int) -> bool:
        return self._partition(batch_id).is_committed()

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        dir_names = self._folder.children("batch=*")
        latest_id = max(
            (int(name.removeprefix("batch=")) for name in dir_names), default=-1
        )
        return latest_id if latest_id < 0 or self.has(latest_id) else latest_id - 1

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed ones), including the ``batch`` column."""
        if batch_ids is None:
            batch_ids = range(self.last_batch() + 1)
        spark = self._folder.spark
        schema = f"{self._columns}, batch bigint"
        paths = [
            self._partition(batch_id).path for batch_id in batch_ids if batch_id >= 0
        ]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )

    def _partition(self, batch_id: int) -> Location:
        return self._folder / f"batch={batch_id}"


class PartitionRewrite(NamedTuple):
    """A staged rewrite: ``folder`` holds the new data, ``emptied`` lists partitions to truncate."""

    folder: str
    emptied: list[int]


class UpsertTable:
    """A keyed, partitioned table where a batch reads and rewrites only the affected partitions.

    ``partition_expr`` maps a row to a day or a hash bucket, which keeps the partition count small.
    The files may contain ``state_columns``, which later batches need but ``Warehouse.read`` omits.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        partition_expr: Callable[[], Column],
        state_columns: str = "",
    ) -> None:
        columns = ", ".join(filter(None, (table.columns, state_columns, "part int")))
        self.table = replace(table, columns=columns, partitioned_by=("part",))
        self._warehouse = warehouse
        self._part = partition_expr

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            partition for (partition,) in df.select(self._part()).distinct().collect()
        ]

    def stored_parts(self) -> list[int]:
        dir_names = self._warehouse.location(self.table).children("part=*")
        return [int(name.removeprefix("part=")) for name in dir_names]

    def read(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        paths = [
            self._folder(partition).path
            for partition in set(partitions) & set(self.stored_parts())
        ]
        empty_df = self._warehouse.empty(self.table).drop("part")
        reader = self._warehouse.spark.read.schema(empty_df.schema)
        return reader.parquet(*paths) if paths else empty_df

    def prepare(self, changes_df: DataFrame) -> PartitionRewrite:
        """Stage the merged contents of the affected partitions without modifying the table.

        Each change is an upsert by primary key, or a delete if its optional ``removed`` column is
        true. A row that moves to another partition must be deleted from its old one.
        """
        if scratch.get_materialised_location(changes_df) is None:
            changes_df = scratch.materialise(changes_df)
        affected_partitions = self.parts_of(changes_df)
        existing_df = self.read(affected_partitions)
        has_delete_flag = "removed" in changes_df.columns
        upserts_df = conform_to_schema(
            changes_df.filter(~col("removed")) if has_delete_flag else changes_df,
            existing_df.schema,
        )
        unchanged_df = existing_df.join(
            changes_df, list(self.table.primary_key), "left_anti"
        )
        staging_path = self._warehouse.staging_folder().path
        upserts_df.unionByName(unchanged_df).write.parquet(staging_path)
        remaining_partitions = (
            self.parts_of(self._prepared(staging_path))
            if has_delete_flag
            else affected_partitions
        )
        return PartitionRewrite(
            staging_path, sorted(set(affected_partitions) - set(remaining_partitions))
        )

    def install(self, rewrite: PartitionRewrite) -> None:
        """Overwrite the affected partitions with the staged data. This is idempotent."""
        self._warehouse.replace_partitions(self.table, self._prepared(rewrite.folder))
        for partition in rewrite.emptied:
            self.read([]).write.mode("overwrite").parquet(self._folder(partition).path)

    def _prepared(self, staging_path: str) -> DataFrame:
        staged_df = self._warehouse.spark.read.schema(self.table.schema).parquet(
            staging_path
        )
        return staged_df.withColumn("part", self._part())

    def _folder(self, partition: int) -> Location:
        return self._warehouse.location(self.table) / f"part={partition}"
