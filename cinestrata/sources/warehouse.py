"""File-based warehouse that stores each declared table as Parquet at ``<layer>/<name>``.

Assumes a single writer at a time. Rejected rows are written to ``quarantine/<name>``, and tables
are staged in ``_staging`` during validation.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cinestrata import tables
from cinestrata.operators.reshape import conform_to_schema
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import (
    map_concurrently,
    run_concurrently,
    create_small_dataframe,
)
from cinestrata.runtime.files import Location
from cinestrata.runtime.session import with_defaults
from cinestrata.sources import checks
from cinestrata.sources.catalog import Catalog
from cinestrata.tables import Table

_STAGING = "_staging"
_CHECKED = "checked.json"
_IN_PLACE = "in_place.json"
_OVERWRITE_WITHOUT_SUCCESS_MARKER = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class LoadRejected(Exception):
    """A stage's data failed validation, so none of its tables were modified."""


class ConstraintViolation(LoadRejected):
    """Candidate tables violated key constraints. ``violations`` counts invalid rows per table."""

    def __init__(self, stage: str, violations: Mapping[Table, int]) -> None:
        summary = ", ".join(
            f"{row_count} in {table}" for table, row_count in violations.items()
        )
        super().__init__(f"stage {stage} has rows that break constraints: {summary}")
        self.violations = dict(violations)


class IncompleteTable(Exception):
    """A table is missing or was only partially written."""


class Warehouse:
    """Reads, overwrites, appends to and publishes the declared tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = with_defaults(spark)
        self.root = Location(spark, root)

    @classmethod
    def for_writing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open a warehouse as its sole writer, recovering any interrupted publish."""
        warehouse = cls(spark, root)
        warehouse.recover()
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, scratch.new_folder(spark, "warehouse").path)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, catalog: Catalog, tables_to_copy: Iterable[Table]
    ) -> Warehouse:
        """Create a temporary warehouse with writable copies of the given catalog tables."""
        warehouse = cls.temporary(spark)
        warehouse.replace_all({table: catalog[table] for table in tables_to_copy})
        return warehouse

    def create_layers(self) -> None:
        for layer in tables.LAYERS:
            (self.root / layer).make_folder()

    def location(self, table: Table) -> Location:
        return self.root / table.layer / table.name

    def quarantine_location(self, name: str) -> Location:
        return self.root / "quarantine" / name

    def has(self, table: Table) -> bool:
        """Return whether the table exists and its write was committed."""
        return self.location(table).is_committed()

    def is_half_written(self, table: Table) -> bool:
        return self.location(table).exists() and not self.has(table)

    def is_newer(self, table: Table, than: Table) -> bool:
        """Return whether ``table`` exists and was committed after the table given by ``than``."""
        return self.location(table).committed_at() > self.location(than).committed_at()

    def read(self, table: Table) -> DataFrame:
        """Read the table, raising ``IncompleteTable`` if it is missing or partially written."""
        if not self.has(table):
            raise IncompleteTable(f"{table} is missing or half written in {self.root}")
        df = self.spark.read.schema(table.schema).parquet(self.location(table).path)
        return conform_to_schema(df, table.schema)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table was never written."""
        return self.read(table) if self.location(table).exists() else self.empty(table)

    def stored_types(self, table: Table) -> list[tuple[str, str]]:
        """Return the column names and types inferred from the table's Parquet files."""
        return self.spark.read.parquet(self.location(table).path).dtypes

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_small_dataframe(self.spark, [], table.columns)

    def catalog(self) -> Catalog:
        """Return a silver layer catalog. Create a new one after writes to avoid stale reads."""
        return Catalog(self.read)

    def register(self, tables_to_register: Iterable[Table] = tables.ALL_TABLES) -> None:
        """Register the given tables as SQL views named ``<layer>.<name>``, skipping missing ones.

        The views query the table directories, so they always reflect the current data, and dropping
        a view deletes no files.
        """

        def create_view(table: Table) -> None:
            table_path = self.location(table).path.replace("`", "``")
            query = (
                f"SELECT {', '.join(table.schema.names)} FROM parquet.`{table_path}`"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {query}")

        for layer in tables.LAYERS:
            database_path = (self.root / "_catalog" / layer).path.replace("'", r"\'")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{database_path}'"
            )
        map_concurrently(self.spark, filter(self.has, tables_to_register), create_view)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table without validating constraints. ``df`` must not read from it."""
        writer = self._writer(table, df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").save()

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        map_concurrently(
            self.spark, table_dfs, lambda table: self.replace(table, table_dfs[table])
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save()
        self.location(table).mark_committed()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, cast to the declared schema, without rewriting existing data."""
        self._writer(table, df).mode("append").save()

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Overwrite the named quarantine table with the rows rejected by a job's latest run."""
        df.write.mode("overwrite").parquet(self.quarantine_location(name).path)

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_location(name).path)

    def publish(
        self,
        stage: str,
        table_dfs: Mapping[Table, DataFrame],
        *,
        set_aside: Mapping[str, DataFrame] | None = None,
        new_rows: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Overwrite all of a stage's tables, or none of them if any violates a constraint.

        Uses write-audit-publish: each candidate is written once to a staging directory, validated
        and then moved into place, so it may read the table that it replaces. Violating rows are
        quarantined in ``<stage>_violations``; ``set_aside`` maps other quarantine names to their
        rows. When merging into tables that may contain orphaned foreign keys, pass ``new_rows`` to
        limit the foreign key checks to those rows.
        """
        with scratch.scope():
            staging_dir = self.staging_folder()

            def stage_table(table: Table) -> DataFrame:
                table_dir = staging_dir / str(table)
                _writer(table, table_dfs[table], table_dir).save()
                return self.spark.read.schema(table.schema).parquet(table_dir.path)

            writes = [partial(stage_table, table) for table in table_dfs]
            writes += [
                partial(self.quarantine, *entry) for entry in (set_aside or {}).items()
            ]
            candidate_dfs = dict(zip(table_dfs, run_concurrently(self.spark, writes)))
            fk_check_dfs = candidate_dfs if new_rows is None else new_rows
            violations = self._verify(stage, candidate_dfs, fk_check_dfs)
            if not violations:
                self.recover(table_dfs)
                (staging_dir / _CHECKED).create_json(
                    [str(table) for table in table_dfs]
                )
                self._move_into_place(staging_dir)
        if violations:
            raise ConstraintViolation(stage, violations)

    def extend(self, stage: str, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Append to all of a stage's tables, or to none if that would violate a constraint."""

        def materialise_new_rows(table: Table) -> DataFrame:
            return scratch.materialise(
                conform_to_schema(table_dfs[table], table.schema)
            )

        with scratch.scope():
            new_dfs = map_concurrently(self.spark, table_dfs, materialise_new_rows)
            candidate_dfs = {
                table: self.read_or_empty(table).union(df)
                for table, df in new_dfs.items()
            }
            violations = self._verify(stage, candidate_dfs, new_dfs)
            if not violations:
                map_concurrently(
                    self.spark,
                    new_dfs,
                    lambda table: self.append(table, new_dfs[table]),
                )
        if violations:
            raise ConstraintViolation(stage, violations)

    def recover(self, target_tables: Collection[Table] | None = None) -> None:
        """Complete publishes interrupted after validation, optionally only for ``target_tables``.

        Every write first runs recovery for its own table. An interrupted run is therefore completed
        before newer data is written, and can never overwrite it.
        """
        for name in (self.root / _STAGING).children():
            staging_dir = self.root / _STAGING / name
            if (
                not (staging_dir / _CHECKED).exists()
                or (staging_dir / _IN_PLACE).exists()
            ):
                continue
            if target_tables is None or any(
                (staging_dir / str(table)).exists() for table in target_tables
            ):
                self._move_into_place(staging_dir)

    def staging_folder(self) -> Location:
        """Return a new staging directory on the warehouse file system. It survives a failed run."""
        return scratch.new_folder(self.spark, "staging", inside=self.root / _STAGING)

    def _move_into_place(self, staging_dir: Location) -> None:
        """Replace the live tables with the validated staged ones. Safe to resume from any point."""

        def promote_table(name: str) -> None:
            target_dir = self.root / name.replace(".", "/")
            cleared_marker = staging_dir / f"{name}.emptied.json"
            if not cleared_marker.exists():
                self._vacate(target_dir)
                cleared_marker.create_json(True)
            (staging_dir / name).move_parts_to(target_dir)
            target_dir.mark_committed()

        map_concurrently(
            self.spark, (staging_dir / _CHECKED).read_json(), promote_table
        )
        (staging_dir / _IN_PLACE).create_json(True)

    def _vacate(self, target_dir: Location) -> None:
        """Create or clear a table directory, leaving it uncommitted so it cannot be read yet."""
        if not target_dir.exists():
            target_dir.make_folder()
            return
        # An empty partitioned write leaves no files; with no success marker it stays uncommitted.
        empty_writer = self.spark.sql("SELECT 0 AS part, 0 AS value WHERE false").write
        empty_writer.options(**_OVERWRITE_WITHOUT_SUCCESS_MARKER).parquet(
            target_dir.path, "overwrite", "part"
        )

    def _verify(
        self,
        stage: str,
        candidate_dfs: Mapping[Table, DataFrame],
        fk_check_dfs: Mapping[Table, DataFrame],
    ) -> dict[Table, int]:
        """Quarantine rows that violate a constraint and return their count per table."""

        def load_table(table: Table) -> DataFrame:
            return candidate_dfs[table] if table in candidate_dfs else self.read(table)

        pending_checks: list[checks.ConstraintCheck] = []
        for table, df in candidate_dfs.items():
            pending_checks += checks.build_key_checks(table, df)
            if table in fk_check_dfs:
                pending_checks += checks.build_foreign_key_checks(
                    table, fk_check_dfs[table], load_table
                )
        failed_checks = checks.find_failed_checks(pending_checks)
        if not failed_checks:
            return {}
        quarantine_name = f"{stage}_violations"
        self.quarantine(quarantine_name, checks.get_violating_rows(failed_checks))
        counts = dict(
            self.quarantined(quarantine_name).groupBy("table_name").count().collect()
        )
        return {check.table: counts[check.table.name] for check in failed_checks}

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        self.recover([table])
        return _writer(table, df, self.location(table))


def _writer(table: Table, df: DataFrame, target_dir: Location) -> DataFrameWriter:
    df = conform_to_schema(df, table.schema)
    if table.partitioned_by:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df = df.hint("rebalance", *table.partitioned_by)
    return (
        df.write.format("parquet")
        .option("path", target_dir.path)
        .partitionBy(*table.partitioned_by)
    )
