"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet and reading it back. The copy survives the loss of any executor,
readers can prune its columns, and the optimiser learns its true size, so it is broadcast only when
it really is small. A join with a written side also shuffles both sides, which adaptive execution
needs in order to split a hot key; a join straight onto a ``groupBy`` of the same key does not.

Everything lives in folders with fresh random names, and only such folders are ever removed.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cinestrata.runtime.files import Location
from cinestrata.runtime.session import is_local

_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, _get_local_temp_folder())


def new_folder(
    spark: SparkSession, purpose: str, inside: Location | None = None
) -> Location:
    """Return a unique scratch path under ``inside``, which defaults to the shared directory."""
    folder = (
        inside or get_shared_folder(spark)
    ) / f"cinestrata-{purpose}-{uuid4().hex}"
    if current_scope := _scope.get():
        current_scope.folders.append(folder)
    return folder


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``df`` to Parquet and read it back, using the ``spark`` session if provided."""
    spark = spark or df.sparkSession
    folder = new_folder(spark, "table")
    df.write.parquet(folder.path)
    materialised_df = spark.read.schema(df.schema).parquet(folder.path)
    _folders[materialised_df] = folder
    return materialised_df


def get_materialised_location(df: DataFrame) -> Location | None:
    """Return the location of a DataFrame created by ``materialise``, or None for any other."""
    return _folders.get(df)


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialised DataFrames that are no longer needed. Others are ignored."""
    for df in dfs:
        if df in _folders:
            _delete_folder(_folders.pop(df))


def replace_checkpoint(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Materialise the next iteration's state, then release the previous checkpoint."""
    materialised_df = materialise(new_df)
    if old_df is not None:
        release(old_df)
    return materialised_df


class ScratchScope:
    """Tracks the scratch directories created inside a ``scope()`` block."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.folders: list[Location] = []
        self._outer = outer

    def spare(self, df: DataFrame) -> DataFrame:
        """Exclude a materialised DataFrame from cleanup, moving it to the outer scope if any."""
        self.folders.remove(_folders[df])
        if self._outer is not None:
            self._outer.folders.append(_folders[df])
        return df


@contextmanager
def scope() -> Iterator[ScratchScope]:
    """Delete the scratch directories created inside the block when it exits successfully.

    They are kept on failure, since they may hold the only copy of a table being overwritten.
    """
    current_scope = ScratchScope(_scope.get())
    token = _scope.set(current_scope)
    try:
        yield current_scope
    finally:
        _scope.reset(token)
    for folder in reversed(current_scope.folders):
        _delete_folder(folder)


def _delete_folder(scratch_folder: Location) -> None:
    file_system, path = scratch_folder.hadoop()
    file_system.delete(path, True)


@cache
def _get_local_temp_folder() -> str:
    """Return a temporary directory for local mode that is deleted at process exit."""
    folder = tempfile.mkdtemp(prefix="cinestrata-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
