"""Helpers for managing metadata files and directories through the Hadoop FileSystem API."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def hadoop(self) -> tuple[Any, Any]:
        """Return the JVM ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def is_committed(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker from a completed write."""
        return (self / "_SUCCESS").exists()

    def committed_at(self) -> int:
        """Return the last commit time in epoch milliseconds, or 0 if ``_SUCCESS`` is missing."""
        file_system, marker = (self / "_SUCCESS").hadoop()
        return (
            file_system.getFileStatus(marker).getModificationTime()
            if self.is_committed()
            else 0
        )

    def mark_committed(self) -> None:
        """Create or overwrite the ``_SUCCESS`` marker, as Spark does when a write completes."""
        file_system, marker = (self / "_SUCCESS").hadoop()
        file_system.create(marker, True).close()

    def move_parts_to(self, target: Location) -> None:
        """Move part files or partitions into ``target``, which must not already contain them."""
        for name in self.children("[^_.]*"):
            file_system, source_path = (self / name).hadoop()
            if not file_system.rename(source_path, (target / name).hadoop()[1]):
                raise OSError(f"could not move {self / name} to {target}")

    def make_folder(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def children(self, pattern: str = "*") -> list[str]:
        """List the direct child names matching a glob, or ``[]`` if the directory is missing."""
        file_system, path = (self / pattern).hadoop()
        return sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        )

    def create_json(self, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        file_system, path = self.hadoop()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        parent_dir = Location(self.spark, self.path.rpartition("/")[0])
        _, temp_path = (parent_dir / f".draft-{uuid4().hex}").hadoop()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def read_json(self) -> Any:
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
