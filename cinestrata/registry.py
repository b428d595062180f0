"""Query registry. Each query takes a session and an input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "quality",
    "incremental",
    "reports",
    "streaming",
    "network",
    "estimates",
    "models",
    "steps",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module in definition order."""
    module = import_module(f"cinestrata.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
