"""Persistence for fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from cinestrata.runtime import scratch
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.files import Location

logger = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Model)


class ModelStore:
    """Stores a model's fitted stages, tables and metrics report in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    @classmethod
    def temporary(cls, spark: SparkSession) -> ModelStore:
        """Create a store backed by a new folder in the shared scratch space."""
        return cls(spark, scratch.new_folder(spark, "model").path)

    def save_model(self, model: Model, name: str = "model") -> None:
        model.write().overwrite().save((self.folder / name).path)

    def load_model(self, model_class: type[Fitted], name: str = "model") -> Fitted:
        return model_class.load((self.folder / name).path)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads the saved files."""
        df.write.mode("overwrite").parquet((self.folder / name).path)
        return self.load_table(name)

    def load_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.folder / name).path)

    def report(self, metrics: DataFrame) -> None:
        """Save a single row of metrics as the ``report`` table and log it."""
        logger.info(
            "%s: %s", self.folder, self.save_table("report", metrics).first().asDict()
        )

    def report_fit(self, iterations: int, max_iterations: int) -> None:
        """Save the convergence status as the ``fit`` table and warn if the fit did not converge."""
        rows = [(iterations, iterations < max_iterations)]
        schema = "iterations int, converged boolean"
        self.save_table("fit", create_small_dataframe(self.spark, rows, schema))
        if iterations >= max_iterations:
            logger.warning(
                "%s: no convergence in %d iterations", self.folder, max_iterations
            )
