"""Queries that run the streaming jobs on an input directory.

Each query streams entire input tables into a temporary warehouse and returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestrata.operators.reshape import flatten, narrow_to_int
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from cinestrata.streaming import readings, records
from cinestrata.streaming.job import StreamJob


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each response to the raw table exactly once, across a restart."""
    raw_df = _run_with_restart(
        records.BronzeIngest(Warehouse.temporary(spark)), data_dir
    )
    return flatten(raw_df, "payload")


def stream_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four dimensions incrementally, with stable surrogate keys."""
    return _run_with_restart(
        records.DimensionKeys(Warehouse.temporary(spark)), data_dir
    )


def stream_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre metrics, including exact medians, incrementally from raw records."""
    metrics = _run_with_restart(
        records.GenreMetrics(Warehouse.temporary(spark)), data_dir
    )
    return narrow_to_int(metrics, "genre_count_in_dataset")


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live chart from the latest reading for each title."""
    return _run_with_restart(
        readings.LatestReading(Warehouse.temporary(spark)), data_dir
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated readings per title and day."""
    return _run_with_restart(
        readings.DailyActivity(Warehouse.temporary(spark)), data_dir
    )


def stream_rank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for rank jumps and vote count decreases between consecutive readings."""
    return _run_with_restart(readings.RankAlerts(Warehouse.temporary(spark)), data_dir)


def stream_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating and best rank over a seven-day sliding window."""
    catalog = Inputs(spark, data_dir).catalog
    return _run_to_completion(
        readings.GenreTrend(Warehouse.temporary(spark), catalog), data_dir
    )


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each title's fetches into sessions to show where polling consumes the API quota."""
    return _run_to_completion(
        readings.PollingSessions(Warehouse.temporary(spark)), data_dir
    )


def stream_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's ingestion lag and flag readings with no audit log entry."""
    return _run_to_completion(readings.LoadLag(Warehouse.temporary(spark)), data_dir)


def _run_with_restart(job: StreamJob, data_dir: str) -> DataFrame:
    """Run the job to completion, then restart it as a new instance, which must be a no-op."""
    job.drain(Inputs(job.warehouse.spark, data_dir))
    return _run_to_completion(type(job)(job.warehouse), data_dir)


def _run_to_completion(job: StreamJob, data_dir: str) -> DataFrame:
    job.drain(Inputs(job.warehouse.spark, data_dir))
    return job.result()
