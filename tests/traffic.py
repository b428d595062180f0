"""Measure a job's shuffle volume using statistics from the executed plans of its writes."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cinestrata.runtime.session import with_defaults

_SHUFFLE_STAGE_PATTERN = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=(\S+)\)\n\W*Exchange"
)
_BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


@dataclass
class ShuffleMetrics:
    """Per-shuffle row counts (``rows``) and uncompressed sizes in bytes (``sizes``)."""

    rows: list[float] = field(default_factory=list)
    sizes: list[float] = field(default_factory=list)


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled to mimic large-table query plans."""
    session = with_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def measure_shuffles(job: Callable[[], object]) -> ShuffleMetrics:
    metrics = ShuffleMetrics()

    def instrument(write_method):
        def wrapper(writer, *args, **kwargs):
            execution = writer._df._jdf.queryExecution()
            execution.toRdd().count()
            plan = writer._spark._jvm.PythonSQLUtils.explainString(
                execution, "formatted"
            )
            for size, unit, row_count in _SHUFFLE_STAGE_PATTERN.findall(plan):
                metrics.rows.append(float(row_count))
                metrics.sizes.append(float(size) * _BYTES_PER_UNIT[unit])
            write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
            )
        job()
    assert metrics.rows, "no shuffle was seen"
    return metrics
