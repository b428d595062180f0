"""SparkSession creation and default Spark configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime configs that can be set on an existing session. They never affect results.
SQL_DEFAULTS = {
    # Optimize skewed joins even when doing so adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds all partitions of one side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, so they are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allow generated code to be reused across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Configs that only take effect when the session is created.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession. Omit ``master`` when using ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("cinestrata")
    if master:
        builder = builder.master(master)
    return with_defaults(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def with_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding configs already set on the session."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        # A streaming query would otherwise open 200 state stores on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
