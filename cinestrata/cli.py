"""Load, update and query a warehouse of ranked films and series."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cinestrata import registry
from cinestrata.incremental.gold import apply_snapshot, apply_readings, apply_responses
from cinestrata.incremental.repair import repair_silver
from cinestrata.plans import export, refresh, silver
from cinestrata.runtime import scratch
from cinestrata.runtime.session import build_session
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.responses import read_json_files
from cinestrata.sources.warehouse import IncompleteTable, LoadRejected, Warehouse
from cinestrata.streaming import readings, records
from cinestrata.tables import ALL_TABLES

logger = logging.getLogger(__name__)

STREAMING_JOBS = {
    job.table.name: job
    for job in (
        records.BronzeIngest,
        records.DimensionKeys,
        records.GenreMetrics,
        readings.LatestReading,
        readings.DailyActivity,
        readings.GenreTrend,
        readings.PollingSessions,
        readings.RankAlerts,
        readings.LoadLag,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 for a rejected load or an incomplete table."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_queries()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cinestrata").setLevel(logging.INFO)
    try:
        with scratch.scope():
            options.run(spark or build_session(options.master), options)
    except refresh.RefreshFailed as exc:
        if not isinstance(exc.__cause__, LoadRejected):
            raise
        logger.error("%s: %s", exc, exc.__cause__)
        return 1
    except (LoadRejected, IncompleteTable) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load landed responses into all bronze, silver and gold tables."""
    refresh_options = refresh.RefreshOptions(
        strict=options.strict,
        rating_range=options.rating_range and tuple(options.rating_range),
        renamed_keys=dict(options.renamed_key),
        stop_after=options.stop_after,
        resume=not options.start_over,
    )
    if options.json_files:
        responses = read_json_files(spark, options.input)
        refresh.refresh(
            _open_writable_warehouse(spark, options), responses, refresh_options
        )
    else:
        refresh.refresh_folder(spark, options.input, options.warehouse, refresh_options)


def _reset_silver(spark: SparkSession, options: Namespace) -> None:
    """Replace the silver tables with empty ones."""
    silver.reset(_open_writable_warehouse(spark, options))


def _repair_silver(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate films and clear orphaned foreign keys."""
    repair_silver(_open_writable_warehouse(spark, options))


def _merge_responses(spark: SparkSession, options: Namespace) -> None:
    """Load landed responses into an existing warehouse, preserving ids."""
    apply_responses(spark, options.input, options.warehouse)


def _merge_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Merge raw records into silver, preserving ids, and rebuild gold."""
    apply_snapshot(
        _open_writable_warehouse(spark, options), Inputs(spark, options.input).records
    )


def _merge_streamed(spark: SparkSession, options: Namespace) -> None:
    """Merge streamed bronze records into silver, preserving ids, and rebuild gold."""
    warehouse = _open_writable_warehouse(spark, options)
    apply_snapshot(warehouse, records.BronzeIngest(warehouse).edition())


def _merge_readings(spark: SparkSession, options: Namespace) -> None:
    """Apply readings to the fact table, the metrics and both marts."""
    apply_readings(
        _open_writable_warehouse(spark, options), Inputs(spark, options.input).readings
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a streaming table from the files that have landed since the last run."""
    job = STREAMING_JOBS[options.table](_open_writable_warehouse(spark, options))
    job.start(
        Inputs(spark, options.input),
        interval=options.interval,
        files_per_batch=options.files_per_batch,
        redelivery_horizon=options.redelivery_horizon,
    ).awaitTermination()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the silver catalog as nested JSON documents."""
    export.write_documents(
        Warehouse(spark, options.warehouse).catalog(), options.output
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Show the result of SQL that names the warehouse's tables, such as gold.genre_metrics."""
    streaming_tables = (job.table for job in STREAMING_JOBS.values())
    Warehouse(spark, options.warehouse).register([*ALL_TABLES, *streaming_tables])
    spark.sql(options.statement).show()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on an input directory, and show or save its result."""
    result = registry.get_all_queries()[options.query](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _open_writable_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.for_writing(spark, options.warehouse)


def _print_queries() -> None:
    for package in registry.PACKAGES:
        print(f"{package}:")
        for name, query in registry.get_package_queries(package).items():
            print(f"  {name:28}{query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("cinestrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *dir_args: str, **choices: list[str]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, allowed in choices.items():
            subparser.add_argument(
                argument, choices=allowed, metavar=argument, help="%(choices)s"
            )
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        return subparser

    add_arg = add_command("refresh", _refresh, "input", "warehouse").add_argument
    add_arg(
        "--strict", action="store_true", help="fail instead of setting bad rows aside"
    )
    add_arg(
        "--json-files",
        action="store_true",
        help="the input holds one response body per file",
    )
    add_arg(
        "--rating-range",
        nargs=2,
        type=float,
        metavar=("ABOVE", "UNDER"),
        help="both exclusive",
    )
    add_arg(
        "--renamed-key",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXPECTED", "SENT"),
    )
    add_arg("--stop-after", metavar="STAGE", help="pause behind this stage")
    add_arg("--start-over", action="store_true", help="abandon an unfinished run")

    add_command("reset-silver", _reset_silver, "warehouse")
    add_command("repair-silver", _repair_silver, "warehouse")
    add_command("merge-responses", _merge_responses, "input", "warehouse")
    add_command("merge-edition", _merge_snapshot, "input", "warehouse")
    add_command("merge-streamed", _merge_streamed, "warehouse")
    add_command("merge-readings", _merge_readings, "input", "warehouse")
    add_command("export", _export, "warehouse", "output")
    add_command("sql", _sql, "warehouse").add_argument(
        "statement", help="a Spark SQL query"
    )

    add_arg = add_command(
        "stream", _stream, "input", "warehouse", table=list(STREAMING_JOBS)
    ).add_argument
    add_arg(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    add_arg("--files-per-batch", type=int, help="split a backlog into batches")
    add_arg(
        "--redelivery-horizon",
        help="forget delivered ids after this long, such as '30 days'",
    )

    query_parser = add_command(
        "query", _query, "input", query=list(registry.get_all_queries())
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    return parser
