"""Resumable full refresh that loads landed responses into all thirteen tables.

Each run keeps a journal in ``<warehouse>/_runs/<number>``, with one file per completed stage. All
stages are idempotent, so a failed run can be resumed by rerunning it. The journal also stores an
input fingerprint; if the input has changed, the refresh restarts from the first stage instead.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from cinestrata import tables
from cinestrata.operators.reshape import union_all
from cinestrata.plans import audit, bronze, gold, silver
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import run_concurrently
from cinestrata.runtime.files import Location
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import Table

logger = logging.getLogger(__name__)

DONE = "done"
ALREADY_DONE = "done earlier"
FAILED = "failed"

_INPUT_FILE = "input.json"


class StageResult(NamedTuple):
    stage: str
    outcome: str
    ended_at: datetime


class RefreshFailed(Exception):
    """Raised when a stage fails. Later stages are skipped and the original error is chained."""

    def __init__(self, outcomes: Sequence[StageResult]) -> None:
        failed_stages = ", ".join(
            stage for stage, outcome, _ in outcomes if outcome == FAILED
        )
        super().__init__(f"stage {failed_stages} failed")
        self.outcomes = list(outcomes)


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for a refresh.

    Attributes:
        strict: Fail on an invalid response, a rejected record or a title without a director or
            genre, instead of quarantining it and continuing.
        rating_range: Keep only the records rated strictly between these bounds.
        renamed_keys: Mapping from expected JSON keys to the keys this source uses instead.
        loaded_at: Load timestamp for the audit log. Defaults to the current time.
        stop_after: Name of the last stage to run.
        resume: Resume the last run if it is incomplete and its input is unchanged.
        register: Register the tables in the session for SQL access, e.g. ``gold.genre_metrics``.
    """

    strict: bool = False
    rating_range: tuple[float, float] | None = None
    renamed_keys: Mapping[str, str] | None = None
    loaded_at: datetime | None = None
    stop_after: str | None = None
    resume: bool = True
    register: bool = True


class _Stage(NamedTuple):
    name: str
    writes: Sequence[Table]
    run: Callable[[], object]


def refresh_folder(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    options: RefreshOptions = RefreshOptions(),
) -> list[StageResult]:
    """Refresh the warehouse from the landed responses in ``input_dir``."""
    warehouse = Warehouse.for_writing(spark, warehouse_dir)
    return refresh(warehouse, Inputs(spark, input_dir).responses, options)


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> list[StageResult]:
    """Run the stages in order, skipping completed ones, and return a result for each.

    The gold stages depend only on silver, so they run concurrently.
    """
    get_fingerprint = cache(partial(_compute_input_fingerprint, responses, options))
    journal = _open_journal(warehouse, options.resume, get_fingerprint)
    stages = _build_stages(warehouse, responses, options, journal, get_fingerprint)
    stage_names = [stage.name for stage in stages]
    if options.stop_after not in (None, *stage_names):
        raise ValueError(
            f"unknown stage {options.stop_after!r}; the stages are {stage_names}"
        )

    selected_stages = stages[
        : stage_names.index(options.stop_after or stage_names[-1]) + 1
    ]
    gold_stages = [
        stage for stage in selected_stages if stage.writes[0] in tables.GOLD_TABLES
    ]
    results: list[StageResult] = []
    errors: list[Exception] = []

    def run_stage(stage: _Stage) -> StageResult:
        try:
            result = _run_stage_if_needed(
                stage, warehouse, journal / f"{stage.name}.json"
            )
        except Exception as error:
            errors.append(error)
            result = StageResult(stage.name, FAILED, datetime.now(UTC))
        level = logging.ERROR if result.outcome == FAILED else logging.INFO
        logger.log(level, "%s: %s at %s", *result)
        return result

    for group in [
        *([stage] for stage in selected_stages if stage not in gold_stages),
        gold_stages,
    ]:
        results += run_concurrently(
            warehouse.spark, (partial(run_stage, stage) for stage in group)
        )
        if errors:
            raise RefreshFailed(results) from errors[0]
    if selected_stages == stages:
        (journal / "finished.json").create_json(
            {"ended_at": datetime.now(UTC).isoformat()}
        )
    if options.register:
        warehouse.register()
    return results


def get_row_counts(
    warehouse: Warehouse, target_tables: Sequence[Table] = tables.ALL_TABLES
) -> DataFrame:
    """Read each table and return its ``layer``, ``table_name`` and ``row_count``."""
    return union_all(
        warehouse.read(table).select(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for table in target_tables
    )


def _build_stages(
    warehouse: Warehouse,
    responses: DataFrame,
    options: RefreshOptions,
    journal: Location,
    get_fingerprint: Callable[[], str],
) -> list[_Stage]:
    strict = options.strict

    def write_fingerprint() -> None:
        if not (journal / _INPUT_FILE).exists():
            (journal / _INPUT_FILE).create_json(get_fingerprint())

    def load_raw() -> None:
        bronze.load_raw(
            warehouse,
            responses,
            strict=strict,
            rating_range=options.rating_range,
            renamed_keys=options.renamed_keys,
        )

    def log_load() -> None:
        row_count = warehouse.read(tables.RAW_RECORDS).count()
        audit.log_load_once(
            warehouse, journal / "audit_ticket.json", row_count, options.loaded_at
        )

    read_records = partial(bronze.read_records, warehouse)
    return [
        _Stage(
            "bronze_ingest",
            [tables.RAW_RECORDS],
            lambda: run_concurrently(warehouse.spark, [load_raw, write_fingerprint]),
        ),
        _Stage("ingestion_audit", [tables.AUDIT_LOG], log_load),
        _Stage(
            "silver_dimensions",
            list(tables.DIMENSIONS.values()),
            lambda: silver.load_dimensions(warehouse, read_records()),
        ),
        _Stage(
            "silver_fact",
            [tables.MEDIA],
            lambda: silver.load_fact(warehouse, read_records(), strict=strict),
        ),
        _Stage(
            "silver_bridges",
            list(tables.BRIDGES.values()),
            lambda: silver.load_bridges(warehouse, read_records()),
        ),
        _Stage(
            "gold_flat_mart",
            [tables.FLAT_MART],
            lambda: gold.load_flat_mart(warehouse, warehouse.catalog()),
        ),
        _Stage(
            "gold_director_metrics",
            [tables.GOLD_DIRECTORS, tables.DIRECTOR_METRICS],
            lambda: gold.load_director_metrics(
                warehouse, warehouse.catalog(), strict=strict
            ),
        ),
        _Stage(
            "gold_genre_metrics",
            [tables.GENRE_METRICS],
            lambda: gold.load_genre_metrics(
                warehouse, warehouse.catalog(), strict=strict
            ),
        ),
    ]


def _run_stage_if_needed(
    stage: _Stage, warehouse: Warehouse, entry: Location
) -> StageResult:
    """Run a stage unless it has a journal entry and all its output tables are still intact."""
    entry_exists = entry.exists()
    if entry_exists and all(warehouse.has(table) for table in stage.writes):
        ended_at = datetime.fromisoformat(entry.read_json()["ended_at"])
        return StageResult(stage.name, ALREADY_DONE, ended_at)
    with scratch.scope():
        stage.run()
    ended_at = datetime.now(UTC)
    if not entry_exists:
        entry.create_json({"ended_at": ended_at.isoformat()})
    return StageResult(stage.name, DONE, ended_at)


def _compute_input_fingerprint(responses: DataFrame, options: RefreshOptions) -> str:
    """Fingerprint the responses, ignoring row order, and the options that affect the output."""
    row_hash = xxhash64("response_id", "status_code", "body").cast("decimal(38,0)")
    checksum = [
        str(value) for value in responses.agg(count("*"), F.sum(row_hash)).first()
    ]
    settings = [options.strict, options.rating_range, dict(options.renamed_keys or {})]
    return json.dumps(checksum + settings, sort_keys=True)


def _open_journal(
    warehouse: Warehouse, resume: bool, get_fingerprint: Callable[[], str]
) -> Location:
    runs_dir = warehouse.root / "_runs"
    last_run_id = max(
        (int(name) for name in runs_dir.children() if name.isdigit()), default=0
    )
    last_run = runs_dir / f"{last_run_id:06d}"
    if (
        resume
        and (last_run / _INPUT_FILE).exists()
        and not (last_run / "finished.json").exists()
    ):
        if (last_run / _INPUT_FILE).read_json() == get_fingerprint():
            return last_run
        logger.warning(
            "run %d had other input, so the refresh starts over", last_run_id
        )
    journal = runs_dir / f"{last_run_id + 1:06d}"
    journal.make_folder()
    return journal
