"""The append-only audit log, with one row per load."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql.functions import col

from cinestrata.functions.dates import load_time
from cinestrata.operators.keys import get_max_id
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.files import Location
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import AUDIT_LOG

SOURCE_NAME = "ranking api"


def last_load_id(warehouse: Warehouse) -> int:
    """Return the largest load id, or 0 if no load has been logged."""
    return (
        get_max_id(warehouse.read(AUDIT_LOG), "load_id")
        if warehouse.has(AUDIT_LOG)
        else 0
    )


def log_load(
    warehouse: Warehouse,
    row_count: int,
    loaded_at: datetime | None = None,
    source_name: str = SOURCE_NAME,
) -> int:
    """Append a load to the audit log and return its id. ``loaded_at`` defaults to now."""
    load_id = last_load_id(warehouse) + 1
    audit_df = create_small_dataframe(
        warehouse.spark,
        [(load_id, source_name, row_count)],
        "load_id bigint, source_name string, row_count bigint",
    )
    warehouse.append(AUDIT_LOG, audit_df.withColumn("loaded_at", load_time(loaded_at)))
    return load_id


def log_load_once(
    warehouse: Warehouse,
    marker_file: Location,
    row_count: int,
    loaded_at: datetime | None = None,
) -> None:
    """Log a load idempotently: retrying with the same ``marker_file`` adds no duplicate row.

    The marker is written first and identifies the pending row, so a retry detects that row even
    if the first attempt failed right after appending it.
    """
    if marker_file.exists():
        marker = marker_file.read_json()
        loaded_at = datetime.fromisoformat(marker["loaded_at"])
        matches_timestamp = col("loaded_at") == load_time(loaded_at)
        matches_marker = matches_timestamp & (col("load_id") > marker["after"])
        if (
            warehouse.has(AUDIT_LOG)
            and not warehouse.read(AUDIT_LOG).filter(matches_marker).isEmpty()
        ):
            return
    else:
        loaded_at = loaded_at or datetime.now(UTC)
        marker_file.create_json(
            {"after": last_load_id(warehouse), "loaded_at": loaded_at.isoformat()}
        )
    log_load(warehouse, row_count, loaded_at)
