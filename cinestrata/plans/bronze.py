"""Bronze layer: raw records from the source service, numbered in source order."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cinestrata.operators.ordering import RangeOrder, running_sum
from cinestrata.operators.reshape import flatten
from cinestrata.plans import audit
from cinestrata.plans.records import rating_between
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import run_concurrently
from cinestrata.sources import responses as source
from cinestrata.sources.warehouse import LoadRejected, Warehouse
from cinestrata.tables import RAW_RECORDS

BAD_RESPONSES = "bad_responses"


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> int:
    """Overwrite the raw table, write an audit log entry and return the load id."""
    load_raw(warehouse, responses, strict=strict)
    return audit.log_load(warehouse, warehouse.read(RAW_RECORDS).count(), loaded_at)


def load_raw(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    strict: bool = False,
    rating_range: tuple[float, float] | None = None,
    renamed_keys: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the raw table with the records from all valid responses.

    Each record is stored with the other top-level JSON members of its response. Invalid responses
    are quarantined, and in ``strict`` mode they also fail the load. If ``rating_range`` is set,
    only records rated within that range (bounds exclusive) are loaded.
    """
    warehouse.create_layers()
    with scratch.scope():
        decoded = scratch.materialise(source.with_records(responses, renamed_keys))
        invalid_responses = source.filter_unusable(decoded)
        write_quarantine = partial(
            warehouse.quarantine, BAD_RESPONSES, invalid_responses
        )
        if strict and not invalid_responses.isEmpty():
            write_quarantine()
            raise LoadRejected(
                f"some responses are unusable; see the quarantine {BAD_RESPONSES}"
            )
        if rating_range:
            decoded = _filter_by_rating_range(decoded, *rating_range)
        run_concurrently(
            warehouse.spark,
            [
                write_quarantine,
                lambda: warehouse.replace(RAW_RECORDS, number_records(decoded)),
            ],
        )


def read_records(warehouse: Warehouse) -> DataFrame:
    """Read and flatten the raw table for silver, using the gap-free record numbers as ids."""
    raw = flatten(warehouse.read(RAW_RECORDS).select("record_no", "payload"), "payload")
    return raw.withColumnRenamed("record_no", "record_pos").withColumn(
        "id", col("record_pos")
    )


def number_records(decoded: DataFrame) -> DataFrame:
    """Explode decoded responses and assign ``record_no`` from their cumulative record counts."""
    counts = decoded.filter(col("records") > 0).select("response_id", "records")
    # Materialise the offsets so Spark knows their size when it chooses a join strategy.
    offsets = scratch.materialise(
        RangeOrder(counts, ["response_id"])
        .scan(counts, through=running_sum("records"))
        .select("response_id", (col("through") - col("records")).alias("before"))
    )
    records = source.explode_records(
        decoded.join(offsets, "response_id"), "before", "members"
    )
    return records.withColumn("record_no", col("before") + col("item_index") + 1).drop(
        "before"
    )


def _filter_by_rating_range(
    decoded: DataFrame, lower: float, upper: float
) -> DataFrame:
    filtered = F.filter(
        "items", lambda item: rating_between(item["user_rating"], lower, upper)
    )
    return decoded.withColumn("items", filtered).withColumn("records", size("items"))
