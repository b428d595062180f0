"""Pre-load validation and schema drift checks for landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    inline,
    lit,
    sha2,
    struct,
    transform,
)

from cinestrata import tables
from cinestrata.plans.bronze import BAD_RESPONSES
from cinestrata.runtime.scratch import materialise
from cinestrata.sources import envelope
from cinestrata.sources import responses as source
from cinestrata.sources.warehouse import Warehouse


def validate_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Validate each response, quarantine the unusable ones, and flag duplicate bodies.

    Bodies are compared by their SHA-256 digest to avoid shuffling the full payloads.
    """
    verdicts = materialise(source.with_verdicts(responses))
    warehouse.quarantine(BAD_RESPONSES, source.filter_unusable(verdicts))
    digests = materialise(
        responses.select("response_id", sha2("body", 256).alias("digest")).join(
            verdicts.filter(col("verdict") == envelope.OK).select("response_id"),
            "response_id",
        )
    )
    originals = materialise(
        digests.groupBy("digest")
        .agg(F.min("response_id").alias("repeat_of"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = digests.join(originals, "digest").filter(
        col("repeat_of") < col("response_id")
    )
    return verdicts.join(duplicates, "response_id", "left").select(
        "response_id", "verdict", "records", "repeat_of"
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records by observed key and JSON type, and report missing expected keys."""
    expected_keys = list(tables.FIELD_BY_SOURCE_KEY)

    def build_absent_entry(key: Column) -> Column:
        counts = F.filter("seen", lambda entry: entry["json_key"] == key)["n"]
        present_count = aggregate(counts, lit(0).cast("long"), lambda acc, n: acc + n)
        return struct(
            key.alias("json_key"),
            lit("absent").alias("json_type"),
            (col("records") - present_count).alias("n"),
        )

    return (
        source.with_key_types(responses)
        .select(
            "response_id",
            inline(concat("seen", transform(lit(expected_keys), build_absent_entry))),
        )
        .filter(col("n") > 0)
        .groupBy(
            "json_key",
            "json_type",
            col("json_key").isin(expected_keys).alias("expected"),
        )
        .agg(
            F.sum("n").alias("records"),
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
        )
    )
