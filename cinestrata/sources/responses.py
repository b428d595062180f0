"""Parse ranking API responses: ``{"result": [record, ...]}`` bodies with an HTTP status code."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, posexplode

from cinestrata import tables
from cinestrata.operators.ordering import add_row_numbers
from cinestrata.runtime.scratch import materialise
from cinestrata.sources import envelope

cloudpickle.register_pickle_by_value(envelope)

_VERDICT_COLUMNS = (
    "response_id bigint, status_code int, body string, verdict string, records int"
)


def read_json_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in a directory as an HTTP 200 response body, assigning ids in path order."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    ids_df = materialise(
        add_row_numbers(files_df.select("path"), ["path"], "response_id")
    )
    return files_df.join(ids_df, "path").select(
        "response_id",
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("status_code"),
        col("content").cast("string").alias("body"),
    )


def with_verdicts(responses_df: DataFrame) -> DataFrame:
    """Return each response's ``verdict`` and ``records`` count, keeping the body only if unusable.

    The verdict is the first match in this order: http_error, not_json, no_result, empty, ok.
    """
    return _decode(responses_df, envelope.read_verdicts)


def with_records(
    responses_df: DataFrame, renamed_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Like ``with_verdicts``, but add ``items`` (raw payloads) and the body's other ``members``.

    ``renamed_keys`` maps each expected key to the key that this source uses instead.
    """
    renamed_keys = renamed_keys or {}
    if unknown_keys := renamed_keys.keys() - tables.FIELD_BY_SOURCE_KEY.keys():
        raise ValueError(f"not among the expected keys: {sorted(unknown_keys)}")
    source_keys = [renamed_keys.get(key, key) for key in tables.FIELD_BY_SOURCE_KEY]
    reader = partial(envelope.read_records, source_keys, tables.RAW_FIELDS)
    items_ddl = f"items array<{tables.PAYLOAD_TYPE}>"
    members_ddl = f"members {tables.MEMBERS_TYPE}"
    return _decode(responses_df, reader, items_ddl, members_ddl)


def with_key_types(responses_df: DataFrame) -> DataFrame:
    """Like ``with_verdicts``, but add ``seen``: the record count per key and JSON type."""
    key_types_ddl = "seen array<struct<json_key: string, json_type: string, n: bigint>>"
    return _decode(responses_df, envelope.read_key_types, key_types_ddl)


def is_usable() -> Column:
    """Return a predicate for decoded responses that can be loaded, including empty results."""
    return col("verdict").isin(*envelope.USABLE)


def filter_unusable(decoded_df: DataFrame) -> DataFrame:
    """Return the responses that cannot be loaded, with their bodies and verdicts."""
    return decoded_df.filter(~is_usable()).select(
        "response_id", "status_code", "body", "verdict"
    )


def explode_records(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``with_records`` output into rows of response id, 0-based index and payload struct."""
    records = posexplode("items").alias("item_index", "payload")
    return decoded_df.select("response_id", *extra_columns, records)


def _decode(
    responses_df: DataFrame, reader: Callable, *extra_columns_ddl: str
) -> DataFrame:
    input_df = responses_df.select(
        "response_id", "status_code", make_valid_utf8("body").alias("body")
    )
    return input_df.mapInArrow(
        reader, ", ".join([_VERDICT_COLUMNS, *extra_columns_ddl])
    )
