"""Builders for small input datasets. All titles, names and responses in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from cinestrata.tables import DIMENSIONS, FIELD_BY_SOURCE_KEY, RAW_FIELDS

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_RATING = pa.decimal128(2, 1)

SCHEMAS = {
    "api_responses": {
        "response_id": _ID,
        "fetched_at": _TIME,
        "status_code": _INT,
        "body": _TEXT,
    },
    "raw_media": {
        "record_pos": _ID,
        "payload": pa.struct(dict.fromkeys(RAW_FIELDS, _TEXT)),
    },
    "ingestion_log": {
        "load_id": _ID,
        "source_name": _TEXT,
        "loaded_at": _TIME,
        "row_count": _INT,
    },
    "rank_readings": {
        "reading_id": _ID,
        "load_id": _ID,
        "media_id": _ID,
        "fetched_at": _TIME,
        "list_rank": _INT,
        "user_rating": _RATING,
        "no_of_votes": _INT,
    },
    "stored_media": {
        "id": _ID,
        "list_rank": _INT,
        "title": _TEXT,
        "released_year": _INT,
        "poster_link": _TEXT,
        "certificate_id": _ID,
        "runtime_minutes": _INT,
        "user_rating": _RATING,
        "overview": _TEXT,
        "meta_score": _INT,
        "director_id": _ID,
        "no_of_votes": _INT,
        "gross_revenue_usd": _INT,
    },
    "stored_media_genres": {"media_id": _ID, "genre_id": _ID},
    "stored_media_stars": {"media_id": _ID, "star_id": _ID},
    **{
        f"stored_{dimension}s": {"id": _ID, dimension: _TEXT}
        for dimension in DIMENSIONS
    },
}


def write_inputs(data_dir: Path, **tables: list) -> str:
    """Write the given tables to an input directory, creating all other input tables empty."""
    return append_input_files(data_dir, **{**dict.fromkeys(SCHEMAS, ()), **tables})


def append_input_files(data_dir: Path | str, **tables: list) -> str:
    """Append a Parquet file to each named table. Rows are dicts or tuples of leading columns."""
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(data_dir)


def make_response(
    response_id: int, payloads: list[dict], status_code: int | None = 200
) -> tuple:
    """Build a response row whose JSON body contains the raw payloads under the API's keys."""
    result = [
        {
            key: payload[field]
            for key, field in FIELD_BY_SOURCE_KEY.items()
            if field in payload
        }
        for payload in payloads
    ]
    return (
        response_id,
        MONDAY,
        status_code,
        json.dumps({"status": True, "result": result}),
    )


def reading(
    reading_id: int,
    offset_minutes: float | None,
    media_id: int | None = 1,
    rank: int | None = 100,
    rating: str | None = "7.0",
    votes: int | None = 1000,
    load_id: int = 1,
) -> tuple:
    """Build a reading row fetched ``offset_minutes`` after ``MONDAY``."""
    fetched_at = None if offset_minutes is None else at(offset_minutes)
    return (
        reading_id,
        load_id,
        media_id,
        fetched_at,
        rank,
        rating and Decimal(rating),
        votes,
    )


def at(offset_minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=offset_minutes)
