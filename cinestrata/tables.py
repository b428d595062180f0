"""Warehouse table definitions: layers, schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition. A foreign key pairs a column with the table whose ``id`` it refers to."""

    layer: str
    name: str
    columns: str
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, Table], ...] = ()
    partitioned_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


LAYERS = ("bronze", "silver", "gold")

# Maps each record key sent by the ranking API to its raw field name.
FIELD_BY_SOURCE_KEY = {
    "rank": "list_rank",
    "Series_Title": "series_title",
    "Released_Year": "released_year",
    "Poster_Link": "poster_link",
    "Certificate": "certificate",
    "Runtime": "runtime",
    "Genre": "genre",
    "User_Rating": "user_rating",
    "Overview": "overview",
    "Meta_score": "meta_score",
    "Director": "director",
    "Star1": "star1",
    "Star2": "star2",
    "Star3": "star3",
    "Star4": "star4",
    "No_of_Votes": "no_of_votes",
    "Gross": "gross",
}
RAW_FIELDS = tuple(FIELD_BY_SOURCE_KEY.values())
STAR_FIELDS = ("star1", "star2", "star3", "star4")
GENRE_SEPARATOR = ", "

# Every raw field is a string, so a malformed value can never change a column's type.
PAYLOAD_TYPE = "struct<" + ", ".join(f"{field}: string" for field in RAW_FIELDS) + ">"
# Response metadata sent alongside the records, such as status flags and messages.
MEMBERS_TYPE = (
    "array<struct<member_name: string, json_type: string, member_value: string>>"
)

RAW_RECORDS = Table(
    "bronze",
    "raw_ranked_media_data",
    f"""record_no bigint, response_id bigint, item_index int, payload {PAYLOAD_TYPE},
    members {MEMBERS_TYPE}""",
)
AUDIT_LOG = Table(
    "bronze",
    "ingestion_metadata",
    "load_id bigint, source_name string, loaded_at timestamp, row_count bigint",
    primary_key=("load_id",),
)


def _build_dimension_table(dimension: str) -> Table:
    return Table(
        "silver",
        f"{dimension}s",
        f"id bigint, {dimension} string",
        ("id",),
        unique=(dimension,),
    )


DIRECTORS = _build_dimension_table("director")
CERTIFICATES = _build_dimension_table("certificate")
GENRES = _build_dimension_table("genre")
STARS = _build_dimension_table("star")

MEDIA = Table(
    "silver",
    "ranked_media",
    """id bigint, list_rank int, title string, released_year int, poster_link string,
    certificate_id bigint, runtime_minutes int, user_rating decimal(2,1), overview string,
    meta_score int, director_id bigint, no_of_votes int, gross_revenue_usd int""",
    primary_key=("id",),
    foreign_keys=(("certificate_id", CERTIFICATES), ("director_id", DIRECTORS)),
)
MEASURES = (
    "released_year",
    "runtime_minutes",
    "user_rating",
    "meta_score",
    "no_of_votes",
    "gross_revenue_usd",
)
MEDIA_GENRES = Table(
    "silver",
    "media_genres",
    "media_id bigint, genre_id bigint",
    primary_key=("media_id", "genre_id"),
    foreign_keys=(("media_id", MEDIA), ("genre_id", GENRES)),
)
MEDIA_STARS = Table(
    "silver",
    "media_stars",
    "media_id bigint, star_id bigint",
    primary_key=("media_id", "star_id"),
    foreign_keys=(("media_id", MEDIA), ("star_id", STARS)),
)

FLAT_MART = Table(
    "gold",
    "media_flat_mart",
    """id bigint, list_rank int, title string, released_year int, poster_link string,
    certificate string, runtime_minutes int, genre string, user_rating decimal(2,1),
    overview string, meta_score int, director string, star string, no_of_votes int,
    gross_revenue_usd int, median_gross_revenue_usd double, gross_given boolean""",
)
GOLD_DIRECTORS = Table("gold", "directors", DIRECTORS.columns, primary_key=("id",))
DIRECTOR_METRICS = Table(
    "gold",
    "director_metrics",
    """director_id bigint, mean_gross_revenue_usd int, mean_user_rating decimal(2,1),
    mean_meta_score int""",
    primary_key=("director_id",),
    foreign_keys=(("director_id", GOLD_DIRECTORS),),
)
GENRE_MEASURES = """mean_runtime_minutes int, total_gross_revenue_usd bigint,
    median_user_rating decimal(2,1), median_meta_score int, total_votes bigint,
    genre_count_in_dataset bigint"""
GENRE_METRICS = Table(
    "gold",
    "genre_metrics",
    f"genre_id bigint, genre string, {GENRE_MEASURES}",
    primary_key=("genre_id",),
)

# A reading is one snapshot of a title's changing metrics. The latest sorts last by these columns.
READING_ORDER = ("fetched_at", "reading_id")
READING_VALUES = ("list_rank", "user_rating", "no_of_votes")
READING_COLUMNS = """reading_id bigint, load_id bigint, media_id bigint, fetched_at timestamp,
    list_rank int, user_rating decimal(2,1), no_of_votes int"""

# Each key also names the dimension's string column, and ``<dimension>_id`` is its foreign key.
DIMENSIONS = {
    "director": DIRECTORS,
    "certificate": CERTIFICATES,
    "genre": GENRES,
    "star": STARS,
}
BRIDGES = {"genre": MEDIA_GENRES, "star": MEDIA_STARS}

SILVER_TABLES = (*DIMENSIONS.values(), MEDIA, *BRIDGES.values())
GOLD_TABLES = (FLAT_MART, GOLD_DIRECTORS, DIRECTOR_METRICS, GENRE_METRICS)
ALL_TABLES = (RAW_RECORDS, AUDIT_LOG, *SILVER_TABLES, *GOLD_TABLES)
