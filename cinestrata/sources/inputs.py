"""Read input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestrata import tables
from cinestrata.operators.reshape import flatten
from cinestrata.runtime.files import Location
from cinestrata.runtime.session import with_defaults
from cinestrata.sources.catalog import Catalog

RESPONSES = "api_responses"
RAW_MEDIA = "raw_media"
INGESTION_LOG = "ingestion_log"
READINGS = "rank_readings"

# Export names of the silver tables from a previous load.
STORED_TABLES = {
    tables.MEDIA: "stored_media",
    tables.DIRECTORS: "stored_directors",
    tables.CERTIFICATES: "stored_certificates",
    tables.GENRES: "stored_genres",
    tables.STARS: "stored_stars",
    tables.MEDIA_GENRES: "stored_media_genres",
    tables.MEDIA_STARS: "stored_media_stars",
}

INPUT_SCHEMAS = {
    RESPONSES: "response_id bigint, fetched_at timestamp, status_code int, body string",
    RAW_MEDIA: f"record_pos bigint, payload {tables.PAYLOAD_TYPE}",
    INGESTION_LOG: "load_id bigint, source_name string, loaded_at timestamp, row_count int",
    READINGS: tables.READING_COLUMNS,
    **{name: table.columns for table, name in STORED_TABLES.items()},
}


class Inputs:
    """Reads tables from an input directory using their declared schemas."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = with_defaults(spark)
        self.folder = Location(spark, input_dir)

    def location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single file path, but accepts a glob matching one file.
        return reader.parquet((self.folder / f"{{{name}.parquet}}").path)

    @property
    def responses(self) -> DataFrame:
        """Raw responses from the ranking API; ``response_id`` gives the source order."""
        return self.read(RESPONSES)

    @property
    def records(self) -> DataFrame:
        """Raw records flattened to 17 string fields; ``record_pos`` gives the source order."""
        return flatten(self.read(RAW_MEDIA), "payload")

    @property
    def log(self) -> DataFrame:
        """The ingestion log, with one audit row per previous load."""
        return self.read(INGESTION_LOG)

    @property
    def readings(self) -> DataFrame:
        """Snapshots of a title's rank, rating and votes; rows sharing an id are exact duplicates."""
        return self.read(READINGS)

    @property
    def catalog(self) -> Catalog:
        """A catalog of the stored silver tables."""
        return Catalog(lambda table: self.read(STORED_TABLES[table]))
