"""Export the cleaned catalogue as JSON Lines, with one nested document per title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct
from pyspark.sql.types import StructType

from cinestrata import tables
from cinestrata.operators.keys import lookup_name
from cinestrata.plans.silver import FACT_DIMENSIONS
from cinestrata.sources.catalog import Catalog

DOCUMENT_COLUMNS = """id bigint, title string, released_year int, user_rating decimal(2,1),
    overview string, gross_revenue_usd int, certificate string, director string,
    genres array<string>, stars array<string>"""


def documents(catalog: Catalog) -> DataFrame:
    """Return one row per title, with its known genres and stars as arrays sorted by id."""
    titles = catalog.media.withColumnRenamed("id", "media_id")
    for kind in FACT_DIMENSIONS:
        titles = lookup_name(titles, catalog[tables.DIMENSIONS[kind]], kind)
    for kind in tables.BRIDGES:
        # Drop links to unknown titles before aggregating, so orphans cannot build oversized arrays.
        links = lookup_name(
            catalog.links(kind), catalog[tables.DIMENSIONS[kind]], kind, "inner"
        )
        sorted_names = sort_array(collect_list(struct(f"{kind}_id", kind)))[kind]
        names_by_title = links.groupBy("media_id").agg(sorted_names.alias(kind))
        titles = titles.join(names_by_title, "media_id", "left")
        titles = titles.withColumn(f"{kind}s", coalesce(kind, array()))
    columns = StructType.fromDDL(DOCUMENT_COLUMNS).names
    return titles.withColumnRenamed("media_id", "id").select(*columns)


def write_documents(catalog: Catalog, export_dir: str) -> None:
    """Overwrite ``<export_dir>/titles`` with the documents. Missing values are written as null."""
    documents(catalog).write.json(
        f"{export_dir}/titles", mode="overwrite", ignoreNullFields=False
    )


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported documents, failing on any line that does not match the schema."""
    return spark.read.json(
        f"{export_dir}/titles", schema=DOCUMENT_COLUMNS, mode="FAILFAST"
    )
