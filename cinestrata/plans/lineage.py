"""Record-level lineage for a refreshed warehouse. Does not modify the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    count_if,
    lit,
    when,
)

from cinestrata import tables
from cinestrata.operators.reshape import union_all
from cinestrata.plans.silver import REFUSED_RECORDS
from cinestrata.sources.warehouse import Warehouse


def trace_records(warehouse: Warehouse) -> DataFrame:
    """Return each raw record's fact id or rejected fields, and its usage in downstream tables.

    A refresh uses record numbers as fact ids, so one aggregation on that key covers all tables.
    """
    catalog = warehouse.catalog()
    directors, genres = map(
        warehouse.read, (tables.DIRECTOR_METRICS, tables.GENRE_METRICS)
    )
    count_sources = {
        "genre_links": catalog.media_genres,
        "star_links": catalog.media_stars,
        "mart_rows": warehouse.read(tables.FLAT_MART).withColumnRenamed(
            "id", "media_id"
        ),
    }
    flag_sources = {
        "in_director_metrics": catalog.titles("director_id").join(
            directors, "director_id", "semi"
        ),
        "in_genre_metrics": catalog.media_genres.join(genres, "genre_id", "semi"),
    }
    sources = {"fact_rows": catalog.titles(), **count_sources, **flag_sources}
    row_counts = (
        union_all(
            df.select(col("media_id").alias("record_no"), lit(name).alias("place"))
            for name, df in sources.items()
        )
        .groupBy("record_no")
        .agg(*(count_if(col("place") == name).alias(name) for name in sources))
    )
    ordered_fields = array_intersect(
        lit(list(tables.RAW_FIELDS)), collect_set("field_name")
    )
    rejections = (
        warehouse.quarantined(REFUSED_RECORDS)
        .groupBy(col("record_pos").alias("record_no"))
        .agg(array_join(ordered_fields, ",").alias("refused_fields"))
    )
    return (
        warehouse.read(tables.RAW_RECORDS)
        .join(row_counts, "record_no", "left")
        .join(rejections, "record_no", "left")
        .fillna(0, list(sources))
        .select(
            "record_no",
            "response_id",
            "item_index",
            when(col("fact_rows") > 0, col("record_no")).alias("media_id"),
            "refused_fields",
            *count_sources,
            *((col(name) > 0).alias(name) for name in flag_sources),
        )
    )
