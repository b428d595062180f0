"""Gold layer: the flat mart and the director and genre metrics, built from a silver catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    percentile,
    when,
)

from cinestrata import tables
from cinestrata.functions import rounding
from cinestrata.operators.keys import (
    lookup_name,
    filter_matched_rows,
    filter_orphan_rows,
)
from cinestrata.operators.quantiles import aggregate_with_median, overall_median
from cinestrata.plans import records
from cinestrata.runtime.actions import run_concurrently, create_small_dataframe
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.warehouse import ConstraintViolation, Warehouse
from cinestrata.tables import Table

WITHOUT_DIRECTOR = "titles_without_director"
WITHOUT_GENRE = "titles_without_genre"

LOAD_REPORT = Table(
    "reports",
    "checked_load",
    "table_name string, stage string, candidate_rows bigint, violations bigint, published boolean",
)

_PARTIAL_SUM_COLUMNS = (
    "titles",
    "runtime_sum",
    "runtime_count",
    "gross_sum",
    "votes_sum",
)
GENRE_PARTIAL_COLUMNS = ", ".join(
    [
        "user_rating decimal(2,1)",
        "meta_score int",
        *(f"{name} bigint" for name in _PARTIAL_SUM_COLUMNS),
    ]
)


class TableLoadResult(NamedTuple):
    """The validation and publish result for one candidate table in ``load_checked``."""

    table_name: str
    stage: str
    candidate_rows: int
    violations: int
    published: bool


def load_all(warehouse: Warehouse) -> None:
    """Rebuild the four gold tables concurrently from the current silver layer."""
    catalog = warehouse.catalog()
    stages = (load_flat_mart, load_director_metrics, load_genre_metrics)
    run_concurrently(
        warehouse.spark, (partial(stage, warehouse, catalog) for stage in stages)
    )


def load_flat_mart(warehouse: Warehouse, catalog: Catalog) -> None:
    """Overwrite the mart. It has no constraints to validate, so it is written directly."""
    warehouse.replace(tables.FLAT_MART, build_flat_mart(catalog))


def load_director_metrics(
    warehouse: Warehouse, catalog: Catalog, *, strict: bool = False
) -> None:
    """Overwrite the gold directors and director metrics tables, publishing both or neither.

    Titles without a known director are quarantined and excluded. In ``strict`` mode they are
    included and violate the table's key constraints.
    """
    orphans = filter_orphan_rows(catalog.media, "director_id", catalog.directors)
    quarantined = {WITHOUT_DIRECTOR: orphans.select("id", "title", "director_id")}
    warehouse.publish(
        "director", _build_director_tables(catalog, strict), set_aside=quarantined
    )


def load_genre_metrics(
    warehouse: Warehouse, catalog: Catalog, *, strict: bool = False
) -> None:
    """Overwrite the genre metrics table.

    Titles without a genre are quarantined and excluded. In ``strict`` mode they are included and
    violate the table's primary key constraint.
    """
    unlinked = catalog.unlinked("genre", "title").withColumnRenamed("media_id", "id")
    frames = {tables.GENRE_METRICS: genre_metrics(catalog, keep_unlinked=strict)}
    warehouse.publish("genre", frames, set_aside={WITHOUT_GENRE: unlinked})


def load_checked(warehouse: Warehouse, catalog: Catalog) -> list[TableLoadResult]:
    """Run the three gold stages independently in strict mode.

    Constraint violations are reported, not raised. Results are also written to ``LOAD_REPORT``.
    """

    def run_mart_stage() -> list[TableLoadResult]:
        load_flat_mart(warehouse, catalog)
        row_count = warehouse.read(tables.FLAT_MART).count()
        return [TableLoadResult(tables.FLAT_MART.name, "mart", row_count, 0, True)]

    constrained = {
        "director": _build_director_tables(catalog, keep_orphans=True),
        "genre": {tables.GENRE_METRICS: genre_metrics(catalog, keep_unlinked=True)},
    }
    stages = [
        run_mart_stage,
        *(
            partial(_try_publish_stage, warehouse, *entry)
            for entry in constrained.items()
        ),
    ]
    results = [
        result
        for stage in run_concurrently(warehouse.spark, stages)
        for result in stage
    ]
    warehouse.replace(
        LOAD_REPORT,
        create_small_dataframe(warehouse.spark, results, LOAD_REPORT.columns),
    )
    return results


def build_flat_mart(catalog: Catalog, median_gross: Column | None = None) -> DataFrame:
    """Return one row per title, genre link and star link, with nulls for missing links.

    Names are looked up on the narrow tables, so the wide fact rows are shuffled only once, by id,
    and nothing is shuffled after the join fan-out.
    """
    # Spark splits skewed keys on either side of an inner join, but only on the left of a left join.
    # Give titles without stars a null link and use an inner join, so large casts are split too.
    link_counts = materialise(count_title_links(catalog))
    titles_without_stars = link_counts.filter(col("stars") == 0).select("media_id")
    stars = lookup_name(catalog.media_stars, catalog.stars, "star").drop("star_id")
    genres = lookup_name(catalog.media_genres, catalog.genres, "genre").drop("genre_id")
    title_attributes = catalog.titles("certificate_id", "director_id")
    title_attributes = lookup_name(
        title_attributes, catalog.certificates, "certificate"
    )
    title_attributes = lookup_name(title_attributes, catalog.directors, "director")
    if median_gross is None:
        median_gross = mart_median_gross(link_counts)
    return (
        catalog.media.withColumnRenamed("id", "media_id")
        .join(
            stars.unionByName(titles_without_stars, allowMissingColumns=True),
            "media_id",
        )
        .join(
            title_attributes.select("media_id", "certificate", "director"), "media_id"
        )
        .join(genres, "media_id", "left")
        .withColumnRenamed("media_id", "id")
        .withColumn("median_gross_revenue_usd", median_gross)
        .withColumn("gross_given", col("gross_revenue_usd").isNotNull())
        .select(*tables.FLAT_MART.schema.names)
    )


def count_title_links(catalog: Catalog) -> DataFrame:
    """Return each title's gross and its ``genres`` and ``stars`` link counts, in one shuffle."""
    rows = catalog.titles("gross_revenue_usd", lit("title").alias("kind"))
    for kind, bridge in tables.BRIDGES.items():
        rows = rows.union(catalog[bridge].select("media_id", lit(None), lit(kind)))
    counts = (
        count_if(col("kind") == k).alias(f"{k}s") for k in ("title", *tables.BRIDGES)
    )
    gross = F.max("gross_revenue_usd").alias("gross_revenue_usd")
    return (
        rows.groupBy("media_id")
        .agg(gross, *counts)
        .filter(col("titles") > 0)
        .drop("titles")
    )


def mart_median_gross(counts: DataFrame) -> Column:
    """Compute the median gross from ``count_title_links``, weighting titles by mart row count."""
    row_count = greatest("genres", lit(1)) * greatest("stars", lit(1))
    return overall_median(
        counts.withColumn("rows", row_count), "gross_revenue_usd", weight="rows"
    )


def director_metrics(media: DataFrame) -> DataFrame:
    """Compute the title count and mean gross, rating and critics' score per ``director_id``."""
    return media.groupBy("director_id").agg(
        count("*").alias("titles"),
        rounding.mean_int("gross_revenue_usd").alias("mean_gross_revenue_usd"),
        rounding.mean_rating("user_rating").alias("mean_user_rating"),
        rounding.mean_int("meta_score").alias("mean_meta_score"),
    )


def genre_metrics(catalog: Catalog, *, keep_unlinked: bool = False) -> DataFrame:
    """Compute the metrics per linked genre id. A title counts in full towards each of its genres.

    With ``keep_unlinked``, titles without a genre are aggregated into an extra row with a null id.
    """
    titles = catalog.media.withColumnRenamed("id", "media_id").join(
        catalog.media_genres, "media_id", "left" if keep_unlinked else "inner"
    )
    measures = compute_genre_measures(
        compute_genre_partials(titles, "genre_id"), "genre_id", catalog.media
    )
    title_count = when(col("genre").isNull(), 0).otherwise(
        col("genre_count_in_dataset")
    )
    return (
        lookup_name(measures, catalog.genres, "genre")
        .withColumn("genre_count_in_dataset", title_count)
        .select(*tables.GENRE_METRICS.schema.names)
    )


def compute_genre_partials(titles: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate by genre, rating and score into small, mergeable partials for exact medians."""
    return titles.groupBy(key, "user_rating", "meta_score").agg(
        count("*").alias("titles"),
        F.sum("runtime_minutes").alias("runtime_sum"),
        count("runtime_minutes").alias("runtime_count"),
        F.sum("gross_revenue_usd").alias("gross_sum"),
        F.sum("no_of_votes").alias("votes_sum"),
    )


def compute_raw_genre_partials(raw: DataFrame) -> DataFrame:
    """Apply ``compute_genre_partials`` directly to the valid raw records, keyed by genre name."""
    titles = records.parse_valid_records(raw).withColumn(
        "genre", explode(records.genre_names())
    )
    return compute_genre_partials(titles, "genre")


def merge_genre_partials(partials: DataFrame, key: str) -> DataFrame:
    """Merge the partial aggregates from multiple sets of titles."""
    sums = (F.sum(name).alias(name) for name in _PARTIAL_SUM_COLUMNS)
    return partials.groupBy(key, "user_rating", "meta_score").agg(*sums)


def compute_genre_measures(
    partials: DataFrame, key: str, score_source: DataFrame | None = None
) -> DataFrame:
    """Compute the six genre measures from the output of ``compute_genre_partials``."""
    mean_runtime = rounding.divide_half_even(
        F.sum("runtime_sum"), F.sum("runtime_count")
    )
    # Ratings have at most 199 distinct values, which bounds the size of the aggregation buffer.
    median_rating_tenths = percentile(
        rounding.to_tenths("user_rating"), 0.5, col("titles")
    )
    measures = [
        mean_runtime.cast("int").alias("mean_runtime_minutes"),
        F.sum("gross_sum").alias("total_gross_revenue_usd"),
        rounding.from_tenths(median_rating_tenths).alias("median_user_rating"),
        F.sum("votes_sum").alias("total_votes"),
        F.sum("titles").alias("genre_count_in_dataset"),
    ]
    summary = aggregate_with_median(
        partials, [key], measures, "meta_score", "titles", score_source
    )
    return summary.withColumn(
        "median_meta_score", rounding.nearest_int("median_meta_score")
    )


def _build_director_tables(
    catalog: Catalog, keep_orphans: bool
) -> dict[Table, DataFrame]:
    metrics = director_metrics(catalog.media)
    if not keep_orphans:
        metrics = filter_matched_rows(metrics, "director_id", catalog.directors)
    return {tables.GOLD_DIRECTORS: catalog.directors, tables.DIRECTOR_METRICS: metrics}


def _try_publish_stage(
    warehouse: Warehouse, stage: str, frames: dict[Table, DataFrame]
) -> Sequence[TableLoadResult]:
    violations: dict[Table, int] = {}
    try:
        warehouse.publish(stage, frames)
    except ConstraintViolation as error:
        violations = error.violations
    else:
        frames = {table: warehouse.read(table) for table in frames}
    return [
        TableLoadResult(
            table.name, stage, df.count(), violations.get(table, 0), not violations
        )
        for table, df in frames.items()
    ]
