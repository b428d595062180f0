"""Title-level reports and catalogue-wide aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    pmod,
    when,
)

from cinestrata.functions import rounding
from cinestrata.functions.dates import decade
from cinestrata.operators.ordering import (
    RangeOrder,
    add_row_numbers,
    running_row_number,
    running_sum,
)
from cinestrata.operators.quantiles import exact_quantiles, overall_median
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog
from cinestrata.tables import MEASURES

GROSS = "gross_revenue_usd"

# Two fractional digits in this base distinguish any two fractions with vote-count denominators.
_FRACTION_BASE = 3_000_000_000


def weighted_chart(media: DataFrame, prior_votes: int = 25_000) -> DataFrame:
    """Rank titles by Bayesian average rating, adding ``prior_votes`` votes at the overall mean."""
    rated = media.filter(col("user_rating").isNotNull() & (col("no_of_votes") > 0))
    mean_tenths = (
        rated.agg(rounding.to_tenths(rounding.mean_rating("user_rating"))).first()[0]
        or 0
    )
    votes = col("no_of_votes").cast("long")
    rating_fractions = rated.select(
        "id",
        "list_rank",
        (votes * rounding.to_tenths("user_rating") + prior_votes * mean_tenths).alias(
            "points"
        ),
        (votes + prior_votes).alias("votes"),
    )
    order_by = [key.desc() for key in _fraction_sort_keys(col("points"), col("votes"))]
    return add_row_numbers(rating_fractions, [*order_by, "id"], "place").select(
        "id",
        (col("points") / (col("votes") * 10)).alias("weighted_rating"),
        "place",
        (col("list_rank") - col("place")).alias("places_gained"),
    )


def critic_audience_gaps(media: DataFrame) -> DataFrame:
    """Compute each title's critic-minus-audience gap, with its decade's mean and ``cume_dist``."""
    gaps = filter_not_null(media, "meta_score", "user_rating", "released_year").select(
        "id",
        decade("released_year").alias("decade"),
        (col("meta_score").cast("long") - rounding.to_tenths("user_rating")).alias(
            "gap"
        ),
    )
    gap_counts = materialise(gaps.groupBy("decade", "gap").count())
    decade_totals = gap_counts.groupBy("decade").agg(
        F.sum("count").alias("titles"),
        F.sum(col("gap") * col("count")).alias("gap_sum"),
    )
    cumulative_counts = (
        RangeOrder(gap_counts, ["gap"], ["decade"])
        .scan(gap_counts, at_most=running_sum("count"))
        .join(decade_totals, "decade")
    )
    return gaps.join(cumulative_counts, ["decade", "gap"]).select(
        *gaps.columns,
        (col("gap_sum") / col("titles")).alias("decade_mean_gap"),
        (col("at_most") / col("titles")).alias("gap_share"),
    )


def impute_gross(media: DataFrame) -> DataFrame:
    """Impute missing gross with the first available median: director, release year or overall."""
    titles = media.select("id", "director_id", "released_year", GROSS)
    observed = filter_not_null(titles, GROSS).select(
        "id",
        col(GROSS).cast("double").alias("filled_gross"),
        lit("given").alias("basis"),
    )
    missing = titles.filter(col(GROSS).isNull())
    for basis, key in {"director": "director_id", "year": "released_year"}.items():
        medians = exact_quantiles(
            filter_not_null(titles, key), [key], GROSS, {basis: 0.5}
        )
        missing = missing.join(materialise(medians), key, "left")
    median_cols = ("director", "year", "overall")
    basis = coalesce(*(when(col(c).isNotNull(), c) for c in median_cols), lit("none"))
    return observed.union(
        missing.withColumn("overall", overall_median(titles, GROSS)).select(
            "id", coalesce(*median_cols), basis
        )
    )


def gross_concentration(media: DataFrame) -> DataFrame:
    """Rank titles by descending gross and add the running total, running share and revenue tier."""
    positive_gross = media.filter(col(GROSS) > 0).select("id", GROSS)
    ranked = RangeOrder(positive_gross, [-col(GROSS), "id"]).scan(
        positive_gross, place=running_row_number(), running_gross=running_sum(GROSS)
    )
    preceding_gross = (col("running_gross") - col(GROSS)).cast("decimal(20)")

    def preceding_share_below(percent: int) -> Column:
        return preceding_gross * 100 < col("total").cast("decimal(20)") * percent

    tier = when(preceding_share_below(80), "head").when(
        preceding_share_below(95), "middle"
    )
    return ranked.withColumn("total", positive_gross.agg(F.sum(GROSS)).scalar()).select(
        *ranked.columns,
        (col("running_gross") / col("total")).alias("running_share"),
        tier.otherwise("tail").alias("tier"),
    )


def gross_outliers(media: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return titles whose gross is over ``iqr_multiplier`` IQRs outside their year's quartiles."""
    titles = filter_not_null(media, "released_year", GROSS).select(
        "id", "released_year", GROSS
    )
    quartiles = exact_quantiles(
        titles, ["released_year"], GROSS, {"q1": 0.25, "q3": 0.75}
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier
    side = when(col(GROSS) > col("q3") + margin, "high").when(
        col(GROSS) < col("q1") - margin, "low"
    )
    flagged = titles.join(materialise(quartiles), "released_year").withColumn(
        "side", side
    )
    return filter_not_null(flagged, "side").select(*titles.columns, "q1", "q3", "side")


def rating_bands(catalog: Catalog) -> DataFrame:
    """Count titles by certificate and rating band, grouping unknown certificates under null."""
    rating = col("user_rating")
    bands = {
        "below_6": rating < 6,
        **{f"from_{low}": (rating >= low) & (rating < low + 1) for low in (6, 7, 8)},
        "from_9": rating >= 9,
        "unrated": rating.isNull(),
        "titles": lit(True),
    }
    counts = catalog.media.groupBy("certificate_id").agg(
        *(count_if(condition).alias(name) for name, condition in bands.items())
    )
    return (
        counts.join(catalog.certificates, col("certificate_id") == col("id"), "full")
        .groupBy("id", "certificate")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in bands))
        .withColumnRenamed("id", "certificate_id")
    )


def cube(catalog: Catalog) -> DataFrame:
    """Compute totals for every grouping set of genre, decade and certificate.

    Rollups across genres skip the genre join to avoid double-counting multi-genre titles.
    Grouping sets are expanded from pre-aggregated rows rather than individual titles.
    """
    dims = ["decade", "certificate_id"]
    titles = catalog.titles(
        decade("released_year").alias("decade"), "certificate_id", *MEASURES
    )
    aggs = {
        "titles": count("*"),
        "total_gross": F.sum(GROSS),
        "total_votes": F.sum("no_of_votes"),
        "rating_sum": F.sum("user_rating"),
        "rated": count("user_rating"),
    }

    def aggregate_grouping_sets(df: DataFrame, genre_bit: int) -> DataFrame:
        base_agg = df.groupBy("genre_id", *dims).agg(
            *(c.alias(name) for name, c in aggs.items())
        )
        grouping_sets = [
            ["genre_id", *subset] for subset in (dims, dims[:1], dims[1:], [])
        ]
        return base_agg.groupingSets(grouping_sets, "genre_id", *dims).agg(
            (grouping_id() + genre_bit).cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in aggs),
        )

    by_genre = aggregate_grouping_sets(
        titles.join(catalog.media_genres, "media_id", "left"), 0
    )
    overall = aggregate_grouping_sets(
        titles.withColumn("genre_id", lit(None).cast("long")), 4
    )
    return by_genre.union(overall).select(
        "rolled_up",
        "genre_id",
        *dims,
        "titles",
        "total_gross",
        "total_votes",
        rounding.ratio("rating_sum", "rated").alias("mean_rating"),
    )


def _fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Expand a fraction by long division into integer sort keys that preserve its exact order."""
    digits = []
    for _ in range(3):
        digits.append(rounding.floor_divide(numerator, denominator))
        numerator = pmod(numerator, denominator) * _FRACTION_BASE
    return digits
