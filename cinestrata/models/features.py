"""Title features and the train/holdout split shared by the models."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    log,
)

from cinestrata.functions.dates import decade
from cinestrata.sources.catalog import Catalog
from cinestrata.tables import MEASURES

HOLDOUT_MODULUS = 5

_MAX_VOCAB_SIZE = 2**31 - 1
_LOG_SCALED_COLUMNS = ("runtime_minutes", "no_of_votes", "gross_revenue_usd")


def is_held_out(id_col: str = "id") -> Column:
    """Return whether a title is held out of training for evaluation. It is still scored."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def build_title_features(catalog: Catalog, target: str) -> DataFrame:
    """Return each title's ``id``, ``director_id``, ``held_out``, target and non-target features.

    ``numbers`` has two entries per measure, its value (0 if null) and a missing indicator, so no
    imputation is needed. ``tags`` holds the decade, certificate and linked genres.
    """
    numeric_features = []
    for name in MEASURES:
        if name != target:
            value = (
                log(name) if name in _LOG_SCALED_COLUMNS else col(name).cast("double")
            )
            numeric_features += [
                coalesce(value, lit(0.0)),
                value.isNull().cast("double"),
            ]

    tags = [_format_tag("decade", decade("released_year"))]
    if target != "certificate_id":
        tags.append(_format_tag("certificate", col("certificate_id")))
    genre_tags = catalog.media_genres.groupBy(col("media_id").alias("id")).agg(
        collect_set(_format_tag("genre", col("genre_id"))).alias("genre_tags")
    )
    return catalog.media.join(genre_tags, "id", "left").select(
        "id",
        "director_id",
        target,
        is_held_out().alias("held_out"),
        array_to_vector(array(*numeric_features)).alias("numbers"),
        concat(array(*tags), coalesce("genre_tags", array())).alias("tags"),
    )


def build_feature_stages() -> list[Estimator | Transformer]:
    """Return pipeline stages that assemble ``numbers`` and ``tags`` into a ``features`` vector."""
    return [
        CountVectorizer(
            inputCol="tags",
            outputCol="tag_flags",
            vocabSize=_MAX_VOCAB_SIZE,
            binary=True,
        ),
        VectorAssembler(inputCols=["numbers", "tag_flags"], outputCol="features"),
    ]


def _format_tag(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value)
