"""Merge a feed of late-arriving, duplicate or incomplete readings into the stored titles."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from cinestrata import tables
from cinestrata.operators.ordering import RangeOrder, running_sum
from cinestrata.operators.selection import filter_not_null
from cinestrata.runtime import scratch
from cinestrata.runtime.actions import run_concurrently
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.warehouse import Warehouse
from cinestrata.tables import READING_ORDER, READING_VALUES, Table

INVALID_READINGS = "unusable_readings"

APPLIED_READINGS = Table("silver", "applied_readings", tables.READING_COLUMNS)
# The latest non-null reading for each title and value column.
LATEST_VALUES = Table(
    "silver",
    "latest_values",
    """id bigint, list_rank struct<fetched_at: timestamp, reading_id: bigint, value: int>,
    user_rating struct<fetched_at: timestamp, reading_id: bigint, value: decimal(2,1)>,
    no_of_votes struct<fetched_at: timestamp, reading_id: bigint, value: int>""",
)
RATING_HISTORY = Table(
    "silver",
    "rating_history",
    """media_id bigint, version_no bigint, user_rating decimal(2,1), valid_from timestamp,
    valid_to timestamp, is_current boolean, readings bigint""",
)


def merge_readings(warehouse: Warehouse, feed: DataFrame) -> None:
    """Update the fact table's rank, rating and votes.

    The feed is merged against ``LATEST_VALUES``, so loads are idempotent and can be applied in any
    order. Valid readings are logged in ``APPLIED_READINGS``. Each merge reads only the part of
    that log within the feed's ``reading_id`` range.
    """
    with scratch.scope():
        media = warehouse.read(tables.MEDIA)
        reason = when(isnull("id"), "unknown_title").when(
            isnull("fetched_at"), "no_time"
        )
        validated_feed = materialise(
            feed.distinct()
            .join(media.select("id"), col("media_id") == col("id"), "left")
            .select(*feed.columns, reason.alias("reason"))
        )

        valid_readings = new_readings = validated_feed.filter(col("reason").isNull())
        if warehouse.has(APPLIED_READINGS):
            min_id, max_id = valid_readings.agg(
                F.min("reading_id"), F.max("reading_id")
            ).first()
            in_range = col("reading_id").between(min_id, max_id)
            applied_readings = warehouse.read(APPLIED_READINGS).filter(in_range)
            new_readings = valid_readings.join(
                applied_readings, "reading_id", "left_anti"
            )

        def update_titles() -> None:
            existing = warehouse.read_or_empty(LATEST_VALUES)
            latest = materialise(
                _latest(
                    _to_timestamped_values(valid_readings, READING_VALUES).union(
                        existing
                    )
                )
            )
            updated_tables = {
                tables.MEDIA: _apply_latest_values(media, latest),
                LATEST_VALUES: latest,
            }
            warehouse.publish("readings_merge", updated_tables, new_rows={})

        run_concurrently(
            warehouse.spark,
            [
                update_titles,
                lambda: warehouse.append(APPLIED_READINGS, new_readings),
                lambda: warehouse.quarantine(
                    INVALID_READINGS, filter_not_null(validated_feed, "reason")
                ),
            ],
        )


def with_latest_values(
    media: DataFrame, readings: DataFrame, columns: Sequence[str] = READING_VALUES
) -> DataFrame:
    """Update each title's ``columns`` with the latest non-null values from timestamped readings."""
    valid_readings = filter_not_null(readings, "media_id", "fetched_at")
    return _apply_latest_values(
        media, materialise(_latest(_to_timestamped_values(valid_readings, columns)))
    )


def _to_timestamped_values(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wrap non-null values in structs that sort by reading order, so ``max`` picks the latest."""
    value_structs = (
        when(isnotnull(name), struct(*READING_ORDER, col(name).alias("value"))).alias(
            name
        )
        for name in columns
    )
    return readings.select(col("media_id").alias("id"), *value_structs)


def _latest(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(*(F.max(name).alias(name) for name in df.columns[1:]))


def _apply_latest_values(media: DataFrame, latest: DataFrame) -> DataFrame:
    columns = latest.columns[1:]
    return (
        media.join(latest.select("id", struct(*columns).alias("_latest")), "id", "left")
        .withColumns(
            {name: coalesce(f"_latest.{name}.value", name) for name in columns}
        )
        .select(*media.columns)
    )


def find_changed_titles(
    before: DataFrame, after: DataFrame, columns: Sequence[str] = READING_VALUES
) -> DataFrame:
    """Return ``id``, ``director_id`` and ``released_year`` of titles whose ``columns`` changed."""
    old_values = before.select("id", *(col(name).alias(f"_{name}") for name in columns))
    is_unchanged = reduce(
        operator.and_, (col(name).eqNullSafe(col(f"_{name}")) for name in columns)
    )
    return (
        after.join(old_values, "id")
        .filter(~is_unchanged)
        .select("id", "director_id", "released_year")
    )


def build_rating_history(readings: DataFrame) -> DataFrame:
    """Build the ``RATING_HISTORY`` rows: an SCD Type 2 history of each title's rating."""
    ratings = materialise(
        filter_not_null(readings, "media_id", "fetched_at", "user_rating")
        .groupBy("media_id", "fetched_at")
        .agg(max_by("user_rating", "reading_id").alias("user_rating"))
    )
    order = RangeOrder(ratings, ["fetched_at"], ["media_id"])
    opens_version = ~col("user_rating").eqNullSafe(col("before.user_rating"))
    flagged_ratings = materialise(
        order.scan(ratings, before=order.previous("user_rating")).select(
            *ratings.columns, opens_version.cast("int").alias("opens")
        )
    )
    # Copy each version's first reading into the previous version to set that version's valid_to.
    closes_version = col("closes") == 1
    return (
        order.scan(flagged_ratings, version_no=running_sum("opens"))
        .withColumn("closes", explode(sequence(lit(0), "opens")))
        .groupBy("media_id", (col("version_no") - col("closes")).alias("version_no"))
        .agg(
            min_by("user_rating", "fetched_at").alias("user_rating"),
            F.min("fetched_at").alias("valid_from"),
            F.max(when(closes_version, col("fetched_at"))).alias("valid_to"),
            (~bool_or(closes_version)).alias("is_current"),
            count_if(~closes_version).alias("readings"),
        )
        .filter(col("version_no") > 0)
    )
