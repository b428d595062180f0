"""Weekly chart history, rebuilt from readings that may be late, duplicated or incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lead,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from cinestrata.functions.dates import utc_week_start
from cinestrata.operators.keys import filter_matched_rows
from cinestrata.operators.selection import (
    filter_not_null,
    last_per_group,
    top_per_group,
)
from cinestrata.runtime.scratch import materialise
from cinestrata.tables import READING_ORDER, READING_VALUES


def weekly_chart(readings: DataFrame) -> DataFrame:
    """Build an end-of-week snapshot for each week with data, forward-filling older readings."""
    latest_readings = materialise(_latest_weekly_readings(readings, *READING_VALUES))
    # Only weeks present in the data are indexed, so an outlier date adds just one week.
    weeks = latest_readings.agg(sort_array(collect_set("week_start")).alias("weeks"))
    calendar = weeks.select(posexplode("weeks").alias("week_no", "week_start"))
    media_window = Window.partitionBy("media_id").orderBy("week_no")
    week_count = weeks.select(size("weeks")).scalar()
    next_reading_week = coalesce(lead("week_no").over(media_window), week_count)
    return (
        latest_readings.join(calendar, "week_start")
        .withColumn("last_week_no", next_reading_week - 1)
        .withColumn("week_no", explode(sequence("week_no", "last_week_no")))
        .withColumnRenamed("week_start", "read_in")
        .join(calendar, "week_no")
        .select(
            "week_start",
            "media_id",
            *READING_VALUES,
            "fetched_at",
            (col("read_in") < col("week_start")).alias("carried"),
        )
    )


def weekly_movers(readings: DataFrame, media: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's ``k`` largest week-over-week rank changes in each direction."""
    latest_readings = filter_matched_rows(
        _latest_weekly_readings(readings, "list_rank"), "media_id", media
    )
    previous_week_window = (
        Window.partitionBy("media_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_gain = col("previous_rank").cast("long") - col("closing_rank")
    rank_changes = (
        latest_readings.withColumnRenamed("list_rank", "closing_rank")
        .withColumn("previous_rank", F.max("closing_rank").over(previous_week_window))
        .filter(rank_gain != 0)
        .withColumn("direction", when(rank_gain > 0, "up").otherwise("down"))
        .withColumn("places_moved", F.abs(rank_gain))
    )
    order_by = [desc("places_moved"), "media_id"]
    top_movers = top_per_group(rank_changes, ["week_start", "direction"], order_by, k)
    titles = media.select(col("id").alias("media_id"), "title")
    return (
        materialise(top_movers)
        .join(titles, "media_id")
        .select(
            "week_start",
            "direction",
            "place",
            "media_id",
            "title",
            "previous_rank",
            "closing_rank",
            "places_moved",
        )
    )


def _latest_weekly_readings(readings: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest reading with a non-null rank for each title and week."""
    valid_readings = filter_not_null(
        readings, "media_id", "fetched_at", "list_rank"
    ).select(
        "media_id",
        utc_week_start("fetched_at").alias("week_start"),
        *READING_ORDER,
        *value_cols,
    )
    return last_per_group(valid_readings, ["media_id", "week_start"], READING_ORDER)
