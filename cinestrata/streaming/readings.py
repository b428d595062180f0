"""Streaming jobs over rank readings.

Readings can arrive days late and be redelivered at any time, so no job sets a watermark on the
fetch time. Spark's state store tracks reading IDs on disk, evenly partitioned by ID. Tables that
grow with the readings are partitioned by day, so a batch only processes the affected partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)

from cinestrata.functions.dates import MICROS_PER_SECOND, to_utc_date
from cinestrata.functions.rounding import exact_mean, floor_divide, ratio, to_tenths
from cinestrata.operators.keys import lookup_name
from cinestrata.operators.ordering import RangeOrder
from cinestrata.operators.selection import filter_not_null, last_per_group
from cinestrata.operators.skew import prepare_for_skew_join
from cinestrata.runtime.scratch import materialise
from cinestrata.sources.catalog import Catalog
from cinestrata.sources.inputs import INGESTION_LOG, READINGS
from cinestrata.sources.warehouse import Warehouse
from cinestrata.streaming.job import UpsertJob
from cinestrata.streaming.sinks import UpsertTable, day_number, key_bucket
from cinestrata.tables import READING_ORDER, Table

SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND
RANK_JUMP_THRESHOLD = 50
LATE_AFTER_SECONDS = 3600


class _DeduplicatedReadingsJob(UpsertJob):
    """Base job that deduplicates readings and drops those with a null media ID or fetch time."""

    sources = (READINGS,)
    delivery_id = "reading_id"

    def prepare(self, readings: DataFrame) -> DataFrame:
        return filter_not_null(readings, "media_id", "fetched_at")


class LatestReading(UpsertJob):
    """Maintain a live chart with the latest reading for each title."""

    sources = (READINGS,)
    output_mode = "update"
    table = Table(
        "gold",
        "live_chart",
        """media_id bigint, reading_id bigint, fetched_at timestamp, list_rank int,
        user_rating decimal(2,1), no_of_votes int""",
        primary_key=("media_id",),
    )

    def prepare(self, readings: DataFrame) -> DataFrame:
        valid_readings = filter_not_null(readings, "media_id", "fetched_at").drop(
            "load_id"
        )
        return last_per_group(valid_readings, ["media_id"], READING_ORDER)


class DailyActivity(_DeduplicatedReadingsJob):
    """Aggregate readings per title and UTC day."""

    output_mode = "update"
    table = Table(
        "gold",
        "daily_activity",
        """media_id bigint, fetch_day date, readings bigint, best_rank int, worst_rank int,
        mean_rating double, max_votes int""",
        primary_key=("media_id", "fetch_day"),
    )

    def part(self) -> Column:
        return unix_date("fetch_day")

    def prepare(self, readings: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(readings)
            .groupBy("media_id", to_utc_date("fetched_at").alias("fetch_day"))
            .agg(
                count("*").alias("readings"),
                F.min("list_rank").alias("best_rank"),
                F.max("list_rank").alias("worst_rank"),
                exact_mean("user_rating").alias("mean_rating"),
                F.max("no_of_votes").alias("max_votes"),
            )
        )


class GenreTrend(_DeduplicatedReadingsJob):
    """Compute each genre's mean rating and best rank over seven-day sliding windows.

    A window starts at every UTC midnight. Each batch is pre-aggregated by title and day before the
    join to the genre bridge table, then by genre and day before expanding into seven windows.
    """

    table = Table(
        "gold",
        "genre_trend",
        """genre_id bigint, window_start timestamp, genre string, readings bigint,
        mean_rating double, best_rank int""",
        primary_key=("genre_id", "window_start"),
    )
    working_columns = "tenths bigint, rated bigint"

    def __init__(self, warehouse: Warehouse, catalog: Catalog | None = None) -> None:
        """If ``catalog`` is omitted, each batch reads the warehouse's current silver layer."""
        super().__init__(warehouse)
        self.catalog = catalog

    def part(self) -> Column:
        return day_number("window_start")

    def changes(self, batch: DataFrame) -> dict[UpsertTable, DataFrame]:
        catalog = self.catalog or self.warehouse.catalog()
        key_columns = list(self.table.primary_key)
        agg_exprs = [
            *(F.sum(name).alias(name) for name in ("readings", "tenths", "rated")),
            F.min("best_rank").alias("best_rank"),
        ]
        day_start = F.window("fetched_at", "1 day").start
        daily_totals = batch.groupBy("media_id", day_start.alias("day")).agg(
            count("*").alias("readings"),
            F.sum(to_tenths("user_rating")).alias("tenths"),
            count("user_rating").alias("rated"),
            F.min("list_rank").alias("best_rank"),
        )
        new_totals = materialise(
            prepare_for_skew_join(daily_totals)
            .join(catalog.media_genres, "media_id")
            .groupBy("genre_id", "day")
            .agg(*agg_exprs)
            .withColumn("window_start", F.window("day", "7 days", "1 day").start)
            .drop("day")
        )
        stored_totals = self.rows.read(self.rows.parts_of(new_totals)).join(
            new_totals, key_columns, "left_semi"
        )
        merged_totals = (
            new_totals.union(stored_totals.select(*new_totals.columns))
            .groupBy(*key_columns)
            .agg(*agg_exprs)
        )
        trends = lookup_name(merged_totals, catalog.genres, "genre", "inner")
        return {
            self.rows: trends.withColumn(
                "mean_rating", ratio("tenths", col("rated") * 10)
            )
        }


class PollingSessions(_DeduplicatedReadingsJob):
    """Group each title's fetches into sessions separated by gaps of more than 30 minutes.

    Readings in the same half hour always share a session, so each batch is pre-aggregated to at
    most 48 spans per title and day. These are merged with the stored sessions, which a late
    reading may extend or combine.
    """

    table = Table(
        "gold",
        "polling_sessions",
        """media_id bigint, first_at timestamp, last_at timestamp, readings bigint,
        rank_spread bigint""",
        primary_key=("media_id", "first_at"),
    )
    working_columns = "best_rank int, worst_rank int"

    def part(self) -> Column:
        """Partition by the last day on which a reading could extend the session."""
        return day_number(timestamp_micros(unix_micros("last_at") + SESSION_GAP_MICROS))

    def changes(self, batch: DataFrame) -> dict[UpsertTable, DataFrame]:
        new_spans = materialise(_aggregate_half_hour_spans(batch))
        (min_day,) = new_spans.agg(F.min(day_number("first_at"))).first()
        if min_day is None:
            return {}
        candidates = self.rows.read(
            [day for day in self.rows.stored_parts() if day >= min_day]
        )
        stored_sessions = candidates.join(
            new_spans.select("media_id").distinct(), "media_id", "left_semi"
        )
        sessions = _get_changed_sessions(
            new_spans, stored_sessions.select(*new_spans.columns)
        )
        upserts = sessions.drop("absorbed").withColumn("removed", lit(False))
        deletes = sessions.select(
            "media_id", inline("absorbed"), lit(True).alias("removed")
        )
        rank_spread = col("worst_rank").cast("long") - col("best_rank")
        session_changes = upserts.unionByName(deletes, allowMissingColumns=True)
        return {self.rows: session_changes.withColumn("rank_spread", rank_spread)}


class RankAlerts(_DeduplicatedReadingsJob):
    """Alert on rank jumps and vote count decreases between a title's consecutive readings.

    Readings are ordered by event time, so a late one can also update or retract the next reading's
    alert. The ``calendar`` table indexes the days on which each title has readings, to locate the
    history partitions that hold adjacent readings.
    """

    table = Table(
        "gold",
        "rank_alerts",
        """reading_id bigint, media_id bigint, previous_id bigint, rank_change bigint,
        votes_change bigint, alert string""",
        primary_key=("reading_id",),
    )
    working_columns = "fetched_at timestamp"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = """reading_id bigint, media_id bigint, fetched_at timestamp, list_rank int,
            no_of_votes int"""
        self.history = self.working_table("history", schema, "reading_id", self.part)
        bucket_by_title = partial(key_bucket, "media_id")
        self.calendar = self.working_table(
            "calendar", "media_id bigint, days array<int>", "media_id", bucket_by_title
        )

    def part(self) -> Column:
        return day_number("fetched_at")

    def prepare(self, readings: DataFrame) -> DataFrame:
        valid_readings = filter_not_null(
            super().prepare(readings), "list_rank", "no_of_votes"
        )
        return valid_readings.drop("load_id", "user_rating")

    def changes(self, batch: DataFrame) -> dict[UpsertTable, DataFrame]:
        new_days = batch.groupBy("media_id").agg(
            collect_set(self.part()).alias("new_days")
        )
        stored_days = self.calendar.read(self.calendar.parts_of(batch))
        calendar = materialise(new_days.join(stored_days, "media_id", "left"))
        lookup_keys = calendar.select(
            "media_id", explode(_new_and_adjacent_days()).alias("day")
        )
        partitions = [day for (day,) in lookup_keys.select("day").distinct().collect()]
        timeline = batch.withColumn("is_new", lit(True))
        if partitions:
            history = self.history.read(partitions).withColumn("day", self.part())
            adjacent_readings = materialise(
                history.join(lookup_keys, ["media_id", "day"], "left_semi").drop("day")
            )
            timeline = timeline.unionByName(
                adjacent_readings.withColumn("is_new", lit(False))
            )
        all_days = array_union(coalesce("days", array()), "new_days")
        return {
            self.rows: _get_changed_alerts(timeline),
            self.history: batch,
            self.calendar: calendar.withColumn("days", all_days),
        }


class LoadLag(UpsertJob):
    """Compute ingestion lag by joining readings to their audit rows, in either arrival order.

    Spark's stream-stream outer join requires a time bound, but the delay between these streams is
    unbounded. An unmatched reading is written immediately as 'unlogged', buffered in a small state
    table, and updated if its audit row arrives.
    """

    sources = (READINGS, INGESTION_LOG)
    table = Table(
        "gold",
        "load_lag",
        """reading_id bigint, load_id bigint, source_name string, lag_seconds double,
        timeliness string""",
        primary_key=("reading_id",),
    )
    working_columns = "fetched_at timestamp"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = "load_id bigint, source_name string, loaded_at timestamp"
        bucket_by_load = partial(key_bucket, "load_id")
        self.loads = self.working_table("loads", schema, "load_id", bucket_by_load)
        schema = "reading_id bigint, load_id bigint, fetched_at timestamp"
        self.waiting = self.working_table(
            "waiting", schema, "reading_id", bucket_by_load
        )

    def part(self) -> Column:
        return day_number("fetched_at")

    def prepare(self, readings: DataFrame, ingestion_log: DataFrame) -> DataFrame:
        projected_df = readings.select("reading_id", "load_id", "fetched_at")
        return projected_df.unionByName(
            ingestion_log.drop("row_count"), allowMissingColumns=True
        )

    def changes(self, batch: DataFrame) -> dict[UpsertTable, DataFrame]:
        new_loads = batch.filter(isnull("reading_id")).drop("reading_id", "fetched_at")
        pending_readings = self.waiting.read(self.waiting.parts_of(new_loads))
        resolved_readings = pending_readings.join(new_loads, "load_id", "left_semi")
        new_readings = filter_not_null(batch, "reading_id").select(
            *pending_readings.columns
        )
        loads = (
            self.loads.read(self.loads.parts_of(new_readings))
            .unionByName(new_loads)
            .distinct()
        )
        lag = (unix_micros("loaded_at") - unix_micros("fetched_at")) / MICROS_PER_SECOND
        timeliness = (
            when(col("logged").isNull(), "unlogged")
            .when(lag.isNull(), "unknown")
            .when(lag < 0, "early")
            .when(lag > LATE_AFTER_SECONDS, "late")
            .otherwise("on_time")
        )
        joined_df = materialise(
            new_readings.unionByName(resolved_readings)
            .distinct()
            .join(loads.withColumn("logged", lit(True)), "load_id", "left")
            .withColumns({"lag_seconds": lag, "timeliness": timeliness})
        )
        unmatched_df = joined_df.filter(isnull("logged")).select(
            *pending_readings.columns
        )
        pending_changes = unmatched_df.withColumn("removed", lit(False)).unionByName(
            resolved_readings.withColumn("removed", lit(True))
        )
        return {
            self.rows: joined_df,
            self.loads: new_loads,
            self.waiting: pending_changes,
        }


def _aggregate_half_hour_spans(readings: DataFrame) -> DataFrame:
    half_hour = floor_divide(unix_micros("fetched_at"), SESSION_GAP_MICROS)
    return (
        readings.groupBy("media_id", half_hour.alias("half_hour"))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("readings"),
            F.min("list_rank").alias("best_rank"),
            F.max("list_rank").alias("worst_rank"),
        )
        .drop("half_hour")
    )


def _get_changed_sessions(
    new_spans: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return sessions containing a new span, with the stored ones they replace in ``absorbed``."""
    spans = new_spans.withColumn("stored", lit(False)).union(
        stored_sessions.withColumn("stored", lit(True))
    )
    window = Window.partitionBy("media_id").orderBy("first_at", "stored")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_at") - unix_micros(previous_end)
    time_range = struct("first_at", "last_at")
    return (
        spans.withColumn("opens", gap_micros > SESSION_GAP_MICROS)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("media_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.min("best_rank").alias("best_rank"),
            F.max("worst_rank").alias("worst_rank"),
            collect_list(when(col("stored"), time_range)).alias("absorbed"),
            bool_and("stored").alias("unchanged"),
        )
        .filter(~col("unchanged"))
    )


def _new_and_adjacent_days() -> Column:
    """Return a title's stored ``days`` that match, or are nearest either side of, ``new_days``."""

    def with_adjacent_days(day: Column) -> Column:
        previous_day = array_max(F.filter("days", lambda stored_day: stored_day < day))
        next_day = array_min(F.filter("days", lambda stored_day: stored_day > day))
        return array(previous_day, day, next_day)

    return array_intersect("days", flatten(transform("new_days", with_adjacent_days)))


def _get_changed_alerts(timeline: DataFrame) -> DataFrame:
    """Compute alerts for new readings and re-evaluate stored readings that directly follow one."""
    order = RangeOrder(timeline, READING_ORDER, ["media_id"])
    previous_reading = order.previous(
        "reading_id", "list_rank", "no_of_votes", "is_new"
    )
    rank_change, votes_change = (
        col(name).cast("long") - col(f"before.{name}")
        for name in ("list_rank", "no_of_votes")
    )
    rank_jumped = F.abs(rank_change) >= RANK_JUMP_THRESHOLD
    votes_fell = votes_change < 0
    alert = (
        when(rank_jumped & votes_fell, "both")
        .when(rank_jumped, "rank_jump")
        .when(votes_fell, "votes_fell")
    )
    return (
        order.scan(timeline, before=previous_reading)
        .filter(when(col("is_new"), alert.isNotNull()).otherwise(col("before.is_new")))
        .select(
            "reading_id",
            "media_id",
            "fetched_at",
            col("before.reading_id").alias("previous_id"),
            rank_change.alias("rank_change"),
            votes_change.alias("votes_change"),
            alert.alias("alert"),
            alert.isNull().alias("removed"),
        )
    )
