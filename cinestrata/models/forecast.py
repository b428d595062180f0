"""Forecast each title's vote growth with a linear least-squares fit to its readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    pmod,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_micros,
)

from cinestrata.functions.dates import MICROS_PER_DAY
from cinestrata.functions.rounding import exact_mean, floor_divide
from cinestrata.operators.selection import filter_not_null


def forecast_votes(
    readings: DataFrame, days_ahead: float = 7, min_days: int = 3
) -> DataFrame:
    """Estimate each title's votes per day and its votes ``days_ahead`` after the last reading.

    Only titles with readings on at least ``min_days`` days are returned. Moments are pre-aggregated
    per UTC day and then combined. This reduces a hot title to one row per day and keeps values
    small enough that floating-point error is negligible.
    """
    micros = unix_micros("fetched_at")
    daily_stats = (
        filter_not_null(readings, "media_id", "fetched_at")
        .filter(col("no_of_votes") > 0)
        .select("reading_id", "media_id", "fetched_at", col("no_of_votes").alias("y"))
        .distinct()
        .withColumn("x", pmod(micros, MICROS_PER_DAY) / MICROS_PER_DAY)
        .groupBy("media_id", floor_divide(micros, MICROS_PER_DAY).alias("day"))
        .agg(
            count("*").alias("n"),
            F.max("fetched_at").alias("last_at"),
            F.max("x").alias("last_x"),
            avg("x").alias("x"),
            exact_mean("y").alias("y"),
            regr_sxx("y", "x").alias("sxx"),
            regr_sxy("y", "x").alias("sxy"),
        )
    )
    title_window = Window.partitionBy("media_id")
    n = col("n")

    def weighted_mean(name: str) -> Column:
        return F.sum(n * col(name)).over(title_window) / F.sum(n).over(title_window)

    day_offset = col("day") - F.max("day").over(title_window)
    dx = col("x") - col("mean_x")
    dy = col("y") - col("mean_y")
    slope = try_divide(F.sum(col("sxy") + n * dx * dy), F.sum(col("sxx") + n * dx * dx))
    horizon = F.max(col("last_x") - col("mean_x")) + days_ahead
    return (
        daily_stats.withColumns(
            {"x": day_offset + col("x"), "last_x": day_offset + col("last_x")}
        )
        .withColumns({"mean_x": weighted_mean("x"), "mean_y": weighted_mean("y")})
        .groupBy("media_id")
        .agg(
            count("*").alias("days"),
            F.sum(n).alias("readings"),
            F.max("last_at").alias("last_at"),
            slope.alias("votes_per_day"),
            (F.max("mean_y") + slope * horizon).alias("forecast_votes"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )
