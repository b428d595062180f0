"""Date and timestamp expressions, always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    date_sub,
    lit,
    timestamp_micros,
    unix_micros,
    weekday,
)

from cinestrata.functions import ColumnOrName, column
from cinestrata.functions.rounding import floor_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    utc_date = to_utc_date(timestamp)
    return date_sub(utc_date, weekday(utc_date))


def decade(year: ColumnOrName) -> Column:
    """Round a year down to its decade, returning null on 32-bit integer overflow."""
    return (floor_divide(column(year), 10) * 10).try_cast("int")


def load_time(timestamp: datetime | None = None) -> Column:
    """Return the given or current timestamp as a Column. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return current_timestamp()
    since_epoch = timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH
    return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))
