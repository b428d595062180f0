"""Helpers for skewed joins, in which one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cinestrata.runtime.scratch import materialise

SALT_BUCKET_SIZE = 100_000


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that a join on its grouping key can split skewed partitions.

    Adaptive query execution only splits a skewed partition if the join itself shuffles both sides.
    """
    return aggregate.hint("rebalance")


class SaltedJoin:
    """A salted join for rows that are repeatedly joined with one value per key.

    The rows of a hot key are hashed into several salt buckets, and its value is replicated to each.
    Without hot keys this is a plain join, which can reuse the partitioning of the values.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], lane_size: int = SALT_BUCKET_SIZE
    ) -> None:
        self._key = list(key)
        num_buckets = ceil(count("*") / lane_size).alias("_lanes")
        self._hot = materialise(
            rows.groupBy(*key).agg(num_buckets).filter(col("_lanes") > 1)
        )
        self.is_split = not self._hot.isEmpty()

    def join(self, rows: DataFrame, values: DataFrame) -> DataFrame:
        """Join the rows passed to the constructor, or any subset of them, with ``values``."""
        if not self.is_split:
            return rows.join(values, self._key)
        num_buckets = coalesce("_lanes", lit(1))
        row_salt = pmod(xxhash64(*rows.columns), num_buckets)
        all_salts = sequence(lit(0), num_buckets - 1)
        left, right = (
            df.join(self._hot, self._key, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
            for df, salt in ((rows, row_salt), (values, explode(all_salts)))
        )
        return left.join(right, [*self._key, "_lane"]).drop("_lane")
