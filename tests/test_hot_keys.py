"""Test skewed lookup joins where one key holds a third of the rows and broadcast is disabled."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from cinestrata.plans import gold, silver
from cinestrata.runtime.session import with_defaults
from cinestrata.sources.catalog import Catalog

ROWS = 30_000

# Scale down the thresholds so Spark plans the test data as it would a large table.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


@pytest.fixture
def numbers(spark):
    session = with_defaults(spark.newSession())
    for key, value in LARGE_TABLE_CONF.items():
        session.conf.set(key, value)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(ROWS, numPartitions=4).withColumn("hot", skewed_key)


def make_skewed_catalog(df, skewed_columns=()):
    def build_column(field):
        source_column = "hot" if field.name in skewed_columns else "id"
        return col(source_column).try_cast(field.dataType).alias(field.name)

    return Catalog(lambda table: df.select(*map(build_column, table.schema)))


def get_skew_join_keys(df):
    """Execute the DataFrame and return the keys of joins where AQE split skewed partitions."""
    assert len(df.collect()) == ROWS
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))


def test_fact_load_uses_skew_joins_for_director_and_certificate(numbers):
    skewed_name = col("hot").cast("string")
    typed_df = numbers.withColumns(
        {"director": skewed_name, "certificate": skewed_name}
    )
    fact_df = silver.with_foreign_keys(typed_df, make_skewed_catalog(numbers))
    assert get_skew_join_keys(fact_df) == {"director", "certificate"}


def test_flat_mart_uses_skew_joins_for_every_dimension(numbers):
    keys = {"director_id", "certificate_id", "star_id", "genre_id"}
    assert (
        get_skew_join_keys(
            gold.build_flat_mart(make_skewed_catalog(numbers, keys), lit(0))
        )
        == keys
    )
