"""Test physical plan properties that only matter on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from cinestrata.plans import gold
from cinestrata.quality import queries as quality
from cinestrata.registry import get_package_queries
from cinestrata.reports import queries as reports
from cinestrata.sources.inputs import Inputs
from tests.comparing import run_subtests


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_title_lookup_uses_predicate_pushdown(large, small_sample_dir):
    assert "EqualTo(payload.series_title" in get_executed_plan(
        quality.title_lookup(large, small_sample_dir)
    )


def test_unused_nested_fields_are_pruned(large, small_sample_dir):
    plan = get_executed_plan(quality.check_primary_key(large, small_sample_dir))
    assert "payload:struct<series_title:string,released_year:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(large, small_sample_dir):
    plan = get_executed_plan(reports.genre_keywords(large, small_sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_flat_mart_does_not_shuffle_after_join_fanout(large, small_sample_dir):
    plan = get_executed_plan(
        gold.build_flat_mart(
            Inputs(large, small_sample_dir).catalog, median_gross=lit(0.0)
        )
    )
    plan_above_fact_scan = plan[: plan.index("FileScan")]
    assert (
        plan_above_fact_scan.count("Join") == 3
        and plan_above_fact_scan.count("Exchange") == 1
    )


def test_reports_avoid_cross_joins_and_python_udfs(
    large, small_sample_dir, subtests, monkeypatch
):
    queries = get_package_queries("reports").values()
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    run_subtests(
        subtests,
        queries,
        lambda query: plans.append(get_executed_plan(query(large, small_sample_dir))),
    )
    assert len(plans) > len(queries), "the plans of intermediate tables count as well"
    for plan in plans:
        assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
