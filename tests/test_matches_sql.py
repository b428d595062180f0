"""Check each query against its reference SQL, the uppercase constant of the same name, if any."""

from importlib import import_module

import pytest

from cinestrata.registry import get_package_queries
from tests.comparing import assert_matches_sql, run_subtests
from tests.needs import link_required_tables

PACKAGES_WITH_SQL = (
    "plans",
    "incremental",
    "streaming",
    "quality",
    "reports",
    "network",
    "models",
    "steps",
)

CASES = {
    name: (query, sql)
    for package in PACKAGES_WITH_SQL
    for name, query in get_package_queries(package).items()
    if (sql := getattr(import_module(f"cinestrata.{package}.sql"), name.upper(), None))
}


@pytest.mark.parametrize("tables", ["small_sample_dir", "awkward_dir", "empty_dir"])
def test_queries_match_reference_sql(spark, request, subtests, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)

    def check_query(name):
        query, sql = CASES[name]
        assert_matches_sql(
            query(spark, link_required_tables(query, data_dir, tmp_path)), sql, data_dir
        )

    run_subtests(subtests, CASES, check_query)
