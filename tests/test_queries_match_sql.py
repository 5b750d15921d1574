"""Test that every query with a SQL equivalent returns the same rows as its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from opsgauge.catalog import PACKAGES, discover_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, statement)
    for package in PACKAGES
    for name, query in discover_queries([package]).items()
    if (statement := getattr(import_module(f"{package}.sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_archive):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name):
        query, statement = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, sample_archive), statement, sample_archive)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
