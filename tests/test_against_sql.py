"""Check every query with an exactly defined result against its independent SQL reference implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchmart import crosscheck
from matchmart.plans.mart import Mart
from matchmart.plans.tables import ALL_TABLES
from matchmart.registry import discover_queries
from tests.support import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if crosscheck.has_sql(name)
}
REPORTS = sorted(
    QUERIES.keys() & discover_queries("analytics").keys() - {"fixture_score_history"}
)


@pytest.fixture(scope="module")
def computed(request, spark):
    """Yield futures for the query results of the selected test cases.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_agrees_with_sql
    ]

    def execute_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            execute_query, name, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir):
    mart = Mart.open(spark, awkward_dir)
    mart.load(*ALL_TABLES)
    mart.warehouse.promote(ALL_TABLES)
    return mart.warehouse.root.uri


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_query_agrees_with_sql(request, computed, name, tables):
    expected = run_sql(request.getfixturevalue(tables), crosscheck.get_sql(name))
    assert_same_table(computed[name, tables].result(), expected)


@pytest.mark.parametrize("name", [*REPORTS])
def test_warehouse_report_agrees_with_sql(spark, awkward_dir, warehouse_dir, name):
    expected = run_sql(awkward_dir, crosscheck.get_sql(name))
    assert_same_table(QUERIES[name](spark, warehouse_dir).toArrow(), expected)
