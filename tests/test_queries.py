"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_table, run_sql
from webstrata.plans import named_queries
from webstrata.plans.sql import list_sql_queries, build_statement

QUERIES = named_queries()
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - list_sql_queries())


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently because each leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_sql_queries()))
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], build_statement(name))
    assert_same_table(results[name, tables].result(), expected)
    assert expected.num_rows or tables == "empty"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
