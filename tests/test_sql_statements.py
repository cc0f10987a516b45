"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offerlens.queries.catalogue import QUERIES
from offerlens.queries.definitions import has_sql
from tests.compare import assert_same_table, run_reference_sql


@pytest.fixture(scope="module", params=["odd_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Yield a future per selected query. They run concurrently because one small query leaves most cores idle."""
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(results, folder, name):
    assert_same_table(results[name].result(), run_reference_sql(name, folder))
