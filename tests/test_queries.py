"""Test each named query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelake.queries.catalog import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small Spark job leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["folder"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_data", "awkward", "no_data"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_sql_returns_no_rows_for_empty_input(spark, no_data, name):
    assert QUERIES[name].run(spark, no_data).collect() == []
