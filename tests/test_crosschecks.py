"""Check every query expressible in SQL against its reference SQL on three kinds of data.

A query on small tables leaves most cores idle, so checks on the same data directory run
concurrently. Each test then reports the result for its own query.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillflow.catalog import QUERIES
from tillflow.crosscheck import crosscheck_sql, statement_names

QUERIES_WITH_SQL = sorted(set(QUERIES) & statement_names())
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - statement_names())


@pytest.fixture(scope="module")
def outcomes() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def assert_matches(spark, request, outcomes):
    """Run all selected cases of the calling test on the first call, then reuse cached results."""

    def check_query(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, crosscheck_sql(name)
        )

    def assert_query_matches(name: str, data_dir: str) -> None:
        if (name, data_dir) not in outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(max_workers=6) as pool:
                for query_name in (case.callspec.params["name"] for case in cases):
                    outcomes[query_name, data_dir] = pool.submit(
                        check_query, query_name, data_dir
                    )
        outcomes[name, data_dir].result()

    return assert_query_matches


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
