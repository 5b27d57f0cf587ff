"""Test that each query with reference SQL returns the same columns, types and rows as DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from tallyhouse.queries.catalog import all_queries
from tests.comparing import assert_matches_sql, start_checks_concurrently

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}


@pytest.fixture(scope="module", params=["sample", "unruly", "empty"])
def comparisons(request, spark, folders) -> Iterator[dict[str, Future]]:
    data_dir = folders[request.param]

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES_WITH_SQL[name].run(spark, data_dir),
            QUERIES_WITH_SQL[name].sql,
            data_dir,
        )

    yield from start_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
