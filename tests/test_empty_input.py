"""Tests that queries without a plain SQL equivalent handle empty input tables."""

import pytest

from feedmart.plain_sql import has_plain_sql
from feedmart.ready_made import discover_queries
from tests.support import running_ahead

QUERIES = {
    name: query for name, query in discover_queries().items() if not has_plain_sql(name)
}


@pytest.fixture(scope="module")
def runs_without_input(spark, request, empty_dir):
    def assert_empty_result(name):
        assert QUERIES[name](spark, empty_dir).collect() == []

    with running_ahead(spark, request, assert_empty_result) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(runs_without_input, name):
    runs_without_input[name].result()
