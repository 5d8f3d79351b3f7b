"""Check that each query with a plain SQL equivalent matches it on sample, edge-case and empty tables."""

from contextlib import nullcontext

import pytest

from feedmart.plain_sql import has_plain_sql, load_plain_sql
from feedmart.ready_made import discover_queries
from tests.support import assert_matches_sql, large_data_paths, running_ahead

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(name)
}

# Run-dependent columns (run timestamps or the source file selected), which the reference SQL omits.
RUN_TIME_COLUMNS = {
    "load_lake_day": ["loaded_at"],
    "append_detections": ["detected_at"],
    "load_full_history": ["file_path"],
}
BUILD_TIME_COLUMNS = ["created_at", "updated_at"]


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    input_dir = request.getfixturevalue(request.param)

    def compare(name):
        result_df = QUERIES[name](spark, input_dir).drop(
            *RUN_TIME_COLUMNS.get(name, BUILD_TIME_COLUMNS)
        )
        assert_matches_sql(result_df, input_dir, load_plain_sql(name))

    size_context = (
        large_data_paths(spark) if request.param == "odd_dir" else nullcontext()
    )
    with size_context, running_ahead(spark, request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
