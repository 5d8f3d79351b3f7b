"""Tests that the built-in reports match their reference SQL and handle edge-case and empty tables."""

import pytest

from feedmart.llm import queries
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.llm.support import assert_matches_text_sql
from tests.support import values

QUERIES_WITH_SQL = [
    queries.repetition_report,
    queries.recurring_lines_report,
    queries.contamination_report,
]
QUERIES_WITHOUT_SQL = [
    queries.near_duplicate_classes,
    queries.secrets_report,
    queries.pseudonymised_documents,
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_texts_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_text_sql(query(spark, data_dir), data_dir, query.__name__)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_row_per_edge_case_document(spark, odd_texts_dir, query):
    assert values(query(spark, odd_texts_dir), "doc_id") == [
        row["doc_id"] for row in EDGE_CASE_ROWS["documents"]
    ]


@pytest.mark.parametrize(
    "query",
    [
        *QUERIES_WITH_SQL,
        *QUERIES_WITHOUT_SQL,
        queries.packing_report,
        queries.formatted_chats,
    ],
)
def test_empty_input_returns_no_rows(spark, no_texts_dir, query):
    assert query(spark, no_texts_dir).collect() == []
