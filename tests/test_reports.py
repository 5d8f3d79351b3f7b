"""Tests for argument validation, sort order and JSON output of the client reports."""

import pytest

from feedmart.reports import core, documents
from tests.support import at, detection, message, table, collect_tuples


@pytest.fixture
def messages(spark):
    rows = [
        message(1, message='ΟΔΟΣ "é"\n💊'),
        message(2, date=None),
        message(3, date=at("2024-12-31T23:59")),
    ]
    return table(spark, "raw_messages", rows)


def body(document_df):
    return documents.serialize_to_json(document_df).first().body


@pytest.mark.parametrize(
    ("keyword", "limit"), [("x", 1), ("💊", 1), ("x" * 101, 1), ("xx", 0), ("xx", 101)]
)
def test_search_rejects_out_of_range_arguments(messages, keyword, limit):
    with pytest.raises(ValueError, match="must be from"):
        core.search_messages(messages, keyword, limit)


@pytest.mark.parametrize("limit", [0, 101])
def test_top_products_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="must be from 1 to 100"):
        core.top_products(table(spark, "raw_detections", []), limit)


def test_activity_is_sorted_by_date_ascending_with_nulls_last(messages):
    days = collect_tuples(core.channel_activity(messages, "alpha"), "date")
    assert days == [(at("2024-12-31"),), (at("2025-01-01"),), (None,)]
    with pytest.raises(ValueError, match="grain"):
        core.channel_activity(messages, "alpha", grain="week")


def test_unknown_channel_returns_empty_or_raises_not_found(messages):
    assert core.channel_activity(messages, "ALPHA").isEmpty()
    with pytest.raises(core.ChannelNotFoundError):
        core.channel_activity(messages, "ALPHA", must_exist=True)
    with pytest.raises(core.ChannelNotFoundError):
        documents.activity_document(messages, "ALPHA")


def test_documents_are_compact_json_in_report_order(spark, messages):
    detections_df = table(
        spark, "raw_detections", [detection(n, label) for n, label in enumerate("bcca")]
    )
    assert body(documents.top_products_document(detections_df, limit=2)) == (
        '{"items":[{"product":"c","mentions":2},{"product":"a","mentions":1}]}'
    )
    assert body(documents.activity_document(messages.filter("id < 3"), "alpha")) == (
        '{"channel":"alpha","points":[{"date":"2025-01-01T00:00:00Z","messages":1},{"date":null,"messages":1}]}'
    )
    assert body(documents.search_document(messages, "οδος")) == (
        '{"query":"οδος","results":[{"message_id":1,"channel":"alpha",'
        '"text":"ΟΔΟΣ \\"é\\"\\n💊","date":"2025-01-01T10:00:00Z"}]}'
    )
    assert (
        body(documents.search_document(messages, "absent"))
        == '{"query":"absent","results":[]}'
    )
