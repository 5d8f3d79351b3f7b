"""Tests that merges into incremental tables are idempotent."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from feedmart.plans import merge, refresh
from tests.support import (
    at,
    detection,
    message,
    count_scans_with_columns,
    make_feed_record,
    sorted_tuples,
    table,
    table_scans,
)


def test_merge_edits_updates_text_and_preserves_date(spark, store):
    store.raw_messages.append(
        table(spark, "raw_messages", [message(1), message(2), message(3, channel=None)])
    )
    later_date = at("2025-01-05")
    feed = [
        make_feed_record(1, message=None, date=later_date),
        make_feed_record(2, date=later_date),
        make_feed_record(3, date=later_date),
    ]
    for _ in range(2):
        merge.merge_edits(store, table(spark, "channel_feed", feed))
        assert sorted_tuples(merge.current_messages(store).read().drop("media")) == [
            ("alpha", 1, at("2025-01-01T10:00"), None, "updated"),
            ("alpha", 2, at("2025-01-01T10:00"), "text", "unchanged"),
            ("alpha", 3, later_date, "text", "inserted"),
            (None, 3, at("2025-01-01T10:00"), "text", "unchanged"),
        ]


def test_current_messages_include_rows_loaded_after_compaction(spark, store):
    with patch("feedmart.sources.tables.MERGES_PER_REWRITE", 1):
        for text in "abcd":
            merge.merge_edits(
                store, table(spark, "channel_feed", [make_feed_record(1, message=text)])
            )
        store.raw_messages.append(
            table(spark, "raw_messages", [message(2), message(3)])
        )
        merge.merge_edits(store, table(spark, "channel_feed", [make_feed_record(3)]))
    current_rows = sorted_tuples(
        merge.current_messages(store).read(), "id", "message", "action"
    )
    assert current_rows == [
        (1, "d", "updated"),
        (2, "text", "unchanged"),
        (3, "text", "unchanged"),
    ]


def test_refresh_recovers_from_failure_and_backfills_keys_for_late_arriving_messages(
    spark, store
):
    def load_message(id, channel, day):
        row = message(id, channel=channel, date=at(day), loaded_at=at(f"2025-02-0{id}"))
        store.raw_messages.append(table(spark, "raw_messages", [row]))

    store.raw_detections.append(
        table(spark, "raw_detections", [detection(1), detection(2), detection(9)])
    )
    load_message(1, "m", "2025-01-03")
    refresh.refresh_warehouse(store)
    load_message(2, "z", "2025-01-01")
    with patch.object(refresh, "_detection_facts", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh.refresh_warehouse(store)
    load_message(3, "a", "2025-01-05")
    for _ in range(2):
        refresh.refresh_warehouse(store)
    channels_df, dates_df, messages_df, detections_df = (
        mart.read() for mart in refresh.live_marts(store)
    )
    assert sorted_tuples(channels_df, "channel_id", "channel") == [
        (1, "m"),
        (2, "z"),
        (3, "a"),
    ]
    assert sorted_tuples(dates_df, "day") == [(day,) for day in range(1, 6)]
    assert sorted_tuples(messages_df, "message_id", "channel_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert sorted_tuples(detections_df, "message_id", "channel_id") == [
        (1, 1),
        (2, 2),
        (9, None),
    ]


def test_refresh_shares_scan_across_dimensions_and_looks_up_messages_once(spark, store):
    store.raw_messages.append(table(spark, "raw_messages", [message(1)]))
    store.raw_detections.append(table(spark, "raw_detections", [detection(1)]))
    with table_scans(spark) as scans:
        refresh.refresh_warehouse(store, at("2025-02-01"))
    assert (
        count_scans_with_columns(scans, "loaded_at"),
        count_scans_with_columns(scans, "message_text"),
    ) == (2, 1)


def test_stale_date_dimension_catches_up_with_null_and_duplicate_rows(
    spark, store, any_size
):
    def load_messages(load_date, *rows):
        store.raw_messages.append(
            table(
                spark,
                "raw_messages",
                [{**row, "loaded_at": at(load_date)} for row in rows],
            )
        )

    store.raw_detections.append(
        table(spark, "raw_detections", [detection(id) for id in (2, 2, 3, None)])
    )
    load_messages("2025-02-01", message(1, date=at("2025-01-03")))
    refresh.refresh_warehouse(store)
    duplicate = message(
        2, channel=None, date=at("2025-01-01"), message=None, media=True
    )
    load_messages(
        "2025-02-02", duplicate, duplicate, message(3, chat_id=None, date=None)
    )
    with patch.object(refresh, "_new_days", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh.refresh_warehouse(store)
    refresh.refresh_warehouse(store)
    channels_df, dates_df, messages_df, detections_df = (
        mart.read() for mart in refresh.live_marts(store)
    )
    assert sorted_tuples(channels_df, "channel_id", "channel") == [
        (1, "alpha"),
        (2, "alpha"),
        (3, None),
    ]
    assert sorted_tuples(dates_df, "day") == [(1,), (2,), (3,)]
    columns = "message_id", "channel_id", F.day("date_id"), F.day("merged_until")
    assert sorted_tuples(messages_df, *columns) == [
        (1, 1, 3, 1),
        (2, None, 1, 2),
        (3, None, None, 2),
    ]
    assert sorted_tuples(detections_df, *columns) == [
        (2, None, 1, 2),
        (3, None, None, 1),
        (None, None, None, 1),
    ]


def test_existing_channels_keep_surrogate_keys(spark, store):
    first_batch = [message(1, channel="m"), message(2, channel=None, chat_id=None)]
    second_batch = [
        *first_batch,
        message(3, channel="a"),
        message(4, channel="silent", message=""),
    ]
    next_keys = [
        merge.insert_new_channels(store, table(spark, "raw_messages", rows))
        for rows in (first_batch, second_batch, second_batch)
    ]
    assert next_keys == [1, 3, 4]
    assert sorted_tuples(merge.stable_channels(store).read()) == [
        (1, "m", 100),
        (2, None, None),
        (3, "a", 100),
    ]


def test_refresh_activity_does_not_double_count_loads(spark, store):
    def load_messages(*rows):
        store.raw_messages.append(table(spark, "raw_messages", rows))

    cutoff = at("2025-02-01")
    load_messages(
        message(1), message(2, channel=None, date=None), message(3, loaded_at=cutoff)
    )
    for loaded_before in (cutoff, cutoff, None, at("2025-01-15"), None):
        merge.refresh_activity(store, loaded_before)
    load_messages(
        message(4, channel=None, date=None, loaded_at=at("2025-02-01T00:00:00.000001"))
    )
    merge.refresh_activity(store)
    assert sorted_tuples(merge.daily_activity(store).read()) == [
        ("alpha", date(2025, 1, 1), 2, 1),
        (None, None, 2, 1),
    ]
    with pytest.raises(ValueError, match="future"):
        merge.refresh_activity(store, at("9000-01-01"))
