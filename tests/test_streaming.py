"""Tests for streams with late or out-of-order input, and for joins where one stream lags the other."""

import json
import os
import time
from datetime import timedelta
from unittest.mock import patch

import pytest

from feedmart.plans.load import rejected_files
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.streaming import detections, feed, ingest, sessions
from feedmart.streaming.runner import replay
from feedmart.vision.detectors import make_colour_detector
from tests import pictures
from tests.support import at, detection, message, make_feed_record, sorted_tuples, table


@pytest.fixture
def arrive(tmp_path):
    def write_file(path, modified_at, content):
        file = tmp_path / "messages" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            content
            if isinstance(content, str)
            else json.dumps([{"id": n, "date": None} for n in content])
        )
        os.utime(file, (at(modified_at).timestamp(),) * 2)

    return write_file


@pytest.mark.parametrize("batch_size", [None, 1, 3])
def test_hidden_files_and_mtime_ties_are_ordered_for_any_batch_size(
    message_lake, store, arrive, batch_size
):
    arrive("2025-03-02/d.json", "2025-03-02", [1, 2, 3, 4])
    arrive("2025-03-02/a:b.json", "2025-03-02", [1, 2, 3])
    arrive("2025-03-02/.dot.json", "2025-03-02", [1, 2])
    arrive("2025-03-02/_early.json", "2025-03-01", [1])
    ingest.ingest_new_files(message_lake, store, max_files_per_batch=batch_size)
    stored_rows = sorted_tuples(store.raw_messages.read(), "id", "channel")
    assert stored_rows == [(1, "_early"), (2, ".dot"), (3, "a:b"), (4, "d")]
    with patch.object(
        MessageLake, "with_content", side_effect=AssertionError("an old file was read")
    ):
        ingest.ingest_new_files(message_lake, store)


def test_running_ingest_detects_hidden_empty_and_overwritten_files(
    message_lake, store, arrive
):
    def wait_for_ingested_files(expected_count):
        deadline = time.monotonic() + 120
        while ingest.ingested_files(store).read().count() < expected_count:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    arrive("2025-03-01/_a.json", "2025-03-01", [1])
    arrive("2025-03-01/blank.json", "2025-03-01", "")
    query = ingest.start_lake_ingest(message_lake, store, every="1 second")
    try:
        wait_for_ingested_files(2)
        arrive("2025-03-01/_a.json", "2025-03-02", [1, 2])
        wait_for_ingested_files(3)
    finally:
        query.stop()
    assert sorted_tuples(store.raw_messages.read(), "id") == [(1,), (2,)]
    assert sorted_tuples(rejected_files(store).read()) == [
        ("2025-03-01/blank.json", "not_array")
    ]


def test_each_lake_image_is_labelled_once(spark, media_lake, store):
    def write_and_detect(files):
        media_lake.restore(
            table(
                spark,
                "media_files",
                [{"path": p, "content": c} for p, c in files.items()],
            )
        )
        ingest.start_lake_detection(media_lake, store, detector).awaitTermination()

    detector = make_colour_detector(table(spark, "detector_classes", pictures.CLASSES))
    cup_png = pictures.png(pictures.make_scene(cup=16))
    write_and_detect(
        {"d/a/_p.png": cup_png, "d/a/empty.jpg": b"", "d/a/notes.txt": cup_png}
    )
    write_and_detect({"d/_shop/a:b.png": cup_png, "top.png": cup_png})
    assert sorted_tuples(ingest.image_labels(store).read(), "path", "status") == [
        ("d/_shop/a:b.png", "ok"),
        ("d/a/_p.png", "ok"),
        ("d/a/empty.jpg", "error"),
        ("top.png", "ok"),
    ]


def test_uses_rocksdb_state_store_in_caller_provided_session(spark, tmp_path):
    caller_session = spark.newSession()
    store = Store(caller_session, str(tmp_path))
    replay(
        lambda stream: feed.start_channel_activity(stream, store),
        [table(caller_session, "channel_feed", [make_feed_record(1)])],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "_streams/channel_activity/offsets/0").read_text()
    )


def test_late_detection_is_still_matched_in_current_facts(spark, store):
    message_rows = [message(id, loaded_at=at(f"2025-01-0{id}")) for id in (1, 2, 3)]
    detection_rows = [
        detection(id, detected_at=at(f"2025-01-0{id}T02:00")) for id in (2, 3, 1)
    ]
    replay(
        lambda left, right: detections.start_detection_facts(left, right, store),
        [table(spark, "raw_detections", [row]) for row in detection_rows],
        [
            table(spark, "raw_messages", rows)
            for rows in (message_rows[:2], message_rows[2:], [])
        ],
    )
    facts_df = detections.get_current_facts(
        table(spark, "raw_detections", detection_rows),
        table(spark, "raw_messages", message_rows),
        store,
    )
    assert sorted_tuples(facts_df.filter("matched"), "message_id", "is_late") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_ingests_files_in_arrival_order_and_records_rejected_files(
    message_lake, store, arrive
):
    arrive("2025-03-02/b.json", "2025-03-02", [1, 2])
    arrive("2025-03-01/a.json", "2025-03-03", [2, 3])
    arrive("2025-03-01/blank.json", "2025-03-03", "")
    ingest.ingest_new_files(message_lake, store)
    arrive("2024-01-01/c.json", "2024-01-01", [3, 4])
    arrive("2025-03-04/cut.json", "2025-03-04", "[")
    ingest.ingest_new_files(message_lake, store, max_files_per_batch=1)
    assert sorted_tuples(store.raw_messages.read(), "id", "channel") == [
        (1, "b"),
        (2, "b"),
        (3, "a"),
        (4, "c"),
    ]
    rejected = sorted_tuples(rejected_files(store).read())
    assert rejected == [
        ("2025-03-01/blank.json", "not_array"),
        ("2025-03-04/cut.json", "not_array"),
    ]


def test_late_message_merges_two_sessions(spark, store):
    def make_messages_df(*times):
        return table(
            spark,
            "raw_messages",
            [message(0, date=at(f"2025-01-01T{time}"), media=True) for time in times],
        )

    batches = [
        make_messages_df("10:00", "11:00", "11:30:00.000001"),
        make_messages_df("10:30"),
    ]
    replay(lambda stream: sessions.start_posting_sessions(stream, store), batches)
    stored_rows = sorted_tuples(sessions.posting_sessions(store).read())
    session_windows = [
        (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
        for _, start, end, *counts in stored_rows
    ]
    assert session_windows == [("10:00", "11:00", 3, 3), ("11:30", "11:30", 1, 1)]


@pytest.mark.parametrize("ahead", ["detections", "messages"])
def test_stream_join_tolerates_months_of_lag_on_either_side(spark, store, ahead):
    def make_batches(table_name, rows, is_ahead):
        batches = [rows[:-1], [], rows[-1:]] if is_ahead else [[], rows[:-1], rows[-1:]]
        return [table(spark, table_name, batch) for batch in batches]

    load_times = [at("2025-01-01") + timedelta(days=60 * id) for id in range(3)]
    message_rows = [
        message(id, loaded_at=load_time) for id, load_time in enumerate(load_times)
    ]
    detection_rows = [
        detection(id, detected_at=load_time + timedelta(days=7))
        for id, load_time in enumerate(load_times)
    ]
    detection_rows = [
        detection(8, detected_at=load_times[0]),
        *detection_rows,
        detection(9, detected_at=at("2025-06-01")),
    ]
    replay(
        lambda left, right: detections.start_detection_facts(left, right, store),
        make_batches("raw_detections", detection_rows, ahead == "detections"),
        make_batches("raw_messages", message_rows, ahead == "messages"),
    )
    expected_finalized = [(0, True), (1, True), (2, True), (8, False)]
    assert (
        sorted_tuples(
            detections.finalized_facts_table(store).read(), "message_id", "matched"
        )
        == expected_finalized
    )
    current_facts_df = detections.get_current_facts(
        table(spark, "raw_detections", detection_rows),
        table(spark, "raw_messages", message_rows),
        store,
    )
    assert sorted_tuples(current_facts_df, "message_id", "matched") == [
        *expected_finalized,
        (9, False),
    ]


def test_join_buffers_rows_once_and_evicts_expired_rows(
    spark, store, tmp_path, monkeypatch
):
    def to_timestamp(day_offset):
        return at("2025-01-01") + timedelta(days=day_offset)

    # Each micro-batch maps a message id to the day offset of its row.
    message_batches = [{1: 0, 2: 0, 3: 1}, {4: 6}, {5: 20}, {6: 21}, {7: 40}]
    detection_batches = [{1: 0, 9: 1}, {2: 7}, {3: 9, 4: 13, 6: 22}, {5: 23}, {7: 40}]
    monkeypatch.setattr(detections, "BATCHES_PER_REWRITE", 2)
    replay(
        lambda left, right: detections.start_detection_facts(left, right, store),
        [
            table(
                spark,
                "raw_detections",
                [detection(id, detected_at=to_timestamp(batch[id])) for id in batch],
            )
            for batch in detection_batches
        ],
        [
            table(
                spark,
                "raw_messages",
                [message(id, loaded_at=to_timestamp(batch[id])) for id in batch],
            )
            for batch in message_batches
        ],
    )
    finalized_rows = sorted_tuples(
        detections.finalized_facts_table(store).read(), "message_id", "matched"
    )
    assert finalized_rows == [(id, id not in (3, 9)) for id in (1, 2, 3, 4, 5, 6, 7, 9)]
    assert not (tmp_path / "store/_streams/detection_facts/state").exists()
    buffered_df = spark.read.parquet(f"{store.root}/fact_arrivals/batch_id=4")
    assert sorted_tuples(buffered_df, "id", "message_id") == [
        *((id, None) for id in (5, 6, 7)),
        *((None, id) for id in (5, 6, 7)),
    ]


@pytest.mark.parametrize("lateness", ["soon", "-1 hour"])
def test_detection_facts_stream_rejects_invalid_lateness(store, lateness):
    streams = store.raw_detections.stream(), store.raw_messages.stream()
    with pytest.raises(ValueError, match="length of time"):
        detections.start_detection_facts(*streams, store, lateness=lateness)


def test_stream_with_trigger_interval_keeps_running(spark, store):
    query = ingest.start_staging(store.raw_messages.stream(), store, every="1 second")
    try:
        for rows in (
            [message(1), message(2, message="")],
            [message(3, chat_id=None, channel=None)],
        ):
            store.raw_messages.append(table(spark, "raw_messages", rows))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_tuples(
        ingest.staged_messages_table(store).read(), "id", "has_url"
    ) == [(1, False)]
    assert sorted_tuples(
        ingest.quarantined_messages_table(store).read(), "id", "reason"
    ) == [(3, "null_chat_id")]
    outcomes = sorted_tuples(ingest.staging_outcomes(store), "outcome", "messages")
    assert outcomes == [("dropped", 1), ("null_chat_id", 1), ("staged", 1)]
