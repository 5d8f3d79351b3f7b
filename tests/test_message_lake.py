"""Tests for writing to the message lake, validating its files and loading them."""

import json
from datetime import date

import pytest

from feedmart.plans import collect, load
from feedmart.sources.feed import aggregate_visit_totals
from feedmart.sources.files import list_files
from feedmart.sources.message_lake import filter_snapshot_files
from feedmart.sources.snapshots import validate_snapshots
from feedmart.storage import materialize
from tests.support import (
    at,
    read_files_recursively,
    make_feed_record,
    sorted_tuples,
    table,
    collect_tuples,
    values,
)

# Deliberately malformed file contents and valid edge cases, keyed by expected validation status.
FILE_CONTENTS_BY_STATUS = {
    "ok": [
        "[]",
        ' [{"id": -9223372036854775808, "date": null, "extra": {"id": "x"}, "ID": "x"}]\n',
        '[{"id": "x", "id": 1, "date": "2025-01-01T00:00:00Z", "message": null, "media": null}]',
    ],
    "not_array": [
        *(
            "",
            " ",
            "null",
            "7",
            '"[]"',
            '{"id": 1, "date": null}',
            "[",
            "[]]",
            "[] x",
            "[],[]",
            "[],0]",
            "[[]]",
        ),
        *("[],[0]]", '["{}"]', "[]/**/"),
        *(
            "[null]",
            '[{"id": 1, "date": null},]',
            "[{'id': 1}]",
            '[{"id": NaN}]',
            '[{"id": null}, 1]',
            "﻿[]",
        ),
        '[{"id": 1, "date": null, "message": "raw\nbreak"}]',
    ],
    "bad_id": [
        *(
            f'[{{"id": {id}, "date": null}}]'
            for id in ("null", '"1"', "1.0", "1e2", "true", 2**63, 10**50)
        ),
        '[{"id": 1}, {"date": null}]',
        "[{}]",
    ],
    "bad_date": [
        '[{"id": 1, "media": "yes"}]',
        *(
            f'[{{"id": 1, "date": {day}}}]'
            for day in ('"soon"', '"2025-02-30T00:00:00Z"', 20250101, '""', "{}")
        ),
    ],
    "bad_field": [
        json.dumps([{"id": 1, "date": None, key: value}])
        for key, invalid_values in {
            "message": [5, []],
            "from_id": ["5"],
            "chat_id": [1.5],
            "media": ["true", 1],
        }.items()
        for value in invalid_values
    ],
}


def write_message_file(tmp_path, path, *ids, raw=None):
    file = tmp_path / "messages" / path
    file.parent.mkdir(parents=True, exist_ok=True)
    records = [
        {"id": id, "date": None, "message": f"{path} {position}"}
        for position, id in enumerate(ids)
    ]
    file.write_bytes(json.dumps(records).encode() if raw is None else raw)


def test_validation_reports_first_error_per_file(spark):
    cases = [
        (content, status)
        for status, contents in FILE_CONTENTS_BY_STATUS.items()
        for content in contents
    ]
    files = [
        {"path": f"2025-01-01/{index}.json", "content": case[0]}
        for index, case in enumerate(cases)
    ]
    results = dict(
        collect_tuples(
            validate_snapshots(table(spark, "message_files", files)),
            "channel",
            "status",
        )
    )
    assert [
        (content, results[str(index)]) for index, (content, _) in enumerate(cases)
    ] == cases


def test_snapshot_contains_latest_messages_from_last_visit(
    spark, message_lake, tmp_path
):
    last_scraped_at = at("2025-01-02T09:00")
    rows = [
        make_feed_record(9),
        make_feed_record(1, scraped_at=last_scraped_at, date=None),
        make_feed_record(
            2,
            scraped_at=last_scraped_at,
            message=None,
            chat=None,
            from_id={"channel_id": 4},
        ),
        *[
            make_feed_record(
                3,
                scraped_at=last_scraped_at,
                message="é💊",
                from_id={"user_id": 5},
                media={},
            )
        ]
        * 2,
    ]
    feed_df = table(spark, "channel_feed", rows)
    collect.collect_messages(feed_df, message_lake, cap=2)
    ((path, content),) = read_files_recursively(tmp_path / "messages").items()
    posted_at = "2025-01-01T10:00:00+00:00"
    assert path == "2025-01-02/alpha.json"
    assert "é💊".encode() in content
    assert json.loads(content) == [
        {
            "id": 3,
            "date": posted_at,
            "message": "é💊",
            "from_id": 5,
            "chat_id": 100,
            "media": True,
        },
        {
            "id": 2,
            "date": posted_at,
            "message": None,
            "from_id": None,
            "chat_id": None,
            "media": False,
        },
    ]
    totals = sorted_tuples(
        aggregate_visit_totals(feed_df, cap=2),
        "available",
        "saved",
        "missed",
        "with_media",
    )
    assert totals == [(1, 1, 0, 0), (3, 2, 1, 1)]
    with pytest.raises(ValueError, match="cap"):
        collect.collect_messages(feed_df, message_lake, cap=0)


def test_collect_rerun_overwrites_only_affected_file(spark, message_lake, tmp_path):
    for rows in (
        [make_feed_record(1), make_feed_record(2, channel="beta")],
        [make_feed_record(3)],
    ):
        collect.collect_messages(table(spark, "channel_feed", rows), message_lake)
    ids_by_path = {
        path: [m["id"] for m in json.loads(text)]
        for path, text in read_files_recursively(tmp_path / "messages").items()
    }
    assert ids_by_path == {"2025-01-02/alpha.json": [3], "2025-01-02/beta.json": [2]}


def test_archive_rerun_overwrites_only_affected_partition(spark, tmp_path):
    next_day = at("2025-01-03T02:00")
    for rows in (
        [make_feed_record(1), make_feed_record(2, scraped_at=next_day)],
        [make_feed_record(3, scraped_at=next_day)],
    ):
        collect.archive_visits(table(spark, "channel_feed", rows), str(tmp_path))
    assert values(collect.read_archived_visits(spark, str(tmp_path)), "id") == [1, 3]


def test_load_day_reads_one_day_and_reports_rejected_files(
    message_lake, store, tmp_path
):
    write_message_file(tmp_path, "2025-01-02/b c+%.json", 1, 2, 2)
    write_message_file(tmp_path, "2025-01-02/c.json", 2, 3)
    write_message_file(tmp_path, "2025-01-02/blank.json", raw=b"")
    write_message_file(
        tmp_path,
        "2025-01-02/latin.json",
        raw=b'[{"id": 4, "date": null, "message": "\xe9"}]',
    )
    write_message_file(tmp_path, "2025-01-02/worded.json", 5, "six")
    for ignored_path in (
        "2025-01-02/old/a.json",
        "2025-01-02/a.JSON",
        "2025-01-02/a.json.tmp",
        "2025-01-03/a.json",
    ):
        write_message_file(tmp_path, ignored_path, 9)
    now = at("2025-01-02T03:00")
    for expected_inserts in (3, 0):
        result = load.load_day(message_lake, store, date(2025, 1, 2), now)
        assert result.counts == {
            "files": 5,
            "rejected": 3,
            "offered": 5,
            "inserted": expected_inserts,
        }
    assert sorted_tuples(
        store.raw_messages.read(), "id", "channel", "message", "loaded_at"
    ) == [
        (1, "b c+%", "2025-01-02/b c+%.json 0", now),
        (2, "b c+%", "2025-01-02/b c+%.json 1", now),
        (3, "c", "2025-01-02/c.json 1", now),
    ]
    assert (
        sorted_tuples(load.rejected_files(store).read())
        == sorted_tuples(result.rejected)
        == [
            ("2025-01-02/blank.json", "not_array"),
            ("2025-01-02/latin.json", "not_array"),
            ("2025-01-02/worded.json", "bad_id"),
        ]
    )


def test_external_files_load_once_even_if_hidden_from_spark(
    message_lake, store, tmp_path
):
    channels = [".dot", "_metadata", "_under", "_x=y", "a%20b", "a:b", "crème"]
    for id, channel in enumerate(channels):
        write_message_file(tmp_path, f"2025-01-02/{channel}.json", id)
    assert load.load_days(message_lake, store).counts["offered"] == len(channels)
    assert values(store.raw_messages.read(), "channel") == channels


def test_unreadable_file_is_rejected_without_failing_load(
    message_lake, store, tmp_path
):
    write_message_file(tmp_path, "2025-01-02/a.json", 1)
    write_message_file(tmp_path, "2025-01-02/gone.json", 2)
    listing_df = materialize(
        filter_snapshot_files(list_files(store.spark, message_lake.root))
    )
    (tmp_path / "messages/2025-01-02/gone.json").unlink()
    result = load.load_files(message_lake.with_content(listing_df), store)
    assert (values(result.rejected, "path"), values(result.inserted, "id")) == (
        ["2025-01-02/gone.json"],
        [1],
    )


def test_140_mb_snapshot_loads_completely(message_lake, store, tmp_path):
    records = [{"id": id, "date": None, "message": "x" * 4096} for id in range(34_001)]
    write_message_file(tmp_path, "2025-01-02/a.json", raw=json.dumps(records).encode())
    assert load.load_days(message_lake, store).counts["inserted"] == 34_001


def test_uncapped_visit_is_split_into_part_files_and_loads_completely(
    spark, message_lake, store, tmp_path
):
    rows = [make_feed_record(id, channel="_big") for id in range(4000)] + [
        make_feed_record(id, channel="Z") for id in range(20)
    ]
    collect.collect_messages(
        table(spark, "channel_feed", rows * 2), message_lake, cap=None
    )
    ids_by_path = {
        path: [m["id"] for m in json.loads(text)]
        for path, text in read_files_recursively(tmp_path / "messages").items()
    }
    assert len(ids_by_path) == 4 and max(map(len, ids_by_path.values())) < 1500
    assert load.load_days(message_lake, store).counts == {
        "files": 4,
        "rejected": 0,
        "offered": 4020,
        "inserted": 4000,
    }
    stored_rows = collect_tuples(
        store.raw_messages.read(), "id", "channel", "file_path"
    )
    assert all(
        channel == ("Z" if id < 20 else "_big") for id, channel, _ in stored_rows
    )
    assert all(
        id in ids_by_path[path.replace("_big", "%%_big")] for id, _, path in stored_rows
    )


def test_loading_missing_day_creates_empty_table(spark, message_lake, store):
    assert not any(load.load_day(message_lake, store, date(2025, 1, 2)).counts.values())
    assert (
        spark.read.parquet(store.raw_messages.path).columns
        == store.raw_messages.columns
    )


def test_resumed_backfill_produces_same_table(message_lake, store, tmp_path):
    for day in (1, 2, 3):
        write_message_file(
            tmp_path, f"2025-01-0{day}/{'zyx'[day - 1]}.json", day, day + 1
        )
    load.load_days(message_lake, store, last=date(2025, 1, 2))
    reconciliation_df = load.reconcile_file_counts(
        load.load_days(message_lake, store), store
    )
    assert sorted_tuples(store.raw_messages.read(), "id", "channel") == [
        (1, "z"),
        (2, "z"),
        (3, "y"),
        (4, "x"),
    ]
    assert [row[2:] for row in sorted_tuples(reconciliation_df)] == [
        (2, 0, 2, 0),
        (2, 0, 1, 1),
        (2, 1, 0, 1),
    ]


def test_compaction_rerun_overwrites_only_affected_partition(
    message_lake, store, tmp_path
):
    second_day = date(2025, 1, 2)
    write_message_file(tmp_path, "2025-01-01/a.json", 1, 1)
    write_message_file(tmp_path, "2025-01-02/a.json", 2)
    load.compact_days(message_lake, store)
    write_message_file(tmp_path, "2025-01-02/a.json", 3)
    load.compact_days(message_lake, store, first=second_day)
    assert values(load.sightings(store).read(), "id") == [1, 1, 3]
    write_message_file(tmp_path, "2025-01-02/a.json")
    load.compact_days(message_lake, store, first=second_day)
    assert values(load.sightings(store).read(), "id") == [1, 1]
