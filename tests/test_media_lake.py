"""Tests for saving attachments and listing files in the media lake."""

import pytest

from feedmart.frames import create_df_from_records
from feedmart.plans.collect import collect_media
from feedmart.plans.failures import media_failures
from feedmart.plans.queries import store_media_files
from feedmart.sources.dataset import read_input, create_scratch_store
from feedmart.sources.files import Folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    message,
    limit_python_batch_bytes,
    read_records,
    make_feed_record,
    sorted_tuples,
    table,
    collect_tuples,
)


def attachments(spark, *file_names, channel="alpha"):
    rows = [
        make_feed_record(-i, channel=channel, media={"file": name, "content": b"x"})
        for i, name in enumerate(file_names)
    ]
    return table(spark, "channel_feed", rows)


def test_saved_attachments_match_brute_force_on_sample_feed(spark, data_dir):
    expected, _ = brute_force.expected_saved_attachments(
        read_records(data_dir, "channel_feed")
    )
    assert_same_rows(collect_tuples(store_media_files(spark, data_dir)), expected)


def test_edge_case_feed_is_saved_idempotently_and_only_inside_lake(
    spark, odd_dir, media_lake, tmp_path
):
    store = create_scratch_store(spark, odd_dir)
    expected_rows, expected_files = brute_force.expected_saved_attachments(
        read_records(odd_dir, "channel_feed")
    )
    for _ in range(2):
        report_df = collect_media(
            read_input(spark, odd_dir, "channel_feed"), media_lake, store
        )
        assert_same_rows(collect_tuples(report_df.drop("error")), expected_rows)
        assert read_files_recursively(tmp_path) == {
            f"media/{path}": content for path, content in expected_files.items()
        }
        logged_failures = collect_tuples(
            media_failures(store).read(), "run_date", "channel", "message_id"
        )
        assert_same_rows(
            logged_failures, [row[:3] for row in expected_rows if row[3] == "failed"]
        )


@pytest.mark.parametrize("cap", [1500, None])
def test_file_name_collision_uses_first_available_suffix(spark, media_lake, store, cap):
    feed_df = attachments(
        spark, "a.b.c", "a.b (2).c", "a.b.c", "a.b.c", "a.b (1).c", "A.b.c", "d", "d"
    )
    report_df = collect_media(feed_df, media_lake, store, cap).orderBy(
        "id", ascending=False
    )
    file_names = [
        path.rpartition("/")[2] for (path,) in collect_tuples(report_df, "path")
    ]
    assert file_names == [
        "a.b.c",
        "a.b (2).c",
        "a.b (1).c",
        "a.b (3).c",
        "a.b (1) (1).c",
        "A.b.c",
        "d",
        "d (1)",
    ]


def test_write_failure_does_not_block_other_files(spark, media_lake, store, tmp_path):
    (tmp_path / "media/2025-01-02/alpha/blocked.jpg").mkdir(parents=True)
    report_df = collect_media(
        attachments(spark, "blocked.jpg", "free.gz"), media_lake, store
    )
    assert sorted_tuples(report_df.selectExpr("status", "error IS NOT NULL")) == [
        ("failed", True),
        ("stored", False),
    ]
    assert read_files_recursively(tmp_path / "media") == {
        "2025-01-02/alpha/free.gz": b"x"
    }


def test_attachment_arrow_batches_stay_within_size_limit(
    spark, media_lake, store, tmp_path
):
    files = {f"{id}.bin": bytes([id]) * 750_000 for id in range(30)}
    rows = [
        make_feed_record(id, media={"file": name, "content": files[name]})
        for id, name in enumerate(files)
    ]
    with limit_python_batch_bytes(spark, 4 << 20):
        collect_media(table(spark, "channel_feed", rows).coalesce(1), media_lake, store)
    assert read_files_recursively(tmp_path / "media/2025-01-02/alpha") == files


def test_storage_error_fails_job(spark, media_lake, store, tmp_path):
    (tmp_path / "media").symlink_to(tmp_path / "media")
    with pytest.raises(Exception, match="symbolic links"):
        collect_media(attachments(spark, "a.jpg"), media_lake, store)


def test_listing_is_limited_to_directories_and_files_of_given_messages(
    spark, media_lake
):
    expected_paths = [
        "2025-01-01/alpha/a.jpg",
        "2025-01-02/alpha/deep/b.jpg",
        "old/scan.png",
    ]
    for path in [*expected_paths, "2025-01-02/beta/a.jpg", "old/other.png"]:
        Folder(media_lake.root).write(path, b"")
    direct_paths = [
        "old/scan.png",
        "old/missing.png",
        "../outside.png",
        "old/scan.png/x.png",
        "x" * 300 + ".png",
        None,
    ]
    messages_df = table(
        spark, "raw_messages", [message(1, file_path=path) for path in direct_paths]
    )
    assert sorted_tuples(media_lake.files_near(messages_df), "path") == [
        (path,) for path in expected_paths
    ]


def test_listing_includes_empty_hidden_and_nested_files(spark, media_lake, tmp_path):
    assert media_lake.files().isEmpty()
    files = {
        "top": b"1",
        "d/_c/.hidden": b"22",
        "d/c/empty.jpg": b"",
        "d/c/e/f/g: 5%+é.png": b"333",
    }
    for path, content in files.items():
        Folder(media_lake.root).write(path, content)
    assert dict(collect_tuples(media_lake.files(), "path", "size_bytes")) == {
        p: len(c) for p, c in files.items()
    }
    assert dict(collect_tuples(media_lake.contents())) == files
    paths_df = create_df_from_records(
        spark, [{"path": "top"}, {"path": "vanished"}], "path string"
    )
    assert sorted_tuples(media_lake.contents(paths_df)) == [
        ("top", b"1"),
        ("vanished", None),
    ]


@pytest.mark.parametrize("path", ["../outside", "a/../../outside", "/outside"])
def test_folder_rejects_path_traversal(media_lake, path):
    with pytest.raises(ValueError, match="leads out"):
        Folder(media_lake.root).write(path, b"")
