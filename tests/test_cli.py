"""End-to-end CLI tests, from collecting a day's data to querying the reports."""

import json

import pytest

from feedmart.cli import main
from tests import pictures
from tests.support import at, detection, message, make_feed_record, table, values


@pytest.fixture
def feedmart(spark, tmp_path, capsys):
    """Provide a CLI runner that expands '@' to `tmp_path` and returns the JSON output or a non-zero exit code."""
    photo = {
        "file": "photo_2025-01-01_10-00-00.jpg",
        "content": pictures.jpeg(pictures.make_scene(cup=16)),
    }
    noon = at("2025-01-01T12:00")
    feed = [
        make_feed_record(1, media=photo, message="50% off"),
        make_feed_record(2, chat=None, message="500 ml", date=noon),
    ]
    table(spark, "channel_feed", feed).write.parquet(f"{tmp_path}/feed")
    table(spark, "detector_classes", pictures.CLASSES).write.parquet(
        f"{tmp_path}/classes"
    )

    def run_command(command):
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return exit_code or json.loads(capsys.readouterr().out)

    return run_command


def see_a_book(content):
    return pictures.make_scene(book=64)


def test_pipeline_commands_run_step_by_step(spark, feedmart):
    lake_args = "--message-lake @messages --media-lake @media"
    store_arg = "--store @store"
    assert feedmart(
        f"collect {store_arg} --feed @feed {lake_args} --date 2025-01-02"
    ) == {"attachments": {"stored": 1}}
    assert feedmart(f"load {store_arg} --message-lake @messages")["files"] == 0
    assert (
        feedmart(f"backfill {store_arg} --message-lake @messages --first 2025-01-01")[
            "inserted"
        ]
        == 2
    )
    assert feedmart(f"ingest {store_arg} --message-lake @messages") == {"stored": 2}
    assert feedmart(f"compact {store_arg} --message-lake @messages")["offered"] == 2
    assert feedmart(f"manifest {store_arg} --media-lake @media") == {"files": 1}
    assert feedmart(f"enrich {store_arg} --media-lake @media") == 2
    assert (
        feedmart(
            f"enrich {store_arg} --media-lake @media --classes @classes --skip-empty"
        )["inserted"]
        == 1
    )
    assert feedmart(f"build {store_arg}") == 1
    assert {
        model["status"] for model in feedmart(f"build {store_arg} --quarantine")
    } == {"passed"}
    assert None not in feedmart(f"refresh {store_arg} --feed @feed").values()
    assert None not in feedmart(f"refresh-marts {store_arg}").values()
    assert "fct_messages" in feedmart(f"register {store_arg} --database step_by_step")

    custom_decoder_args = "--classes @classes --decoder tests.test_cli:see_a_book"
    assert feedmart(
        f"relabel {store_arg} --media-lake @media {custom_decoder_args}"
    ) == {"classes": 2}
    feedmart(f"build {store_arg} --no-gate")
    feedmart(f"register {store_arg} --database step_by_step")
    for name in ("raw_detections", "fct_image_detections"):
        assert values(spark.table(f"step_by_step.{name}"), "object_class") == ["book"]


def test_daily_run_and_report_commands(feedmart):
    path_args = "--store @store --feed @feed --message-lake @messages --media-lake @media --classes @classes"
    assert (
        feedmart(f"daily {path_args} --date 2025-01-02")["enrichment"]["inserted"] == 1
    )
    assert feedmart("top-products --store @store") == {
        "items": [{"product": "cup", "mentions": 1}]
    }
    assert feedmart("top-products --store @store --limit 0") == 2
    assert feedmart("activity --store @store alpha")["points"] == [
        {"date": "2025-01-01T00:00:00Z", "messages": 2}
    ]
    timestamp_points = feedmart("activity --store @store alpha --grain timestamp")[
        "points"
    ]
    assert timestamp_points == [{"date": "2025-01-01T00:00:00Z", "messages": 1}] * 2
    assert feedmart("activity --store @store beta") == 1
    assert len(feedmart("search --store @store 50%")["results"]) == 2
    assert len(feedmart("search --store @store 50% --literal")["results"]) == 1
    assert feedmart("publish --store @store 50% --out @reports") == {"documents": 3}


def test_streams_process_backlog_and_rerun_is_noop(spark, feedmart, tmp_path):
    table(spark, "raw_messages", [message(1)]).write.parquet(
        f"{tmp_path}/store/raw_messages"
    )
    table(spark, "raw_detections", [detection(1)]).write.parquet(
        f"{tmp_path}/store/raw_detections"
    )
    search_requests = [{"report": "search_messages", "keyword": "OFF"}]
    table(spark, "report_requests", search_requests).write.parquet(
        f"{tmp_path}/requests"
    )
    feedmart(
        "collect --store @store --feed @feed --message-lake @texts --media-lake @media --date 2025-01-02 --no-cap"
    )
    for _ in range(2):
        assert feedmart(
            "watch-images --media-lake @media --classes @classes --store @store"
        ) == {"labels": 1}
    output_tables = {
        "watch-staging": "staged_messages",
        "watch-sessions": "posting_sessions",
        "watch-products": "weekly_top_products",
        "watch-facts": "live_detection_facts",
        "watch-activity --feed @feed": "live_activity",
        "watch-keywords --feed @feed --requests @requests": "keyword_alerts",
    }
    for command, table_name in output_tables.items():
        assert [feedmart(f"{command} --store @store")["batches"] for _ in range(2)] == [
            1,
            0,
        ]
        assert (
            not spark.read.option("recursiveFileLookup", True)
            .parquet(f"{tmp_path}/store/{table_name}")
            .isEmpty()
        )


def test_query_command_runs_predefined_query_and_rejects_unknown_name(
    feedmart, data_dir
):
    assert feedmart(f"query top_products {data_dir} --out @result") == {"rows": 10}
    assert feedmart(f"query unknown {data_dir} --out @other") == 2
