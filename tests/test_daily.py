"""End-to-end tests for the daily pipeline."""

from collections import defaultdict
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest

from feedmart.plans import daily
from feedmart.plans.build import MARTS
from feedmart.plans.queries import daily_run
from feedmart.vision.detectors import make_colour_detector
from tests import brute_force, pictures
from tests.support import (
    assert_same_rows,
    at,
    read_files_recursively,
    read_records,
    make_feed_record,
    sorted_tuples,
    table,
    collect_tuples,
)


def test_daily_run_matches_brute_force_on_edge_cases(spark, odd_dir):
    feed = [
        row
        for row in read_records(odd_dir, "channel_feed")
        if row["scraped_at"].date() == date(2025, 3, 9)
    ]
    _, files = brute_force.expected_saved_attachments(feed)
    existing_messages = {
        row["id"]: row for row in read_records(odd_dir, "raw_messages")
    }
    messages = dict(existing_messages)
    for _, rows in sorted(
        brute_force.expected_snapshots(feed).items(),
        key=lambda item: f"{item[0][1]}.json",
    ):
        for row in rows:
            messages.setdefault(
                row["id"], {**row, "media": row["media"] is not None, "file_path": None}
            )
    detected_ids = [
        row["message_id"] for row in read_records(odd_dir, "raw_detections")
    ]
    totals = defaultdict(int)
    for id, message in messages.items():
        old_count = detected_ids.count(id)
        is_pending = bool(message["media"]) and not old_count
        new_count = (
            sum(row[-1] == "ok" for row in brute_force.enrich(message, files))
            if is_pending
            else 0
        )
        is_fact = bool(message["message"] or message["media"])
        totals[message["channel"]] += np.array(
            [
                1,
                id not in existing_messages,
                is_fact,
                old_count + new_count,
                new_count,
                is_pending and not new_count,
            ]
        )
    assert all(sum(totals.values()))
    expected = [(channel, *counts.tolist()) for channel, counts in totals.items()]
    assert_same_rows(collect_tuples(daily_run(spark, odd_dir)), expected)


def test_failure_skips_downstream_steps_and_rerun_completes(
    spark, message_lake, media_lake, store, tmp_path
):
    photo = {
        "file": "photo_2025-01-01_10-00-00.jpg",
        "content": pictures.jpeg(pictures.make_scene(cup=16)),
    }
    feed_records = [
        make_feed_record(1, media=photo),
        make_feed_record(2),
        make_feed_record(3, scraped_at=at("2025-01-03")),
    ]
    feed_df = table(spark, "channel_feed", feed_records)
    detector = make_colour_detector(table(spark, "detector_classes", pictures.CLASSES))

    def run_pipeline(run_date=date(2025, 1, 2)):
        return daily.run_daily_pipeline(
            run_date, feed_df, message_lake, media_lake, store, detector
        )

    def collect_marts():
        published_marts = store.published_together(*MARTS).values()
        return [
            sorted_tuples(mart.drop("created_at", "updated_at"))
            for mart in published_marts
        ]

    tables_before_step = {
        "load_day": [],
        "build_warehouse": ["raw_messages"],
        "enrich_images": ["raw_messages", *MARTS],
    }
    for step, expected_tables in tables_before_step.items():
        with patch.object(daily, step, side_effect=OSError), pytest.raises(OSError):
            run_pipeline()
        written_tables = {path.name for path in tmp_path.glob("store/*")}
        assert [
            name
            for name in ("raw_messages", *MARTS, "raw_detections")
            if name in written_tables
        ] == expected_tables
    marts_before_enrichment = collect_marts()
    assert [len(rows) for rows in marts_before_enrichment] == [1, 1, 2, 0]
    for _ in range(2):
        assert run_pipeline().build.has_passed()
        assert collect_marts() == marts_before_enrichment
        assert collect_tuples(store.raw_detections.read().drop("detected_at")) == [
            (1, "cup", 0.5)
        ]
    assert list(read_files_recursively(tmp_path / "media")) == [
        "2025-01-02/alpha/photo_2025-01-01_10-00-00.jpg"
    ]
    run_pipeline(date(2025, 1, 3))
    assert collect_marts()[-1] == [(1, 1, date(2025, 1, 1), "cup", 0.5)]
