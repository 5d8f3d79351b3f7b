"""Tests for image decoding, object detection and non-maximum suppression."""

import itertools
import os
import struct
from collections import Counter
from datetime import date
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext

from feedmart.plans import enrich
from feedmart.plans.queries import (
    enrich_images,
    record_media_failures,
    relabel_images,
    retry_failed_images,
)
from feedmart.sources.dataset import read_input
from feedmart.sources.media_lake import MediaArchive
from feedmart.vision import jvm_decoder
from feedmart.vision.boxes import NmsConfig, non_max_suppression
from feedmart.vision.detectors import (
    FunctionDetector,
    make_colour_detector,
    explode_detections,
)
from feedmart.vision.images import describe_images, map_images
from feedmart.vision.queries import decode_images
from tests import brute_force, pictures
from tests.support import (
    assert_same_rows,
    at,
    message,
    limit_python_batch_bytes,
    read_records,
    sorted_tuples,
    table,
    collect_tuples,
    values,
)

SCENE = pictures.make_scene(bottle=24, cup=8)[:48]
ENCODERS = {
    "jpeg": pictures.jpeg,
    "png": pictures.png,
    "bmp": pictures.bmp,
    "tiff": pictures.tiff,
}


def media(spark, files):
    return table(
        spark,
        "media_files",
        [{"path": path, "content": content} for path, content in files.items()],
    )


def detect(spark, detector, files):
    detections_df = explode_detections(detector.detect(media(spark, files)))
    return sorted_tuples(detections_df, "path", "status", "object_class", "confidence")


def test_format_is_detected_from_content_and_corrupt_files_fail_in_isolation(spark):
    valid = {name: encode(SCENE) for name, encode in ENCODERS.items()}
    # These files are deliberately corrupted for the test. One has an end-of-image marker, but only in its header.
    corrupt = [
        *(
            b"",
            b"BM",
            b"GIF89a",
            b"\xff\xd8\xff\xd9",
            pictures.jpeg(SCENE, comment=b"\xff\xda\xff\xd9")[:-9],
        ),
        *(
            content[:end]
            for content in valid.values()
            for end in (14, len(content) // 2, -9)
        ),
    ]
    files = {f"{name}.WEBP": content for name, content in valid.items()} | {
        "notes.txt": valid["png"]
    }
    files |= {f"broken/{index}.jpg": content for index, content in enumerate(corrupt)}
    metadata = {
        path: fields
        for path, *fields in collect_tuples(describe_images(media(spark, files)))
    }
    for name in valid:
        status, image_format, width, height, *mean_rgb = metadata.pop(f"{name}.WEBP")
        assert (status, image_format, width, height) == ("ok", name, 64, 48)
        assert mean_rgb == pytest.approx(SCENE.mean(axis=(0, 1)), abs=1)
    assert metadata == {
        f"broken/{index}.jpg": ["error", *[None] * 6] for index in range(len(corrupt))
    }


def test_greyscale_and_rgba_images_are_converted_to_rgb(spark):
    files = {
        "grey.png": pictures.png(np.uint8([[[10], [30]]])),
        "glass.png": pictures.png(np.uint8([[[1, 2, 3, 9]]])),
    }
    colours = sorted_tuples(
        describe_images(media(spark, files)), "mean_red", "mean_green", "mean_blue"
    )
    assert colours == [(1, 2, 3), (20, 20, 20)]


@pytest.mark.parametrize("channels", [1, 3])
def test_16_bit_samples_are_scaled_to_8_bit(spark, channels):
    files = {"deep.png": pictures.png(np.full((2, 2, channels), 200 * 256, ">u2"))}
    assert values(describe_images(media(spark, files)), "mean_green") == [
        pytest.approx(199.2, abs=1)
    ]


def test_136_megapixel_image_is_described_and_labelled(spark):
    pixels = np.full((8500, 16000, 1), 40, np.uint8)
    pixels[-2125:] = 200
    files = {"huge.png": pictures.png(pixels)}
    assert collect_tuples(describe_images(media(spark, files))) == [
        ("huge.png", "ok", "png", 16000, 8500, 80, 80, 80)
    ]
    plate_class = {
        "class_id": 0,
        "label": "plate",
        "red": 200,
        "green": 200,
        "blue": 200,
    }
    detector = make_colour_detector(table(spark, "detector_classes", [plate_class]))
    assert detect(spark, detector, files) == [("huge.png", "ok", "plate", 0.5)]


@pytest.mark.parametrize("region_pixels", [25, 450])
def test_region_decoding_matches_full_decoding_including_errors(
    spark, monkeypatch, region_pixels
):
    noise = np.random.default_rng(1).integers(256, size=(48, 64, 3), dtype=np.uint8)
    files = {"runs": pictures.make_rle_bmp(64, [*range(60, 0, -1)] * 2)}
    for name, encode in ENCODERS.items():
        # The first file is deliberately truncated for the test.
        files |= {
            f"{name} cut": encode(noise)[:-9],
            name: encode(noise),
            f"{name} copy": encode(noise),
        }

    def decode_files():
        return sorted_tuples(
            map_images(
                media(spark, files).coalesce(1), lambda: np.ndarray.tobytes, "binary"
            )
        )

    expected = decode_files()
    assert [path for path, *_, error in expected if error] == [
        f"{name} cut" for name in sorted(ENCODERS)
    ]
    monkeypatch.setattr(jvm_decoder, "REGION_PIXELS", region_pixels)
    assert decode_files() == expected


def test_pixels_are_sent_to_single_python_udf_in_bounded_batches(spark):
    files = {
        f"{shade}.png": pictures.png(np.full((500, 500, 1), shade, np.uint8))
        for shade in range(30)
    }
    original_conf = spark.conf.getAll
    with limit_python_batch_bytes(spark, 4 << 20) as udf_spy:
        assert values(
            describe_images(media(spark, files).coalesce(1)), "mean_red"
        ) == list(range(30))
    assert udf_spy.call_count == 1
    assert spark.conf.getAll == original_conf


def test_duplicate_content_is_processed_once_per_task_regardless_of_earlier_jobs(spark):
    def make_call_counter():
        counter = itertools.count()
        return lambda pixels: next(counter)

    media_df = media(
        spark,
        {f"{index}.png": pictures.png(SCENE[: 1 + index % 2]) for index in range(6)},
    )
    for _ in range(2):
        assert values(map_images(media_df, lambda: len, "int"), "result") == [
            1,
            1,
            1,
            2,
            2,
            2,
        ]
        assert values(
            map_images(media_df.coalesce(1), make_call_counter, "int"), "result"
        ) == [0, 0, 0, 1, 1, 1]


def test_small_file_with_oversized_header_dimensions_fails_in_isolation(spark):
    # These headers are deliberately forged for the test.
    files = {
        "png": pictures.png(SCENE).replace(
            struct.pack(">2I", 64, 48), struct.pack(">2I", 40_000, 40_000), 1
        ),
        "jpeg": pictures.jpeg(SCENE).replace(
            struct.pack(">2H", 48, 64), struct.pack(">2H", 40_000, 40_000), 1
        ),
        "vast": pictures.png(SCENE).replace(
            struct.pack(">2I", 64, 48), struct.pack(">2I", 50_000, 50_000), 1
        ),
        "honest": pictures.png(SCENE),
    }
    errors = collect_tuples(
        map_images(media(spark, files).coalesce(1), lambda: len, "int"), "path", "error"
    )
    error_types = {path: error and error.split(":")[0] for path, error in errors}
    assert error_types == {
        "png": "ValueError",
        "jpeg": "ValueError",
        "vast": "OverflowError",
        "honest": None,
    }


def test_sample_images_decode_unless_corrupt(spark, data_dir):
    def is_complete(content):
        is_bmp = content.startswith(b"BM") and int.from_bytes(
            content[2:6], "little"
        ) == len(content)
        return is_bmp or content.endswith((b"\xff\xd9", b"IEND\xaeB`\x82"))

    images = [
        row
        for row in read_records(data_dir, "media_files")
        if brute_force.is_image(row["path"])
    ]
    expected = [
        (row["path"], "ok" if is_complete(row["content"]) else "error")
        for row in images
    ]
    assert_same_rows(
        collect_tuples(decode_images(spark, data_dir), "path", "status"), expected
    )


def test_colour_detector_threshold_boundaries(spark):
    cup_pixels = pictures.make_scene(cup=64)
    images = {
        "four_blocks": pictures.make_scene(cup=4, book=9),
        "off_by_12": cup_pixels + np.uint8([12, 0, 0]) - np.uint8([0, 12, 0]),
        "off_by_13": cup_pixels + np.uint8([0, 0, 13]),
    }
    detector = make_colour_detector(table(spark, "detector_classes", pictures.CLASSES))
    assert detect(
        spark, detector, {name: pictures.png(pixels) for name, pixels in images.items()}
    ) == [
        ("four_blocks", "ok", "book", 0.375),
        ("off_by_12", "ok", "cup", 1.0),
        ("off_by_13", "empty", None, None),
    ]


def test_custom_decoder_supports_arbitrary_formats(spark):
    def decode_one_pixel(content):
        return np.frombuffer(content, np.uint8).reshape(1, 1, 3)

    detector = make_colour_detector(
        table(spark, "detector_classes", pictures.CLASSES), decode_one_pixel
    )
    files = {"pixel": bytes(pictures.PALETTE["cup"]), "short": b"\0"}
    assert detect(spark, detector, files) == [
        ("pixel", "ok", "cup", 1.0),
        ("short", "error", None, None),
    ]


def test_malformed_detector_result_fails_only_affected_image(spark):
    detector = FunctionDetector(
        lambda: lambda pixels: [("cup", "high" if len(pixels) == 1 else 0.5)]
    )
    files = {"flat": pictures.png(SCENE[:1]), "tall": pictures.png(SCENE)}
    assert detect(spark, detector, files) == [
        ("flat", "error", None, None),
        ("tall", "ok", "cup", 0.5),
    ]


def test_task_retry_after_worker_crash_preserves_rows_and_counts(spark, store):
    def load_model():
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return lambda pixels: [("cup", 0.5)]

    files = {
        f"{message_id}.png": pictures.png(SCENE[:message_id])
        for message_id in (1, 2, 3)
    }
    messages = [
        message(message_id, media=True, file_path=f"{message_id}.png")
        for message_id in (1, 2, 3)
    ]
    store.raw_messages.append(table(spark, "raw_messages", messages))
    result = enrich.enrich_images(
        store, MediaArchive(media(spark, files)), FunctionDetector(load_model)
    )
    assert result.counts == {
        "offered": 3,
        "inserted": 3,
        "not_found": 0,
        "error": 0,
        "empty": 0,
    }
    assert values(store.raw_detections.read(), "message_id") == [1, 2, 3]


def test_enrichment_matches_brute_force_on_edge_cases(spark, odd_dir, any_size):
    files = {
        row["path"]: row["content"] for row in read_records(odd_dir, "media_files")
    }
    pending = brute_force.pending(
        read_records(odd_dir, "raw_messages"), read_records(odd_dir, "raw_detections")
    )
    expected = [row for msg in pending for row in brute_force.enrich(msg, files)]
    assert {row[-1] for row in expected} == {"ok", "empty", "error", "not_found"}
    assert_same_rows(collect_tuples(enrich_images(spark, odd_dir)), expected)


def test_enrichment_skips_lake_and_detector_when_nothing_is_pending(spark, store):
    store.raw_messages.append(table(spark, "raw_messages", [message(1)]))
    strict_mock = Mock(spec=[])
    assert not any(
        enrich.enrich_images(store, strict_mock, strict_mock).counts.values()
    )


def test_relabelling_matches_brute_force_on_edge_cases(spark, odd_dir):
    files = {
        row["path"]: row["content"] for row in read_records(odd_dir, "media_files")
    }
    before = [
        (row["message_id"], row["object_class"])
        for row in read_records(odd_dir, "raw_detections")
    ]
    labelled = [
        row
        for row in read_records(odd_dir, "raw_messages")
        if row["media"] and row["id"] in dict(before)
    ]
    outcomes = [
        row
        for msg in labelled
        for row in brute_force.enrich(msg, files)
        if row[-1] in ("ok", "empty")
    ]
    new = {row[:2] for row in outcomes if row[-1] == "ok"}
    old = {pair for pair in before if pair[0] in {row[0] for row in outcomes}}
    after = [*new, *(pair for pair in before if pair not in old)]
    counters = [
        Counter(label for _, label in pairs)
        for pairs in (before, after, old & new, old - new, new - old)
    ]
    assert old - new and new - old
    expected = [
        (label, *(counter[label] for counter in counters))
        for label in counters[0] | counters[1]
    ]
    assert_same_rows(collect_tuples(relabel_images(spark, odd_dir)), expected)


def test_failure_log_matches_brute_force_on_edge_cases(spark, odd_dir):
    feed = read_records(odd_dir, "channel_feed")
    expected = []
    attachments = {
        (*key, row["id"]): row["media"]
        for key, rows in brute_force.expected_snapshots(feed).items()
        for row in rows
    }
    for key in (
        row[:3]
        for row in brute_force.expected_saved_attachments(feed)[0]
        if row[3] == "failed"
    ):
        reason = "no_content" if attachments[key]["content"] is None else "bad_name"
        expected.append(("download", *key, reason, attachments[key]["file"]))
    files = {
        row["path"]: row["content"] for row in read_records(odd_dir, "media_files")
    }
    for msg in brute_force.pending(
        read_records(odd_dir, "raw_messages"), read_records(odd_dir, "raw_detections")
    ):
        *_, path, status = brute_force.enrich(msg, files)[0]
        if status in ("not_found", "error"):
            expected.append(
                ("detect", date(2025, 3, 9), msg["channel"], msg["id"], status, path)
            )
    failures = collect_tuples(record_media_failures(spark, odd_dir))
    assert_same_rows([row[:-1] for row in failures], expected)
    assert all(row[-1] for row in failures) and len({row[4] for row in failures}) == 4


def test_retries_only_missing_and_corrupt_images(spark, odd_dir):
    archive = read_records(odd_dir, "media_files")
    initial_files = {
        row["path"]: row["content"]
        for row in archive
        if row["modified_at"] < at("2025-02-25")
    }
    all_files = {row["path"]: row["content"] for row in archive}
    expected = []
    for msg in brute_force.pending(
        read_records(odd_dir, "raw_messages"), read_records(odd_dir, "raw_detections")
    ):
        attempts = 1
        rows = brute_force.enrich(msg, initial_files)
        if rows[0][-1] in ("not_found", "error"):
            attempts = 2
            rows = brute_force.enrich(msg, all_files)
        *_, path, status = rows[0]
        expected.append(
            (msg["id"], attempts, status, path, len(rows) if status == "ok" else 0)
        )
    assert {(1, "empty"), (2, "ok")} <= {row[1:3] for row in expected}
    assert_same_rows(collect_tuples(retry_failed_images(spark, odd_dir)), expected)


@pytest.mark.parametrize(("max_boxes", "wave_size"), [(300, 1000), (300, 40), (12, 10)])
def test_nms_matches_brute_force_for_any_wave_size(spark, max_boxes, wave_size):
    rng = Random(0)

    def make_random_box(max_offset):
        x = rng.randrange(max_offset)
        y = rng.randrange(max_offset)
        return rng.randrange(2), rng.randrange(20) / 20, x, y, x + 30, y + 30

    boxes_by_message = {
        1: [make_random_box(20) for _ in range(1500)],
        2: [make_random_box(600) for _ in range(60)],
        3: [make_random_box(5) for _ in range(5)],
    }
    columns = ("class_id", "score", "x1", "y1", "x2", "y2")
    rows = [
        {"message_id": message_id, **dict(zip(columns, box, strict=True))}
        for message_id, boxes in boxes_by_message.items()
        for box in boxes
    ]
    expected = [
        (message_id, rank, *box)
        for message_id, boxes in boxes_by_message.items()
        for rank, box in enumerate(brute_force.kept_boxes(boxes, max_boxes), 1)
    ]
    config = NmsConfig(max_boxes=max_boxes, wave_size=wave_size)
    selected_df = non_max_suppression(
        table(spark, "detector_boxes", rows), limits=config
    )
    assert sorted_tuples(selected_df) == expected
    assert sorted_tuples(non_max_suppression(selected_df)) == expected


def test_append_boxes_reports_unknown_classes_and_is_idempotent(spark, odd_dir, store):
    boxes_df, classes_df = (
        read_input(spark, odd_dir, name)
        for name in ("detector_boxes", "detector_classes")
    )
    first_run = enrich.append_boxes(store, boxes_df, classes_df)
    unknown_class_ids = values(
        first_run.outcomes.filter("object_class IS NULL"), "class_id"
    )
    assert unknown_class_ids == [99] * first_run.counts["unknown_class"] != []
    assert (
        first_run.counts["offered"]
        > first_run.counts["inserted"]
        == store.raw_detections.read().count()
    )
    assert enrich.append_boxes(store, boxes_df, classes_df).counts == {
        **first_run.counts,
        "inserted": 0,
    }
