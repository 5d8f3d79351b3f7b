"""Tests for object detection inference with an exported ONNX model."""

import numpy as np
import pytest

from feedmart.vision.detectors import explode_detections
from feedmart.vision.network import Letterbox, NetworkDetector, decode_candidates
from tests import pictures
from tests.support import sorted_tuples, table


def build_constant_network(candidates):
    """Return a hand-encoded ONNX model that outputs the same candidates for an input of any size."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    def encode_float_value_info(name, rank):
        return encode_field(1, name) + encode_field(
            2,
            encode_field(
                1, encode_field(1, 1) + encode_field(2, encode_field(1, b"") * rank)
            ),
        )

    output = np.float32(candidates).T[None]
    dims = b"".join(encode_field(1, size) for size in output.shape)
    initializer = (
        dims
        + encode_field(2, 1)
        + encode_field(8, b"candidates")
        + encode_field(9, output.tobytes())
    )
    node = (
        encode_field(1, b"candidates")
        + encode_field(2, b"output")
        + encode_field(4, b"Identity")
    )
    graph_io = encode_field(11, encode_float_value_info(b"images", 4)) + encode_field(
        12, encode_float_value_info(b"output", 3)
    )
    graph = (
        encode_field(1, node)
        + encode_field(2, b"constant")
        + encode_field(5, initializer)
        + graph_io
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 18))
    )


def test_candidates_are_filtered_labelled_and_mapped_to_image_coordinates(
    spark, tmp_path
):
    pytest.importorskip("onnxruntime")
    candidates = {
        "bottle": [320, 320, 200, 100, 0.875, 0, 0],
        "same bottle": [325, 320, 200, 100, 0.75, 0, 0],
        "person behind it": [320, 320, 200, 100, 0.375, 0.5, 0],
        "too faint": [50, 200, 20, 20, 0.125, 0, 0],
        "unlisted class": [600, 200, 20, 20, 0, 0, 0.375],
    }
    (tmp_path / "model.onnx").write_bytes(
        build_constant_network(list(candidates.values()))
    )
    detector = NetworkDetector(
        f"{tmp_path}/model.onnx", table(spark, "detector_classes", pictures.CLASSES[:2])
    )
    images = [
        {"path": "wide", "content": pictures.png(pictures.make_scene()[:32])},
        {"path": "blank", "content": b""},
    ]
    files_df = table(spark, "media_files", images)
    assert sorted_tuples(detector.boxes(files_df)) == [
        ("wide", 1, "bottle", 0.875, 22, 11, 42, 21),
        ("wide", 2, "person", 0.5, 22, 11, 42, 21),
    ]
    labels = sorted_tuples(
        explode_detections(detector.detect(files_df)), "path", "status", "object_class"
    )
    assert labels == [
        ("blank", "error", None),
        ("wide", "ok", "bottle"),
        ("wide", "ok", "person"),
    ]


def test_letterbox_scales_pads_and_restores_coordinates():
    letterbox = Letterbox(height=1, width=2, side=4)
    red_channel = letterbox.fit(np.uint8([[[0, 0, 0], [255, 0, 0]]]))[0, 0]
    assert red_channel[1:3].tolist() == [[0, 0.25, 0.75, 1]] * 2
    assert red_channel[[0, 3]] == pytest.approx(114 / 255)
    output = np.float32([[3, 2, 2, 4, 0.5, 0.75], [1, 1, 1, 1, 0.25, 0.125]]).T
    assert decode_candidates(output, letterbox, min_confidence=0.25) == [
        (1, 0.75, 1, 0, 2, 1)
    ]
