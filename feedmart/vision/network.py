"""Run a pretrained single-stage detection network, exported to ONNX, over a DataFrame of images.

The input is one RGB image as floats from 0 to 1 with shape (1, 3, side, side). The output has shape
(1, 4 + classes, candidates): the centre, width and height of each candidate box, then a score per class.
Python workers only run inference; non-maximum suppression and labelling are DataFrame operations.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from feedmart.functions.nulls import all_not_null
from feedmart.sources.files import Folder
from feedmart.storage import qualify_path
from feedmart.vision.boxes import (
    CORNER_COLUMNS,
    NmsConfig,
    add_class_labels,
    non_max_suppression,
)
from feedmart.vision.images import Decoder, ImageFunction, map_images

# The input size for networks with a dynamic input shape, and the grey value used for letterbox padding.
DEFAULT_INPUT_SIZE = 640
PADDING_GREY = 114

_CANDIDATES_SCHEMA = "array<struct<class_id: bigint, score: double, x1: double, y1: double, x2: double, y2: double>>"


@dataclass(frozen=True)
class NetworkDetector:
    """Runs an ONNX model from shared storage. `classes` maps each output `class_id` to its `label`."""

    model_path: str
    classes: DataFrame
    limits: NmsConfig = NmsConfig()
    decoder: Decoder | None = None

    def boxes(self, files: DataFrame) -> DataFrame:
        """Return one row per `path` and detected object, with box corners in the original image's pixels."""
        return self._select(self._candidates(files))

    def detect(self, files: DataFrame) -> DataFrame:
        """Return `detections` (without bounding boxes) or an `error` for each `path`."""
        candidates = self._candidates(files)
        boxes_by_path = self._select(candidates).groupBy("path")
        detections = boxes_by_path.agg(
            collect_list(struct("object_class", "confidence")).alias("detections")
        )
        return candidates.join(detections, "path", "left").select(
            "path", "detections", "error"
        )

    def _candidates(self, files: DataFrame) -> DataFrame:
        model_path = qualify_path(files.sparkSession, self.model_path)
        min_confidence = self.limits.min_confidence
        return map_images(
            files,
            lambda: _load_network(model_path, min_confidence),
            _CANDIDATES_SCHEMA,
            self.decoder,
        )

    def _select(self, candidates: DataFrame) -> DataFrame:
        kept_boxes = non_max_suppression(
            candidates.select("path", inline("result")), ["path"], self.limits
        )
        labelled_boxes = add_class_labels(kept_boxes, self.classes).filter(
            all_not_null("object_class")
        )
        return labelled_boxes.select(
            "path", "box_no", "object_class", "confidence", *CORNER_COLUMNS
        )


def _load_network(model_path: str, min_confidence: float) -> ImageFunction:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = 1
    folder, filename = posixpath.split(model_path)
    session = onnxruntime.InferenceSession(
        Folder(folder).read(filename), options, ["CPUExecutionProvider"]
    )
    (image_input,) = session.get_inputs()
    input_size = (
        image_input.shape[-1]
        if isinstance(image_input.shape[-1], int)
        else DEFAULT_INPUT_SIZE
    )

    def predict_candidates(pixels: np.ndarray) -> list[tuple]:
        letterbox = Letterbox(*pixels.shape[:2], input_size)
        output = session.run(None, {image_input.name: letterbox.fit(pixels)})[0]
        return decode_candidates(output[0], letterbox, min_confidence)

    return predict_candidates


class Letterbox:
    """Resizes an image to fit a square, preserving its aspect ratio and centring it on grey padding."""

    def __init__(self, height: int, width: int, side: int) -> None:
        self._side = side
        self._size = np.array([width, height])
        self._scaled = np.maximum(
            np.rint(self._size * side / self._size.max()), 1
        ).astype(int)
        self._margin = (side - self._scaled) // 2

    def fit(self, pixels: np.ndarray) -> np.ndarray:
        """Build the network's input tensor from an image, resizing with bilinear interpolation."""
        (width, height), (left, top) = self._scaled, self._margin
        (rows, y_weights), (columns, x_weights) = _compute_interpolation_weights(
            pixels.shape[0], height
        ), _compute_interpolation_weights(pixels.shape[1], width)
        # Convert only the sampled pixels to floats, since the full image might not fit in memory.
        planes = pixels[np.ix_(rows, columns)].transpose(2, 0, 1) / np.float32(255)
        tensor = np.full((1, 3, self._side, self._side), PADDING_GREY / 255, np.float32)
        tensor[0, :, top : top + height, left : left + width] = _interpolate_axis(
            _interpolate_axis(planes, 2, x_weights), 1, y_weights
        )
        return tensor

    def to_image(self, points: np.ndarray) -> np.ndarray:
        """Map (x, y) rows from letterbox coordinates back to original image coordinates."""
        return np.clip(
            (points - self._margin) * self._size / self._scaled, 0, self._size
        )


def _compute_interpolation_weights(
    source_size: int, target_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices (all lower neighbours, then all upper) and upper weights for resizing one axis."""
    positions = np.clip(
        (np.arange(target_size) + 0.5) * source_size / target_size - 0.5,
        0,
        source_size - 1,
    )
    lower = positions.astype(int)
    return np.concatenate([lower, np.minimum(lower + 1, source_size - 1)]), (
        positions - lower
    ).astype(np.float32)


def _interpolate_axis(planes: np.ndarray, axis: int, weights: np.ndarray) -> np.ndarray:
    lower, upper = np.split(planes, 2, axis)
    return lower + (upper - lower) * weights.reshape(
        [-1 if dim == axis else 1 for dim in range(3)]
    )


def decode_candidates(
    output: np.ndarray, letterbox: Letterbox, min_confidence: float
) -> list[tuple]:
    """Return (class_id, score, x1, y1, x2, y2) for each candidate above `min_confidence`, using its top class."""
    candidates = output[:, output[4:].max(axis=0) > min_confidence]
    centres = candidates[:2].T
    half_sizes = candidates[2:4].T / 2
    scores = candidates[4:]
    corners = np.hstack(
        [
            letterbox.to_image(centres - half_sizes),
            letterbox.to_image(centres + half_sizes),
        ]
    )
    return list(
        zip(
            scores.argmax(axis=0).tolist(),
            scores.max(axis=0).tolist(),
            *corners.T.tolist(),
            strict=True,
        )
    )
