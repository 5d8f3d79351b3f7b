"""Object detectors that run over a DataFrame of image files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_size, col, inline_outer, when

from feedmart.vision.boxes import MIN_CONFIDENCE
from feedmart.vision.images import Decoder, map_images, iter_pixel_chunks

# The label list is serialized with the model and sent to every task, so its size is capped.
MAX_CLASSES = 10_000

DETECTIONS_TYPE = "array<struct<object_class: string, confidence: double>>"

# Takes the RGB pixels of one image and returns a (label, confidence) pair for each detected object.
DetectFunction = Callable[[np.ndarray], Iterable[tuple[str, float]]]

_COLOUR_TOLERANCE = 12
_COLOURS_PER_CHUNK = 8192


class Detector(Protocol):
    """Interface for detecting objects in a DataFrame of images."""

    def detect(self, files: DataFrame) -> DataFrame:
        """Return `detections` (of type DETECTIONS_TYPE) or an `error` for each input `path` and `content`."""


@dataclass(frozen=True)
class FunctionDetector:
    """Runs a Python function on every image. `load` is called once per task and returns that function."""

    load: Callable[[], DetectFunction]
    decoder: Decoder | None = None

    def detect(self, files: DataFrame) -> DataFrame:
        load = self.load

        def load_with_type_coercion() -> DetectFunction:
            detect = load()
            return lambda pixels: [
                (str(label), float(confidence)) for label, confidence in detect(pixels)
            ]

        results = map_images(
            files, load_with_type_coercion, DETECTIONS_TYPE, self.decoder
        )
        return results.select("path", col("result").alias("detections"), "error")


def collect_classes(classes: DataFrame) -> list[Row]:
    """Collect a detector's classes to the driver, raising if there are more than MAX_CLASSES."""
    rows = classes.take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"a detector may have at most {MAX_CLASSES} classes")
    return rows


def make_colour_detector(
    classes: DataFrame, decoder: Decoder | None = None
) -> FunctionDetector:
    """Build a stub detector that replaces a trained network for images where each class has a distinct colour.

    A pixel matches a class if each RGB channel is within 12 of the class colour. The confidence is
    the square root of the fraction of matching pixels.
    """
    rows = collect_classes(classes)
    palette = _Palette(
        [row.label for row in rows], [(row.red, row.green, row.blue) for row in rows]
    )
    return FunctionDetector(lambda: palette.detect, decoder)


class _Palette:
    """Matches an image's distinct colours to classes using one lookup table per RGB channel."""

    def __init__(self, labels: list[str], colours: list[tuple[int, int, int]]) -> None:
        self._labels = labels
        channel_values = np.array(colours).reshape(-1, 3).T[:, None, :]
        self._red, self._green, self._blue = (
            np.abs(np.arange(256)[:, None] - channel_values) <= _COLOUR_TOLERANCE
        )

    def detect(self, pixels: np.ndarray) -> list[tuple[str, float]]:
        match_counts = sum(map(self._pixels_by_class, iter_pixel_chunks(pixels)))
        confidence = np.sqrt(match_counts / pixels[..., 0].size)
        return [
            (self._labels[index], confidence[index])
            for index in np.flatnonzero(confidence > MIN_CONFIDENCE)
        ]

    def _pixels_by_class(self, pixels: np.ndarray) -> np.ndarray:
        red, green, blue = np.moveaxis(pixels, -1, 0).astype(np.int32)
        packed_rgb, counts = np.unique(
            red << 16 | green << 8 | blue, return_counts=True
        )
        chunks = (
            slice(start, start + _COLOURS_PER_CHUNK)
            for start in range(0, len(packed_rgb), _COLOURS_PER_CHUNK)
        )
        return sum(
            counts[chunk] @ self._classes_of(packed_rgb[chunk]) for chunk in chunks
        )

    def _classes_of(self, packed_rgb: np.ndarray) -> np.ndarray:
        return (
            self._red[packed_rgb >> 16]
            & self._green[packed_rgb >> 8 & 255]
            & self._blue[packed_rgb & 255]
        )


def explode_detections(df: DataFrame) -> DataFrame:
    """Explode `detections` into rows and add a `status`: ok, empty or error. The last two have a null class."""
    status = (
        when(col("error").isNotNull(), "error")
        .when(array_size("detections") > 0, "ok")
        .otherwise("empty")
    )
    return df.select("*", status.alias("status"), inline_outer("detections")).drop(
        "detections"
    )
