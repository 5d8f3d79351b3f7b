"""Predefined image queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.sources.dataset import read_input
from feedmart.vision import boxes, images, lookup
from feedmart.vision.network import NetworkDetector


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, dimensions and mean colour of every image in the media lake, flagging corrupt files."""
    return images.describe_images(read_input(spark, data_dir, "media_files"))


def resolve_pending_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media messages that have no detections yet, each with the image path to process."""
    pending = lookup.get_pending_messages(
        read_input(spark, data_dir, "raw_messages"),
        read_input(spark, data_dir, "raw_detections"),
    )
    return lookup.locate_images(pending, read_input(spark, data_dir, "media_files"))


def reconcile_media_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored messages that reference each media file and identify any earlier download it duplicates."""
    return lookup.reconcile_media(
        read_input(spark, data_dir, "media_files"),
        read_input(spark, data_dir, "raw_messages"),
    )


def select_detector_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter candidate boxes by non-maximum suppression with the default confidence, IoU and count limits."""
    return boxes.non_max_suppression(read_input(spark, data_dir, "detector_boxes"))


def detect_objects(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Run the model at `model_path` on the media lake's images and return one row per detected object."""
    detector = NetworkDetector(
        model_path, read_input(spark, data_dir, "detector_classes")
    )
    return detector.boxes(
        images.filter_image_files(read_input(spark, data_dir, "media_files"))
    )
