"""Predefined training jobs for a dataset directory. Predictive models are evaluated on a time-based holdout."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.learning import forecast, products, segments
from feedmart.sources.dataset import read_input
from feedmart.sources.media_lake import MediaArchive
from feedmart.storage import new_scratch_path

TRAINING_CUTOFF = datetime(2025, 2, 1, tzinfo=UTC)


def learn_product_from_text(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the primary product of each message dated on or after `cutoff` from its caption."""
    examples = products.build_text_examples(read_input(spark, data_dir, "raw_messages"))
    detections = read_input(spark, data_dir, "raw_detections")
    return products.train_and_predict(
        examples, detections, cutoff, model_path or new_scratch_path(spark, "model")
    )


def learn_product_from_pixels(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the primary product of each message dated on or after `cutoff` from its photo."""
    media = MediaArchive(read_input(spark, data_dir, "media_files"))
    examples = products.build_photo_examples(
        read_input(spark, data_dir, "raw_messages"), media
    )
    detections = read_input(spark, data_dir, "raw_detections")
    return products.train_and_predict(
        examples, detections, cutoff, model_path or new_scratch_path(spark, "model")
    )


def forecast_channel_activity(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 2, 17)
) -> DataFrame:
    """Return each channel's predicted and actual daily message counts for the week starting on `first_day`."""
    return forecast.forecast_week(
        read_input(spark, data_dir, "raw_messages"), first_day
    )


def cluster_channels_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into six segments by the products detected in their images."""
    return segments.segment_channels(
        read_input(spark, data_dir, "raw_messages"),
        read_input(spark, data_dir, "raw_detections"),
    )
