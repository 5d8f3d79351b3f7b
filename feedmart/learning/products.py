"""Predict a message's primary product from its text or photo, using stored detections as training labels."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, lit, lower, struct, transform

from feedmart.analytics.products import get_primary_products
from feedmart.functions.nulls import all_not_null
from feedmart.functions.text import words
from feedmart.functions.times import timestamp_literal
from feedmart.learning.classifier import FEATURES_TYPE, VoteClassifier
from feedmart.operators.joins import prepare_lookup
from feedmart.sources.media_lake import MediaSource
from feedmart.storage import materialize
from feedmart.vision.images import Decoder, map_images, iter_pixel_chunks
from feedmart.vision.lookup import with_image_paths

# Colours are quantized to the top three bits of each RGB channel. Bins below the minimum pixel share are dropped.
_COLOUR_BINS = 512
_MIN_COLOUR_SHARE = 0.01


class Examples(NamedTuple):
    """Rows with a `message_id` and `date`, plus a feature expression evaluated only for the rows that are used."""

    rows: DataFrame
    features: Column

    def described(self) -> DataFrame:
        """Return the `message_id` and `features` of every example, as input for prediction."""
        return self.rows.select("message_id", self.features.alias("features"))


def build_text_examples(messages: DataFrame) -> Examples:
    """Build examples with binary bag-of-words features from messages that have a date and non-empty text."""
    features = transform(
        array_distinct(words(lower("message"))),
        lambda word: struct(word.alias("feature"), lit(1.0).alias("weight")),
    )
    text_messages = messages.filter(col("message") != "").filter(all_not_null("date"))
    return Examples(
        text_messages.select(col("id").alias("message_id"), "date", "message"), features
    )


def build_photo_examples(
    messages: DataFrame, media: MediaSource, decoder: Decoder | None = None
) -> Examples:
    """Build examples with colour histogram features from media messages whose photo can be decoded."""
    photo_messages = with_image_paths(messages.filter("media"), media.files()).filter(
        all_not_null("photo_path")
    )
    photos = photo_messages.select(
        col("id").alias("message_id"), "date", col("photo_path").alias("path")
    )
    photos = materialize(photos)
    files = media.contents(photos.select("path").distinct())
    histograms = map_images(
        files, lambda: _compute_colour_histogram, FEATURES_TYPE, decoder
    ).filter(col("error").isNull())
    features = histograms.select("path", col("result").alias("features"))
    return Examples(photos.join(prepare_lookup(features), "path"), col("features"))


def _compute_colour_histogram(pixels: np.ndarray) -> list[tuple[str, float]]:
    def count_by_bin(chunk: np.ndarray) -> np.ndarray:
        quantized = (chunk >> 5).astype(np.int32)
        return np.bincount(
            quantized[:, 0] << 6 | quantized[:, 1] << 3 | quantized[:, 2],
            minlength=_COLOUR_BINS,
        )

    shares = sum(map(count_by_bin, iter_pixel_chunks(pixels))) / pixels[..., 0].size
    return [
        (f"{bin_index:03o}", float(shares[bin_index]))
        for bin_index in np.flatnonzero(shares >= _MIN_COLOUR_SHARE)
    ]


def train_and_predict(
    examples: Examples, detections: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on labelled examples dated before `cutoff`, save the model, and predict the examples from `cutoff` on.

    Each prediction includes the `actual` label, which is null if the message is not yet labelled.
    """
    labels = materialize(get_primary_products(detections))
    is_before_cutoff = col("date") < timestamp_literal(cutoff)
    train_df = examples.rows.filter(is_before_cutoff).join(labels, "message_id")
    model = VoteClassifier.train(
        train_df.withColumn("features", examples.features), model_path
    )
    predictions = model.predict(
        Examples(examples.rows.filter(~is_before_cutoff), examples.features).described()
    )
    predictions_with_labels = predictions.join(labels, "message_id", "left")
    return predictions_with_labels.select(
        "message_id", col("label").alias("actual"), "predicted"
    )
