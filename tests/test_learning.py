"""Tests for the ML models, evaluated on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import substring

from feedmart.analytics.products import get_primary_products
from feedmart.learning import queries
from feedmart.learning.classifier import VoteClassifier
from feedmart.learning.forecast import forecast_week
from feedmart.learning.products import build_text_examples, train_and_predict
from feedmart.learning.segments import segment_channels
from feedmart.vision.queries import decode_images
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    detection,
    message,
    sorted_tuples,
    table,
    collect_tuples,
    values,
)

TRAIN_CUTOFF = at("2025-02-01")
LABELLED_TEXTS_SQL = """
    SELECT id, first(object_class ORDER BY confidence DESC, object_class) AS label, date < '2025-02-01' AS is_early
    FROM raw_messages LEFT JOIN raw_detections ON message_id = id
    WHERE message <> '' AND date IS NOT NULL GROUP BY ALL
"""
LATE_PHOTOS_SQL = """
    SELECT id, first(object_class ORDER BY confidence DESC, object_class) AS label, min(path)
    FROM raw_messages
    JOIN media_files ON path[11:] = '/' || channel || strftime(date, '/photo_%Y-%m-%d_%H-%M-%S.jpg')
    LEFT JOIN raw_detections ON message_id = id
    WHERE media AND date >= '2025-02-01' GROUP BY id
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root):
    return str(data_root / request.param)


def accuracy(predictions):
    return np.mean(
        [
            actual == predicted
            for _, actual, predicted in predictions
            if actual is not None
        ]
    )


@pytest.mark.parametrize(("size", "gain"), [("sf0.01", 1.3), ("sf0.1", 2.5)])
def test_text_classifier_beats_majority_class_baseline(spark, data_root, size, gain):
    dataset_dir = str(data_root / size)
    labelled_texts = connect_duckdb(dataset_dir).sql(LABELLED_TEXTS_SQL).fetchall()
    train_labels = [
        label for _, label, is_train in labelled_texts if is_train and label
    ]
    majority_class = max(set(train_labels), key=train_labels.count)
    predictions = collect_tuples(queries.learn_product_from_text(spark, dataset_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [row[:2] for row in labelled_texts if not row[2]],
    )
    assert accuracy(predictions) >= gain * accuracy(
        [(id, actual, majority_class) for id, actual, _ in predictions]
    )


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.2), ("sf0.1", 0.5)])
def test_image_classifier_meets_minimum_accuracy(spark, data_root, size, least):
    dataset_dir = str(data_root / size)
    decodable_paths = set(
        values(decode_images(spark, dataset_dir).where("status = 'ok'"), "path")
    )
    expected = [
        (id, label)
        for id, label, path in connect_duckdb(dataset_dir)
        .sql(LATE_PHOTOS_SQL)
        .fetchall()
        if path in decodable_paths
    ]
    predictions = collect_tuples(queries.learn_product_from_pixels(spark, dataset_dir))
    assert_same_rows([row[:2] for row in predictions], expected)
    assert accuracy(predictions) >= least


def test_primary_product_has_highest_confidence(spark):
    nan = float("nan")
    rows = [
        detection(1, "a", nan),
        detection(1, "c", -1.0),
        detection(1, "b", -1.0),
        detection(2, "z", nan),
    ]
    assert sorted_tuples(
        get_primary_products(table(spark, "raw_detections", rows))
    ) == [(1, "b"), (2, "z")]


def test_saved_model_has_no_label_leakage_and_falls_back_to_majority_class(
    spark, tmp_path
):
    train_texts = ["fresh TEA", "fresh tea today", "novel", "a novel", "novel, fresh"]
    test_texts = ["Tea!", "Tea!", "unheard of", "42", "fresh ink"]
    messages = [message(id, message=text) for id, text in enumerate(train_texts)]
    messages += [
        message(id, message=text, date=TRAIN_CUTOFF)
        for id, text in enumerate(test_texts, 10)
    ]
    labels = {0: "cup", 1: "cup", 2: "book", 3: "book", 4: "book", 12: "pen", 14: "pen"}
    detections_df = table(
        spark, "raw_detections", [detection(*item) for item in labels.items()]
    )
    examples = build_text_examples(table(spark, "raw_messages", messages))
    expected = [
        (10, None, "cup"),
        (11, None, "cup"),
        (12, "pen", "book"),
        (13, None, "book"),
        (14, "pen", "cup"),
    ]
    assert (
        sorted_tuples(
            train_and_predict(examples, detections_df, TRAIN_CUTOFF, str(tmp_path))
        )
        == expected
    )
    reloaded_predictions_df = (
        VoteClassifier.load(spark, str(tmp_path))
        .predict(examples.described())
        .where("message_id >= 10")
    )
    assert sorted_tuples(reloaded_predictions_df, "message_id", "predicted") == [
        (id, predicted) for id, _, predicted in expected
    ]


def test_prediction_is_null_without_training_labels(spark, tmp_path):
    examples = build_text_examples(
        table(spark, "raw_messages", [message(1), message(2, date=TRAIN_CUTOFF)])
    )
    detections_df = table(spark, "raw_detections", [detection(2)])
    assert collect_tuples(
        train_and_predict(examples, detections_df, TRAIN_CUTOFF, str(tmp_path))
    ) == [(2, "cup", None)]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_counts_sql = "SELECT (channel, date::DATE), count(*) FROM raw_messages WHERE channel IS NOT NULL GROUP BY 1"
    counts = dict(connect_duckdb(sample_dir).sql(daily_counts_sql).fetchall())
    forecast = collect_tuples(queries.forecast_channel_activity(spark, sample_dir))
    forecast_dates = [date(2025, 2, 17) + timedelta(days=offset) for offset in range(7)]
    known_channels = {
        channel for channel, day in counts if day and day < forecast_dates[0]
    }
    assert_same_rows(
        [row[:3] for row in forecast],
        [(c, d, counts.get((c, d), 0)) for c in known_channels for d in forecast_dates],
    )
    actual, predicted, last_week = np.log1p(
        [
            (y_true, y_pred, counts.get((channel, day - timedelta(days=7)), 0))
            for channel, day, y_true, y_pred in forecast
        ]
    ).T
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 0.85 * ((last_week - actual) ** 2).sum()


@pytest.mark.parametrize("days", [1, 3, 20])
def test_constant_history_gives_constant_forecast_regardless_of_future_data(
    spark, days
):
    history = [
        message(0, date=TRAIN_CUTOFF - timedelta(days=lag))
        for lag in range(1, days + 1)
    ] * 4
    future = [
        message(0, date=TRAIN_CUTOFF),
        message(0, date=TRAIN_CUTOFF, channel="newcomer"),
    ] * 50
    forecast = sorted_tuples(
        forecast_week(
            table(spark, "raw_messages", history + future), TRAIN_CUTOFF.date()
        )
    )
    assert [row[2] for row in forecast] == [50, 0, 0, 0, 0, 0, 0]
    assert [row[3] for row in forecast] == pytest.approx([4] * 7)


def test_clusters_are_compact_and_channels_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    detections_pdf = (
        connect_duckdb(sample_dir)
        .sql(
            "SELECT DISTINCT channel, id, object_class FROM raw_messages JOIN raw_detections ON message_id = id"
        )
        .df()
    )
    labelled_counts = detections_pdf.groupby("channel")["id"].nunique()
    result_pdf = (
        queries.cluster_channels_by_products(spark, sample_dir)
        .toPandas()
        .set_index("channel")
    )
    assert (
        result_pdf["labelled_messages"].to_dict()
        == labelled_counts[labelled_counts >= 5].to_dict()
    )
    counts = (
        detections_pdf.groupby(["channel", "object_class"])
        .size()
        .unstack(fill_value=0)
        .loc[result_pdf.index]
        .to_numpy()
    )
    profiles = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    segments = result_pdf["segment"].to_numpy()
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("profiles", [1, 3, 6])
def test_one_segment_per_distinct_profile_when_profiles_are_few(spark, profiles):
    posts = [
        (f"{profile_id}-{scale}", label)
        for profile_id in range(profiles)
        for scale in (1, 3)
        for label in (
            ["cup"] * 40 + ["book"] * profile_id if profile_id else ["pen"] * 5
        )
        * scale
    ]
    messages_df = table(
        spark,
        "raw_messages",
        [message(id, channel=post[0]) for id, post in enumerate(posts)],
    )
    detections_df = table(
        spark,
        "raw_detections",
        [detection(id, post[1]) for id, post in enumerate(posts)],
    )
    segment_profiles_df = (
        segment_channels(messages_df, detections_df)
        .select("segment", substring("channel", 1, 1))
        .distinct()
    )
    assert [segment for segment, _ in sorted_tuples(segment_profiles_df)] == list(
        range(profiles)
    )


def test_clustering_handles_high_product_cardinality(spark):
    messages_df = table(
        spark,
        "raw_messages",
        [message(id, channel=str(id % 3)) for id in range(10_001)],
    )
    detections_df = table(
        spark,
        "raw_detections",
        [detection(id, f"product {id}") for id in range(10_001)],
    )
    assert values(segment_channels(messages_df, detections_df), "segment") == [0, 1, 2]
