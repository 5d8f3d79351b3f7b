"""Run object detection on the images of stored messages and append the results to the raw detections table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from feedmart.frames import create_empty_df
from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import timestamp_literal
from feedmart.operators.joins import join_within_scope, prepare_lookup
from feedmart.plans.failures import log_failed_images
from feedmart.sources.media_lake import MediaSource
from feedmart.sources.store import Store
from feedmart.sources.tables import VersionedTable
from feedmart.storage import materialize, materialize_with_metrics
from feedmart.vision.boxes import NmsConfig, add_class_labels, non_max_suppression
from feedmart.vision.detectors import Detector, explode_detections
from feedmart.vision.lookup import (
    labelled_messages,
    locate_images,
    get_pending_messages,
)

ATTEMPTS_SCHEMA = "message_id bigint, attempts int, status string, image_path string, detections bigint"

_OUTCOMES_SCHEMA = (
    "message_id bigint, channel string, object_class string, confidence double, image_path string, status string, "
    "error string"
)
_UNSUCCESSFUL_STATUSES = ("not_found", "error", "empty")

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentResult:
    """Detection outcomes, newly inserted rows and run metrics. `counts` includes `offered` and `inserted`."""

    outcomes: DataFrame
    inserted: DataFrame
    counts: dict[str, int]


def attempt_log_table(store: Store) -> VersionedTable:
    """Return the table that tracks each message's detection attempt count and latest outcome."""
    return store.versioned_table(
        "image_attempts", store.scoped(ATTEMPTS_SCHEMA), _message_key(store)
    )


def _message_key(store: Store) -> list[str]:
    return ["message_id", *store.id_scope]


def _read_pending_messages(store: Store) -> DataFrame:
    return get_pending_messages(
        store.raw_messages.read(), store.raw_detections.read(), store.id_scope
    )


def enrich_images(
    store: Store,
    media: MediaSource,
    detector: Detector,
    detected_at: datetime | None = None,
    run_date: date | None = None,
) -> EnrichmentResult:
    """Run a detector on the image of every media message that has no detections yet.

    The outcomes contain one row per detection with status `ok`. Every other message gets one row with status
    `not_found`, `error` or `empty` and remains pending. `not_found` and `error` are logged to `media_failures`
    under `run_date`, which defaults to today. An image shared by several messages is processed once. The media
    lake is not accessed if nothing is pending.
    """
    outcomes_df, counts = _label_images(
        _read_pending_messages(store), store, media, detector, run_date
    )
    return _store_detections(outcomes_df, counts, store, detected_at)


def enrich_with_log(
    store: Store,
    media: MediaSource,
    detector: Detector,
    detected_at: datetime | None = None,
    run_date: date | None = None,
) -> EnrichmentResult:
    """Like `enrich_images`, but log each attempt and skip messages whose last attempt detected no objects."""
    attempt_log = attempt_log_table(store)
    key_cols = _message_key(store)
    previous_df = attempt_log.read()
    known_empty_df = previous_df.filter(col("status") == "empty")
    candidates_df = join_within_scope(
        _read_pending_messages(store),
        known_empty_df,
        "message_id",
        store.id_scope,
        "left_anti",
    )
    outcomes_df, counts = _label_images(candidates_df, store, media, detector, run_date)

    attempts_df = outcomes_df.groupBy(*key_cols, "status", "image_path").agg(
        count("object_class").alias("detections")
    )
    updates_df = join_within_scope(
        attempts_df,
        previous_df.select(*key_cols, "attempts"),
        "message_id",
        store.id_scope,
        "left",
    )
    # Upsert the log first: if the job fails between the two writes, the message stays pending and is retried.
    attempt_log.merge(updates_df.withColumn("attempts", zeroifnull("attempts") + 1))
    return _store_detections(outcomes_df, counts, store, detected_at)


def relabel_images(
    store: Store,
    media: MediaSource,
    detector: Detector,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Rerun detection on labelled messages, replace their detections and summarize the changes per class.

    Messages with a missing or corrupt image keep their existing detections. The table is replaced atomically, so
    an interruption leaves either all old or all new detections. `kept`, `lost` and `gained` count relabelled messages.
    """
    key_cols = _message_key(store)
    existing_df = store.raw_detections.read()
    outcomes_df, _ = _label_images(
        labelled_messages(store.raw_messages.read(), existing_df, store.id_scope),
        store,
        media,
        detector,
    )
    relabelled_keys_df = prepare_lookup(
        outcomes_df.filter(col("status").isin("ok", "empty"))
        .select(*key_cols)
        .distinct()
    )
    new_df = (
        outcomes_df.filter(all_not_null("object_class"))
        .select(*key_cols, "object_class", "confidence")
        .distinct()
    )
    replaced_df, retained_df = (
        join_within_scope(
            existing_df, relabelled_keys_df, "message_id", store.id_scope, how
        )
        for how in ("semi", "anti")
    )
    store.replace_detections(
        retained_df.unionByName(
            new_df.withColumn("detected_at", timestamp_literal(detected_at))
        )
    )

    def compare_counts(
        before_df: DataFrame, after_df: DataFrame, *group_cols: str
    ) -> DataFrame:
        combined_df = before_df.select(*group_cols, lit(True).alias("is_old")).union(
            after_df.select(*group_cols, lit(False))
        )
        count_aggs = count_if("is_old").alias("rows_before"), count_if(
            ~col("is_old")
        ).alias("rows_after")
        return combined_df.groupBy(*group_cols).agg(*count_aggs)

    in_before = col("rows_before") > 0
    in_after = col("rows_after") > 0
    change_conditions = {
        "kept": in_before & in_after,
        "lost": in_before & ~in_after,
        "gained": ~in_before & in_after,
    }
    grouped_by_class = compare_counts(
        replaced_df, new_df, *key_cols, "object_class"
    ).groupBy("object_class")
    changes_df = grouped_by_class.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        )
    )
    return (
        compare_counts(existing_df, store.raw_detections.read(), "object_class")
        .join(changes_df, "object_class", "left")
        .fillna(0)
    )


def append_boxes(
    store: Store,
    boxes_df: DataFrame,
    classes_df: DataFrame,
    nms_config: NmsConfig = NmsConfig(),
    detected_at: datetime | None = None,
) -> EnrichmentResult:
    """Apply non-max suppression to boxes from an external model, add class labels and append new detections.

    Boxes whose class is not in `classes_df` are not stored as detections. They are counted as `unknown_class`,
    and those from the latest run are written to the `unknown_class_boxes` table.
    """
    is_unknown = col("object_class").isNull()
    labelled_df = add_class_labels(
        non_max_suppression(boxes_df, _message_key(store), nms_config), classes_df
    )
    outcomes_df, counts = materialize_with_metrics(
        labelled_df, offered=count_if(~is_unknown), unknown_class=count_if(is_unknown)
    )
    store.publish(
        "unknown_class_boxes", outcomes_df.filter(is_unknown).drop("object_class")
    )
    return _store_detections(outcomes_df, counts, store, detected_at)


def _label_images(
    messages_df: DataFrame,
    store: Store,
    media: MediaSource,
    detector: Detector,
    run_date: date | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    messages_df, input_counts = materialize_with_metrics(
        messages_df, messages=count("*")
    )
    if not input_counts["messages"]:
        return create_empty_df(store.spark, _OUTCOMES_SCHEMA), dict.fromkeys(
            ("offered", *_UNSUCCESSFUL_STATUSES), 0
        )
    message_images_df = materialize(
        locate_images(messages_df, media.files_near(messages_df)).drop(
            "time_token", "found_by"
        )
    )
    paths_df = (
        message_images_df.select(col("image_path").alias("path"))
        .filter(all_not_null("path"))
        .distinct()
    )
    labels_df = explode_detections(detector.detect(media.contents(paths_df)))
    outcomes_df, counts = materialize_with_metrics(
        message_images_df.join(
            prepare_lookup(labels_df), col("image_path") == col("path"), "left"
        )
        .fillna("not_found", "status")
        .select(StructType.fromDDL(_OUTCOMES_SCHEMA).names),
        offered=count("object_class"),
        **{
            status: count_if(col("status") == status)
            for status in _UNSUCCESSFUL_STATUSES
        },
    )
    if counts["not_found"] or counts["error"]:
        log_failed_images(store, outcomes_df, run_date or datetime.now(UTC).date())
    return outcomes_df, counts


def _store_detections(
    outcomes_df: DataFrame,
    counts: dict[str, int],
    store: Store,
    detected_at: datetime | None,
) -> EnrichmentResult:
    """Append detections that are not already stored, creating the table if it does not exist.

    A message is no longer pending once any of its detections is stored, so all of them are written together.
    """
    key_cols = [*_message_key(store), "object_class", "confidence"]
    detections_df = (
        outcomes_df.filter(all_not_null("object_class")).select(*key_cols).distinct()
    )
    timestamped_df = detections_df.withColumn(
        "detected_at", timestamp_literal(detected_at)
    )
    append_result = store.raw_detections.append_absent(
        timestamped_df, key_cols, lambda df: df.repartition("message_id")
    )
    counts = {**counts, "inserted": append_result.row_count}
    _logger.info("stored detections in %s: %s", store.raw_detections.path, counts)
    return EnrichmentResult(outcomes_df, append_result.rows, counts)
