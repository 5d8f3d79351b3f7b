"""The warehouse's 24 data quality assertions, and a report of the records that violate them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from feedmart.functions.nulls import all_not_null
from feedmart.operators.checks import (
    Check,
    RelationshipCheck,
    RowCheck,
    UniqueCheck,
    not_null,
)
from feedmart.warehouse.staging import REQUIRED_COLUMNS, lacks_text_and_media

NOT_NULL_COLUMNS = {
    "stg_messages": ("id", "chat_id", "channel", "date"),
    "dim_channels": ("channel_id", "channel", "chat_id"),
    "dim_dates": ("date_id",),
    "fct_messages": ("message_id",),
    "fct_image_detections": (
        "message_id",
        "channel_id",
        "date_id",
        "object_class",
        "confidence",
    ),
}
UNIQUE_COLUMNS = {
    "dim_channels": ("channel_id", "chat_id"),
    "dim_dates": ("date_id",),
    "fct_messages": ("message_id",),
}
FOREIGN_KEYS = {
    "fct_messages": {"channel_id": "dim_channels", "date_id": "dim_dates"},
    "fct_image_detections": {
        "message_id": "fct_messages",
        "channel_id": "dim_channels",
        "date_id": "dim_dates",
    },
}


def build_model_assertions(
    model: str, models: Mapping[str, DataFrame], id_scope: Sequence[str] = ()
) -> list[Check]:
    """Build the checks for one model. `models` must include every model that its foreign keys reference."""

    def get_scope_columns(column: str) -> Sequence[str]:
        return id_scope if column == "message_id" else ()

    checks: list[Check] = [not_null(column) for column in NOT_NULL_COLUMNS[model]]
    checks += [
        UniqueCheck(column, get_scope_columns(column))
        for column in UNIQUE_COLUMNS.get(model, ())
    ]
    for column, parent in FOREIGN_KEYS.get(model, {}).items():
        checks.append(
            RelationshipCheck(column, models[parent], get_scope_columns(column))
        )
    if model == "stg_messages":
        checks.append(
            RowCheck(
                "text_or_media", "message_text", lacks_text_and_media("message_text")
            )
        )
    return checks


def get_dimension_keys(model: str) -> list[str]:
    """Return the model's foreign keys that reference a dimension table."""
    return [
        column
        for column, parent in FOREIGN_KEYS.get(model, {}).items()
        if parent.startswith("dim_")
    ]


def find_assertion_violations(staged: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the messages, chats and detections that violate assertions, one row per `problem` and `subject_id`.

    `row_count` is 1 for a message, the number of distinct channel names for a chat, and the number of
    detections referencing the message id for a detection problem.
    """
    detection_counts = detections.groupBy("message_id").agg(
        count("*").alias("detections")
    )
    is_staged = col("id").isNotNull()
    detection_count = col("detections")
    row_counts = {
        **{
            f"null_{column}": when(is_staged & col(column).isNull(), 1)
            for column in REQUIRED_COLUMNS
        },
        "orphan_detection": when(~is_staged, detection_count),
        "detection_without_channel": when(
            col("channel").isNull() | col("chat_id").isNull(), detection_count
        ),
        "detection_without_date": when(col("date").isNull(), detection_count),
    }
    message_violations = (
        staged.join(detection_counts, col("id") == col("message_id"), "full")
        .withColumns({"subject_id": coalesce("id", "message_id"), **row_counts})
        .unpivot("subject_id", list(row_counts), "problem", "row_count")
        .filter(all_not_null("row_count"))
    )
    chat_violations = (
        staged.filter(all_not_null("chat_id"))
        .select("chat_id", "channel")
        .distinct()
        .groupBy(
            lit("repeated_chat_id").alias("problem"), col("chat_id").alias("subject_id")
        )
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    return chat_violations.unionByName(message_violations)
