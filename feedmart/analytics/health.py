"""Data quality checks for completeness and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    try_subtract,
    unix_micros,
    when,
)

from feedmart.analytics.activity import with_detection_counts
from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    utc_day,
    utc_month,
)
from feedmart.operators.ordering import OrderedGroups


def find_id_collisions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find message ids used by multiple chats. A table keyed by id alone retains only one of the messages."""
    feed_ids = feed.select("id", col("chat.id").alias("chat_id"))
    stored_ids = messages.select(
        "id", "chat_id", col("chat_id").alias("stored_chat_id")
    )
    return (
        feed_ids.unionByName(stored_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            count_distinct("chat_id").alias("chats"),
            F.max("stored_chat_id").alias("stored_chat_id"),
            F.min("chat_id").alias("lowest_chat_id"),
            F.max("chat_id").alias("highest_chat_id"),
        )
        .filter(col("chats") > 1)
    )


def find_missing_id_ranges(messages: DataFrame) -> DataFrame:
    """Return one row per gap in each chat's id sequence, with the dates of the messages before and after it."""
    message_ids = messages.select("chat_id", "id", "date").filter(
        all_not_null("chat_id")
    )
    ids_with_next = (
        OrderedGroups.of(message_ids, ["chat_id"], ["id"])
        .with_next("next", ["id", "date"])
        .rows
    )
    last_missing = col("next.id") - 1
    return ids_with_next.filter(last_missing > col("id")).select(
        "chat_id",
        (col("id") + 1).alias("first_missing"),
        last_missing.alias("last_missing"),
        try_subtract(last_missing, "id").alias("missing_ids"),
        col("date").alias("date_before"),
        col("next.date").alias("date_after"),
    )


def compute_freshness(messages: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Compute each channel's ingestion delay and how many days its last load lags the latest load overall.

    The median delay is exact. Spark's built-in `median` would buffer all of a channel's delays in one task, so
    it is derived from a histogram of delays, using the cumulative counts before and after each value.
    """
    delay, count = col("delay"), col("messages")
    delay_counts = (
        messages.withColumn("delay", unix_micros("loaded_at") - unix_micros("date"))
        .groupBy("channel", "delay")
        .agg(
            F.count("*").alias("messages"),
            F.max("date").alias("date"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    ordered = OrderedGroups.of(delay_counts, ["channel"], ["delay"])
    latest_load = ordered.rows.agg(F.max("loaded_at")).scalar()
    non_null_count = when(delay.isNotNull(), count).otherwise(0)
    median_candidate = when(F.abs(col("shorter") - col("longer")) <= count, delay)
    is_late = delay > late_after_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    summary = (
        ordered.with_sums(non_null_count, before="shorter", after="longer")
        .rows.groupBy("channel")
        .agg(
            F.sum(count).alias("messages"),
            F.max("date").alias("last_posted_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.sum(when(is_late, count).otherwise(0)).alias("late_messages"),
            (
                (F.min(median_candidate) + F.max(median_candidate))
                / (2 * MICROS_PER_SECOND)
            ).alias("median_delay_seconds"),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )
    days_behind = datediff(utc_day(latest_load), utc_day("last_loaded_at")).alias(
        "days_behind"
    )
    delay_cols = ("late_messages", "median_delay_seconds", "max_delay_seconds")
    return summary.select(
        "channel",
        "messages",
        "last_posted_at",
        "last_loaded_at",
        days_behind,
        *delay_cols,
    )


def compute_enrichment_coverage(
    messages: DataFrame, detections: DataFrame
) -> DataFrame:
    """Count labelled and pending media messages per channel and UTC month."""
    return (
        with_detection_counts(messages.filter("media"), detections)
        .groupBy("channel", utc_month("date").alias("month_start"))
        .agg(
            F.count("*").alias("media_messages"),
            count_if(col("detections") > 0).alias("labelled"),
            count_if(col("detections") == 0).alias("pending"),
            F.sum("detections").alias("detections"),
            F.max("detections").alias("most_detections"),
        )
        .withColumn("coverage", col("labelled") / col("media_messages"))
    )
