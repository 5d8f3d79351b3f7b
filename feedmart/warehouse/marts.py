"""Build the star schema's dimension and fact tables from the staged messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    dayofmonth,
    explode,
    month,
    rpad,
    sequence,
    trunc,
    year,
)

from feedmart.functions.times import timestamp_literal, utc_day, weekday_from_sunday
from feedmart.operators.joins import broadcast_if_small, join_within_scope
from feedmart.operators.ordering import add_row_numbers

CHANNEL_KEY = ("channel", "chat_id")

# Day and month names are right-padded with spaces to the length of the longest name.
_CALENDAR_NAME_WIDTH = 9


def _with_audit_columns(rows: DataFrame, built_at: datetime | None) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys(("created_at", "updated_at"), timestamp_literal(built_at))
    )


def dim_channels(
    staged: DataFrame, built_at: datetime | None = None, *, grouped: bool = False
) -> DataFrame:
    """Build one row per distinct (`channel`, `chat_id`), including nulls, numbered from 1 in that sort order.

    The surrogate keys shift when a channel is added, so facts must be rebuilt together with the dimension.
    Set `grouped` to skip deduplication when the input already has one row per (`channel`, `chat_id`).
    """
    channel_keys = staged.select(*CHANNEL_KEY)
    channels = add_row_numbers(
        channel_keys if grouped else channel_keys.distinct(), CHANNEL_KEY, "channel_id"
    )
    return _with_audit_columns(channels, built_at)


def dim_dates(staged: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Build one row per UTC day from the first message to the last, including days with no messages.

    Weekdays are numbered from Sunday, while weeks start on Monday.
    """
    day = col("date_id")
    date_range = staged.agg(
        sequence(utc_day(F.min("date")), utc_day(F.max("date"))).alias("days")
    )
    calendar = date_range.select(explode("days").alias("date_id")).select(
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        date_format(day, "yyyyMMdd").cast("int").alias("yyyymmdd"),
        rpad(date_format(day, "EEEE"), _CALENDAR_NAME_WIDTH, " ").alias("day_name"),
        weekday_from_sunday(day).alias("day_of_week"),
        rpad(date_format(day, "MMMM"), _CALENDAR_NAME_WIDTH, " ").alias("month_name"),
        *(
            trunc(day, unit).alias(f"{unit}_start")
            for unit in ("week", "month", "quarter", "year")
        ),
    )
    return _with_audit_columns(calendar, built_at)


def build_channel_lookup(channels: DataFrame) -> DataFrame:
    """Select the channel dimension's surrogate and natural keys for joining to messages."""
    return channels.select("channel_id", *CHANNEL_KEY)


def fct_messages(
    staged: DataFrame,
    channels: DataFrame,
    dates: DataFrame,
    built_at: datetime | None = None,
    id_scope: Sequence[str] = (),
    channel_bytes: int | None = None,
) -> DataFrame:
    """Build one row per staged message. A null `channel`, `chat_id` or `date` results in a null foreign key.

    `channel_bytes` is the size of the `build_channel_lookup` result. If omitted, an extra pass measures it.
    """
    # The date dimension is always small enough to broadcast: 10,000 years of keys take 15 MB.
    date_keys = broadcast(dates.select("date_id"))
    facts = (
        staged.withColumn("message_date", utc_day("date"))
        .join(
            broadcast_if_small(build_channel_lookup(channels), channel_bytes),
            list(CHANNEL_KEY),
            "left",
        )
        .join(date_keys, col("message_date") == col("date_id"), "left")
        .select(
            col("id").alias("message_id"),
            *id_scope,
            "channel_id",
            "date_id",
            "message_text",
            "media",
            "has_url",
            "has_hashtag",
            "has_mention",
            "message_date",
        )
    )
    return _with_audit_columns(facts, built_at)


def fct_image_detections(
    detections: DataFrame,
    message_facts: DataFrame,
    built_at: datetime | None = None,
    id_scope: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build one row per detection with its message's dimension keys. Orphan detections get null keys.

    `carried` lists additional detection columns to pass through to the output.
    """
    join_keys = ["message_id", *id_scope]
    dimension_keys = message_facts.select(*join_keys, "channel_id", "date_id")
    joined = join_within_scope(
        detections, dimension_keys, "message_id", id_scope, "left"
    )
    facts = joined.select(
        *join_keys, "channel_id", "date_id", "object_class", "confidence", *carried
    )
    return _with_audit_columns(facts, built_at)
