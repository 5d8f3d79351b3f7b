"""Channel posting activity and content metrics.

Messages are pre-aggregated by channel and day or hour before window functions are applied, so window
partition size is bounded by the number of time buckets, even for the busiest channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    first,
    inline,
    length,
    lit,
    min_by,
    nullifzero,
    row_number,
    sqrt,
    struct,
    trunc,
    unix_date,
    when,
)

from feedmart.functions.nulls import all_not_null
from feedmart.functions.times import (
    utc_day,
    utc_hour,
    utc_month,
    weekday_from_sunday,
    truncate_to_second,
)
from feedmart.operators.series import fill_missing_dates
from feedmart.warehouse.staging import stage_messages

_CALENDAR_GRAINS = ("month", "quarter", "year")


def count_daily_messages(messages: DataFrame) -> DataFrame:
    """Count `messages` per `channel` and UTC `activity_day`, excluding rows with a null channel or date."""
    return (
        messages.filter(all_not_null("channel", "date"))
        .groupBy("channel", utc_day("date").alias("activity_day"))
        .agg(F.count("*").alias("messages"))
    )


def with_detection_counts(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Add a `detections` column with each message's detection count."""
    counts = detections.groupBy(col("message_id").alias("id")).agg(
        F.count("*").alias("detections")
    )
    return messages.join(counts, "id", "left").fillna(0, "detections")


def compute_activity_trend(messages: DataFrame) -> DataFrame:
    """Compute each channel's gap-filled daily counts, with a 7-day moving average and a running total."""
    daily_counts = fill_missing_dates(
        count_daily_messages(messages), ["channel"], "activity_day", ["messages"]
    )
    day_window = Window.partitionBy("channel").orderBy("activity_day")
    return daily_counts.withColumns(
        {
            "average_7d": avg("messages").over(day_window.rowsBetween(-6, 0)),
            "running_total": F.sum("messages").over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def detect_activity_spikes(
    messages: DataFrame,
    baseline_days: int = 28,
    num_stddevs: int = 3,
    min_messages: int = 5,
) -> DataFrame:
    """Find days when a channel's message count is more than `num_stddevs` standard deviations above baseline.

    The baseline covers the preceding `baseline_days`, with inactive days counted as 0; a channel is evaluated
    only once it has that much history. Integer arithmetic ensures a day exactly on the threshold is never a spike.
    """
    day = unix_date("activity_day")
    day_window = Window.partitionBy("channel").orderBy(day)
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    count = col("messages").cast("decimal(18, 0)")
    total = col("total")
    sum_squares = col("squares")
    # The deviation from the mean is scaled by baseline_days, and the variance by baseline_days squared.
    scaled_deviation = count * baseline_days - total
    scaled_variance = sum_squares * baseline_days - total * total
    return (
        count_daily_messages(messages)
        .withColumns(
            {
                "age": day - first(day).over(day_window),
                "total": coalesce(F.sum(count).over(baseline_window), lit(0)),
                "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
            }
        )
        .filter((col("age") >= baseline_days) & (count >= min_messages))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * num_stddevs**2)
        )
        .select(
            "channel",
            "activity_day",
            "messages",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance.cast("double")) / baseline_days).alias(
                "baseline_stddev"
            ),
        )
    )


def build_calendar_rollup(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Roll up dated staged messages, distinct channels and detections by month, quarter, year and grand total."""
    metric_cols = ("messages", "media_messages", "detections")
    monthly = (
        with_detection_counts(
            stage_messages(messages).filter(all_not_null("date")), detections
        )
        .groupBy(utc_month("date").alias("month"), "channel")
        .agg(
            F.count("*").alias("messages"),
            count_if("media").alias("media_messages"),
            F.sum("detections").alias("detections"),
        )
    )
    periods = [
        _period_struct(grain, trunc("month", grain)) for grain in _CALENDAR_GRAINS
    ]
    total_period = _period_struct("total", lit(None).cast("date"))
    per_period = monthly.select(
        inline(array(*periods, total_period)), "channel", *metric_cols
    )
    # Emit the grand total row even when the input is empty.
    default_total = messages.sparkSession.range(1).select(inline(array(total_period)))
    return (
        per_period.unionByName(default_total, allowMissingColumns=True)
        .fillna(0, metric_cols)
        .groupBy("grain", "period_start")
        .agg(*_sum_columns(metric_cols), count_distinct("channel").alias("channels"))
        .select(
            "grain",
            "period_start",
            "messages",
            "media_messages",
            "channels",
            "detections",
        )
    )


def _period_struct(grain: str, start: Column) -> Column:
    return struct(lit(grain).alias("grain"), start.alias("period_start"))


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def compute_posting_time_profile(messages: DataFrame) -> DataFrame:
    """Count each channel's staged messages by UTC weekday and hour, with each bucket's share and one peak flagged."""
    hourly_counts = (
        stage_messages(messages)
        .filter(all_not_null("channel", "date"))
        .groupBy(
            "channel",
            weekday_from_sunday(utc_day("date")).alias("day_of_week"),
            utc_hour("date").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("messages"))
    )
    channel_window = Window.partitionBy("channel")
    rank_window = channel_window.orderBy(desc("messages"), "day_of_week", "hour_of_day")
    return hourly_counts.withColumns(
        {
            "share": col("messages") / F.sum("messages").over(channel_window),
            "is_peak": row_number().over(rank_window) == 1,
        }
    )


def compute_content_mix(messages: DataFrame) -> DataFrame:
    """Compute each channel's share of staged messages with media, links, hashtags and mentions, and sender count."""
    flags = {
        "media": "media",
        "url": "has_url",
        "hashtag": "has_hashtag",
        "mention": "has_mention",
    }
    return (
        stage_messages(messages)
        .groupBy("channel")
        .agg(
            F.count("*").alias("messages"),
            *(
                (count_if(flag) / F.count("*")).alias(f"{kind}_share")
                for kind, flag in flags.items()
            ),
            avg(nullifzero(length("message_text"))).alias("mean_text_length"),
            count_distinct("from_id").alias("senders"),
        )
    )


def group_albums(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Group media messages posted to a channel in the same second into albums, with caption and detection counts.

    All messages in an album are labelled from the same photo, so `detections` overcounts the objects shown
    while `distinct_detections` does not.
    """
    album_keys = ["channel", "posted_at"]
    media = (
        messages.filter("media")
        .filter(all_not_null("channel", "date"))
        .withColumn("posted_at", truncate_to_second("date"))
    )
    grouped = media.groupBy(*album_keys).agg(
        F.count("*").alias("messages"),
        F.min("id").alias("first_message_id"),
        min_by("message", when(col("message") != "", col("id"))).alias("caption"),
    )
    detection_counts = (
        detections.join(media.select("id", *album_keys), col("message_id") == col("id"))
        .groupBy(*album_keys)
        .agg(
            F.count("*").alias("detections"),
            count_distinct("object_class", "confidence").alias("distinct_detections"),
        )
    )
    return (
        grouped.filter(col("messages") > 1)
        .join(detection_counts, album_keys, "left")
        .fillna(0, ["detections", "distinct_detections"])
    )
