"""The three client reports. They read the raw tables, so they include messages that staging filters out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    lit,
    lower,
    when,
)

from feedmart.functions.nulls import all_not_null
from feedmart.functions.patterns import matches_keyword
from feedmart.functions.times import utc_midnight
from feedmart.operators.ranking import top_n

# Inclusive bounds and defaults for request parameters.
LIMIT_BOUNDS = (1, 100)
KEYWORD_LENGTH_BOUNDS = (2, 100)
DEFAULT_PRODUCT_LIMIT = 10
DEFAULT_SEARCH_LIMIT = 20

ACTIVITY_GRAINS = ("day", "timestamp")


class ChannelNotFoundError(LookupError):
    """Raised when no stored message has the requested channel name."""


def _check_bounds(label: str, value: int, bounds: tuple[int, int]) -> None:
    if not bounds[0] <= value <= bounds[1]:
        raise ValueError(
            f"{label} must be from {bounds[0]} to {bounds[1]}, not {value}"
        )


def top_products(
    detections: DataFrame, limit: int = DEFAULT_PRODUCT_LIMIT
) -> DataFrame:
    """Return the most frequently detected object classes, regardless of confidence. Ties are broken by name."""
    _check_bounds("the limit", limit, LIMIT_BOUNDS)
    counts = detections.groupBy(col("object_class").alias("product")).agg(
        count("*").alias("mentions")
    )
    return top_n(counts, [desc("mentions"), "product"], limit)


def filter_channel_messages(
    messages: DataFrame, channel: str, must_exist: bool = False
) -> DataFrame:
    """Filter messages by exact channel name. With `must_exist`, raise ChannelNotFoundError if there are none."""
    channel_messages = messages.filter(col("channel") == channel)
    if must_exist and channel_messages.isEmpty():
        raise ChannelNotFoundError(f"channel {channel!r} has no messages")
    return channel_messages


def activity_bucket(grain: str) -> Column:
    """Return the activity report's grouping expression for the given time grain."""
    if grain not in ACTIVITY_GRAINS:
        raise ValueError(f"the grain must be one of {ACTIVITY_GRAINS}, not {grain!r}")
    return utc_midnight("date") if grain == "day" else col("date")


def channel_activity(
    messages: DataFrame, channel: str, grain: str = "day", must_exist: bool = False
) -> DataFrame:
    """Count a channel's messages per UTC day, oldest first with null dates last. Days without messages are omitted.

    With the grain 'timestamp' there is one row per distinct posting time, labelled with its day.
    An unknown channel returns no rows, or raises ChannelNotFoundError if `must_exist` is set.
    """
    bucket = activity_bucket(grain)
    channel_messages = filter_channel_messages(messages, channel, must_exist)
    counts = channel_messages.groupBy(bucket.alias("date")).agg(
        count("*").alias("messages")
    )
    return counts.withColumn("date", utc_midnight("date")).orderBy(
        asc_nulls_last("date")
    )


def to_search_results(messages: DataFrame) -> DataFrame:
    """Project raw messages to the search result schema."""
    return messages.select(
        col("id").alias("message_id"), "channel", col("message").alias("text"), "date"
    )


def search_order() -> list[Column]:
    """Return the sort order for search results: date descending with nulls first, then message id descending."""
    return [desc_nulls_first("date"), desc("message_id")]


def search_messages(
    messages: DataFrame,
    keyword: str,
    limit: int = DEFAULT_SEARCH_LIMIT,
    literal: bool = False,
) -> DataFrame:
    """Return the latest messages across all channels that contain the keyword, ignoring case.

    Unless `literal` is set, % matches any sequence of characters, _ matches one character and a backslash escapes.
    """
    _check_bounds("the keyword's length", len(keyword), KEYWORD_LENGTH_BOUNDS)
    _check_bounds("the limit", limit, LIMIT_BOUNDS)
    matches = to_search_results(messages).filter(
        matches_keyword(col("text"), keyword, literal)
    )
    return top_n(matches, search_order(), limit)


def export_matches(messages: DataFrame, *phrases: str) -> DataFrame:
    """Match a small set of literal phrases in a single scan, returning one row per message and matching `phrase`."""
    lowercased = to_search_results(messages).withColumn("lowered", lower("text"))
    match_exprs = [
        when(col("lowered").contains(lower(lit(p))), p) for p in dict.fromkeys(phrases)
    ]
    matches = lowercased.select(explode(array(*match_exprs)).alias("phrase"), "*")
    return matches.filter(all_not_null("phrase")).drop("lowered")
