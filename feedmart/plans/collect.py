"""Ingest the collector's feed into the message lake and the media lake."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmart.functions.times import timestamp_literal
from feedmart.plans.failures import log_failed_downloads
from feedmart.sources.feed import (
    MESSAGE_CAP,
    daily_snapshots,
    flatten_messages,
    last_visits,
    split_full_snapshots,
)
from feedmart.sources.media_lake import MediaLake
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store

FULL_VISITS_SCHEMA = (
    "scrape_date date, channel string, id bigint, date timestamp, message string, "
    "from_id bigint, chat_id bigint, media boolean"
)

_JSON_LINES_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def filter_visits_by_day(feed_df: DataFrame, day: date) -> DataFrame:
    """Filter visits to one UTC day, using a range on `scraped_at` to allow predicate pushdown."""
    start = datetime.combine(day, time(), UTC)
    scraped_at = col("scraped_at")
    return feed_df.filter(
        (scraped_at >= timestamp_literal(start))
        & (scraped_at < timestamp_literal(start + timedelta(days=1)))
    )


def collect_messages(
    feed_df: DataFrame, lake: MessageLake, cap: int | None = MESSAGE_CAP
) -> None:
    """Write one snapshot per day and channel with the latest `cap` messages from the day's last visit.

    If `cap` is None, all messages are written and large visits are split into parts, which are loaded as a single
    snapshot. A rerun overwrites only the files it writes.
    """
    messages_df = flatten_messages(feed_df)
    if cap is None:
        lake.write(split_full_snapshots(messages_df))
    else:
        lake.write(daily_snapshots(messages_df, cap).withColumn("part", lit(0)))


def collect_media(
    feed_df: DataFrame, lake: MediaLake, store: Store, cap: int | None = MESSAGE_CAP
) -> DataFrame:
    """Save attachments for the messages `collect_messages` keeps, log failures and return a per-attachment report."""
    report_df = lake.save(
        feed_df, last_visits if cap is None else partial(daily_snapshots, cap=cap)
    )
    log_failed_downloads(store, report_df)
    return report_df.drop("file", "reason")


def archive_visits(feed_df: DataFrame, path: str) -> None:
    """Write each day's last visits, uncapped, as JSON Lines partitioned by `scrape_date`.

    This export is for tools that read JSON Lines; to load a full visit, collect it with `cap=None` instead.
    A rerun overwrites only the date partitions present in the feed.
    """
    messages_df = (
        last_visits(flatten_messages(feed_df))
        .drop("scraped_at")
        .hint("rebalance", "scrape_date")
    )
    writer = messages_df.write.mode("overwrite").partitionBy("scrape_date")
    writer.options(partitionOverwriteMode="dynamic", **_JSON_LINES_OPTIONS).json(path)


def read_archived_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages written by `archive_visits`."""
    messages_df = (
        spark.read.schema(FULL_VISITS_SCHEMA)
        .options(mode="FAILFAST", **_JSON_LINES_OPTIONS)
        .json(path)
    )
    return messages_df.select("scrape_date", *messages_df.drop("scrape_date").columns)
