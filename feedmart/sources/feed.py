"""The collector's feed: one nested row per message and visit, where a visit is a (channel, scraped_at) pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    length,
    pmod,
    row_number,
    xxhash64,
)

from feedmart.functions.times import utc_day
from feedmart.operators.joins import prepare_lookup
from feedmart.operators.ranking import top_n_per_group
from feedmart.storage import materialize

# Maximum number of messages saved from a channel per visit.
MESSAGE_CAP = 1500

VISIT_KEY = ("channel", "scraped_at")
SNAPSHOT_KEY = ("scrape_date", "channel")


def newest_first() -> list[Column]:
    """Return the sort order for messages within a visit."""
    return [desc_nulls_last("date"), desc("id")]


def _check_cap(cap: int) -> None:
    if cap < 1:
        raise ValueError(f"the message cap must be at least 1, not {cap}")


def has_attachment() -> Column:
    """Return whether a feed row has an attachment of any kind, downloaded or not."""
    # A plain null check reads the whole struct. Referencing one small field lets Spark prune the binary content.
    return coalesce(length("media.kind") >= 0, col("media").isNotNull())


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by visit and message id."""
    return feed.dropDuplicates([*VISIT_KEY, "id"])


def flatten_messages(feed: DataFrame) -> DataFrame:
    """Flatten the nested sender, chat and attachment to a user id, a chat id and a flag.

    A sender that is not a user, such as the channel itself, becomes null.
    """
    return feed.withColumns(
        {
            "from_id": col("from_id.user_id"),
            "chat": col("chat.id"),
            "media": has_attachment(),
        }
    ).withColumnRenamed("chat", "chat_id")


def daily_snapshots(feed: DataFrame, cap: int = MESSAGE_CAP) -> DataFrame:
    """Return the newest `cap` messages from each channel's last visit of each UTC day.

    Adds that day as `scrape_date` and the zero-based position in the snapshot as `element_no`.
    """
    _check_cap(cap)
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY)
    # Duplicates share a dense rank, so the cap can precede deduplication and Spark applies it before the only shuffle.
    rank = dense_rank().over(
        snapshot_window.orderBy(desc("scraped_at"), *newest_first())
    )
    return (
        feed.withColumn("scrape_date", utc_day("scraped_at"))
        .withColumn("element_no", rank)
        .filter(col("element_no") <= cap)
        .withColumn("last_visit", F.max("scraped_at").over(snapshot_window))
        .filter(col("scraped_at") == col("last_visit"))
        .dropDuplicates([*SNAPSHOT_KEY, "element_no"])
        .withColumn("element_no", col("element_no") - 1)
        .drop("last_visit")
    )


def split_full_snapshots(feed: DataFrame, part_size: int = MESSAGE_CAP) -> DataFrame:
    """Split each visit from `last_visits` into parts of up to roughly `part_size` messages by hashing the id.

    Adds the zero-based `part` number and `element_no`, the position within the part, newest first.
    """
    visits_df = materialize(last_visits(feed))
    part_counts_df = visits_df.groupBy(*SNAPSHOT_KEY).agg(
        ceil(count("*") / part_size).alias("parts")
    )
    part_window = Window.partitionBy(*SNAPSHOT_KEY, "part").orderBy(*newest_first())
    return (
        visits_df.join(prepare_lookup(part_counts_df), list(SNAPSHOT_KEY))
        .withColumn("part", pmod(xxhash64("id"), "parts"))
        .withColumn("element_no", row_number().over(part_window) - 1)
        .drop("parts")
    )


def last_visits(feed: DataFrame) -> DataFrame:
    """Return all messages from each channel's last visit of each UTC day, with that day as `scrape_date`."""
    last_visit_keys_df = feed.groupBy(
        utc_day("scraped_at").alias("scrape_date"), "channel"
    ).agg(F.max("scraped_at").alias("scraped_at"))
    return deduplicate_feed(
        feed.join(prepare_lookup(last_visit_keys_df), list(VISIT_KEY))
    )


def aggregate_visit_totals(feed: DataFrame, cap: int = MESSAGE_CAP) -> DataFrame:
    """Count the available messages per visit and summarize those saved within the cap."""
    _check_cap(cap)
    messages_df = feed.select(
        *VISIT_KEY, "id", "date", has_attachment().alias("media")
    ).distinct()
    available_df = messages_df.groupBy(*VISIT_KEY).agg(count("*").alias("available"))
    saved_df = (
        top_n_per_group(messages_df, VISIT_KEY, newest_first(), cap)
        .groupBy(*VISIT_KEY)
        .agg(
            count("*").alias("saved"),
            count_if("media").alias("with_media"),
            F.min("date").alias("oldest_saved"),
        )
    )
    missed_count = (col("available") - col("saved")).alias("missed")
    return available_df.join(saved_df, list(VISIT_KEY)).select(
        *VISIT_KEY, "available", "saved", missed_count, "with_media", "oldest_saved"
    )
