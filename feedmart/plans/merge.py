"""Incrementally update derived tables without a full rebuild."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from feedmart.functions.times import to_epoch_micros, utc_day
from feedmart.operators.joins import join_null_safe, with_counterparts
from feedmart.operators.ordering import add_row_numbers
from feedmart.operators.ranking import first_per_group
from feedmart.sources.feed import flatten_messages
from feedmart.sources.store import Store
from feedmart.sources.tables import VersionedTable
from feedmart.warehouse.marts import CHANNEL_KEY
from feedmart.warehouse.staging import has_content

CURRENT_MESSAGES_SCHEMA = "channel string, id bigint, date timestamp, message string, media boolean, action string"
STABLE_CHANNELS_SCHEMA = "channel_id bigint, channel string, chat_id bigint"
DAILY_ACTIVITY_SCHEMA = (
    "channel string, activity_day date, messages bigint, merged_messages bigint"
)

_MESSAGE_KEY = ["channel", "id"]


def current_messages(store: Store) -> VersionedTable:
    """Return the table of raw messages with merged edits applied. `action` records each row's last operation."""
    initial_df = store.raw_messages.read().withColumn("action", lit("unchanged"))
    return store.versioned_table(
        "current_messages", CURRENT_MESSAGES_SCHEMA, _MESSAGE_KEY, initial_df
    )


def merge_edits(store: Store, feed: DataFrame) -> None:
    """Upsert the latest scraped version of each message in the feed into `current_messages`.

    Existing messages get the new text and media flag but keep their date; new messages are inserted.
    Only changed rows are written, so merging the same feed is idempotent.
    """
    table = current_messages(store)
    latest = first_per_group(flatten_messages(feed), _MESSAGE_KEY, [desc("scraped_at")])
    latest, existing = with_counterparts(
        latest.select(*_MESSAGE_KEY, "date", "message", "media"),
        table.read(),
        _MESSAGE_KEY,
    )
    joined = latest.join(
        existing.select(*_MESSAGE_KEY, struct("date", "message", "media").alias("old")),
        _MESSAGE_KEY,
        "left",
    )
    is_new = col("old").isNull()
    is_unchanged = col("message").eqNullSafe(col("old.message")) & col(
        "media"
    ).eqNullSafe(col("old.media"))
    changes = joined.filter(is_new | ~is_unchanged).withColumns(
        {
            "date": when(is_new, col("date")).otherwise(col("old.date")),
            "action": when(is_new, "inserted").otherwise("updated"),
        }
    )
    table.merge(changes)


def stable_channels(store: Store) -> VersionedTable:
    """Return the channel dimension with stable surrogate keys, for facts that are appended rather than rebuilt."""
    return store.versioned_table(
        "stable_channels", STABLE_CHANNELS_SCHEMA, ["channel_id"]
    )


def insert_new_channels(store: Store, messages: DataFrame) -> int:
    """Insert new channels from raw messages into `stable_channels` and return the first new surrogate key."""
    table = stable_channels(store)
    existing = table.read()
    next_id = (existing.agg(F.max("channel_id")).first()[0] or 0) + 1
    channel_keys = messages.filter(has_content()).select(*CHANNEL_KEY).distinct()
    new_channels = join_null_safe(channel_keys, existing, CHANNEL_KEY, "left_anti")
    table.merge(add_row_numbers(new_channels, CHANNEL_KEY, "channel_id", start=next_id))
    return next_id


def daily_activity(store: Store) -> VersionedTable:
    """Return the table of message counts per channel and UTC day. `merged_messages` excludes the initial build."""
    return store.versioned_table(
        "daily_activity", DAILY_ACTIVITY_SCHEMA, ["channel", "activity_day"]
    )


def refresh_activity(store: Store, loaded_before: datetime | None = None) -> None:
    """Update `daily_activity` with the messages loaded since its last refresh, including late-arriving ones.

    The table version is a high-water mark on load time, in epoch microseconds. Counts and watermark are
    therefore committed atomically, so reruns and restarts never double-count a message. By default all
    stored messages are merged, in which case no load may run concurrently.
    """
    if loaded_before and to_epoch_micros(loaded_before) > to_epoch_micros(
        datetime.now(UTC)
    ):
        raise ValueError(
            "loaded_before lies in the future, so loads until then would never be counted"
        )
    table = daily_activity(store)
    last_watermark = table.version()
    loaded_at = col("loaded_at")
    pending = store.raw_messages.read()
    if last_watermark is not None:
        pending = pending.filter(loaded_at >= timestamp_micros(lit(last_watermark)))
    if loaded_before is None:
        new_watermark = pending.agg(unix_micros(F.max(loaded_at)) + 1).first()[0]
    else:
        new_watermark = to_epoch_micros(loaded_before)
    if new_watermark is None or table.has_reached(new_watermark):
        return
    merged_count = lit(0).cast("bigint") if last_watermark is None else count("*")
    counts = (
        pending.filter(loaded_at < timestamp_micros(lit(new_watermark)))
        .groupBy("channel", utc_day("date").alias("activity_day"))
        .agg(count("*").alias("messages"), merged_count.alias("merged_messages"))
    )
    merge_counts(table, counts, new_watermark)


def merge_counts(table: VersionedTable, counts: DataFrame, version: int) -> None:
    """Add counts to a table whose non-key columns are all counters, unless it has already reached `version`.

    The counts are always computed, because a stateful stream only commits its state if the batch is consumed.
    """
    counts, existing = with_counterparts(counts, table.read(), table.key)
    if table.has_reached(version):
        return
    counters = [column for column in table.columns if column not in table.key]
    old_counts = existing.select(*table.key, struct(*counters).alias("old"))
    totals = {
        counter: col(counter) + zeroifnull(col("old")[counter]) for counter in counters
    }
    table.merge(
        join_null_safe(counts, old_counts, table.key, "left").withColumns(totals),
        version,
    )
