"""Streaming jobs over the collector's live feed, where scrapes overlap and messages of any age can be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, min_by
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.times import utc_day
from feedmart.operators.matching import match_substrings
from feedmart.operators.ranking import first_per_group
from feedmart.plans.merge import merge_counts
from feedmart.sources.feed import has_attachment
from feedmart.sources.store import Store
from feedmart.sources.tables import Table, VersionedTable
from feedmart.streaming.runner import for_each_batch, start


def live_activity(store: Store) -> VersionedTable:
    """Return the table of distinct message counts per channel and UTC posting date."""
    schema = "channel string, activity_day date, messages bigint, media_messages bigint"
    return store.versioned_table("live_activity", schema, ["channel", "activity_day"])


def _deduplicate_stream(feed_df: DataFrame) -> DataFrame:
    """Emit each message once, using its earliest scrape in the first batch that contains it. Requires update mode.

    `dropDuplicates` would keep an arbitrary row from that batch. The state holds a few values per message and
    has no watermark, because duplicates can arrive arbitrarily late.
    """
    timestamped_df = feed_df.withColumn("batch_time", current_timestamp())
    state_df = timestamped_df.groupBy("channel", "id").agg(
        min_by(utc_day("date"), "scraped_at").alias("activity_day"),
        min_by(has_attachment(), "scraped_at").alias("media"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return state_df.filter("is_new")


def start_channel_activity(
    feed_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `live_activity`, counting only the first occurrence of each message."""

    def update_counts(new_messages_df: DataFrame, batch_id: int) -> None:
        counts_df = new_messages_df.groupBy("channel", "activity_day").agg(
            count("*").alias("messages"), count_if("media").alias("media_messages")
        )
        merge_counts(live_activity(store), counts_df, batch_id)

    return start(
        for_each_batch(_deduplicate_stream(feed_df), update_counts, "update"),
        store,
        "channel_activity",
        every,
    )


def keyword_alerts(store: Store) -> Table:
    """Return the alerts table, with one row per keyword and message holding the first matching text."""
    schema = "keyword string, channel string, id bigint, alerted_at timestamp, message string"
    return store.table("keyword_alerts", schema)


def start_keyword_alerts(
    feed_df: DataFrame, keywords_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Raise an alert the first time a message contains a lowercase keyword (`needle`), including after an edit.

    Alerts are deduplicated against the alerts table. `keywords_df` is re-evaluated for every micro-batch.
    """
    alert_key = ["keyword", "channel", "id"]

    def append_alerts(batch_df: DataFrame, _: int) -> None:
        matches_df = match_substrings(
            batch_df, "message", keywords_df
        ).withColumnRenamed("needle", "keyword")
        keyword_alerts(store).append_absent(
            first_per_group(matches_df, alert_key, ["alerted_at"]), alert_key
        )

    messages_df = feed_df.select(
        "channel", "id", col("scraped_at").alias("alerted_at"), "message"
    )
    return start(
        for_each_batch(messages_df, append_alerts), store, "keyword_alerts", every
    )
