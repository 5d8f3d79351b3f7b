"""Predefined analytics queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.analytics import (
    activity,
    content,
    health,
    history,
    network,
    prices,
    products,
    sketches,
)
from feedmart.reports.queries import DEFAULT_CHANNEL
from feedmart.reports.requests import get_searched_keywords
from feedmart.sources.dataset import read_input, create_scratch_store


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_messages")


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_detections")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "channel_feed")


def channel_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's gap-filled daily counts, with a 7-day moving average and a running total."""
    return activity.compute_activity_trend(_messages(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a channel's message count was far above its trailing four-week baseline."""
    return activity.detect_activity_spikes(_messages(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up messages, active channels and detections by month, quarter, year and grand total."""
    return activity.build_calendar_rollup(
        _messages(spark, data_dir), _detections(spark, data_dir)
    )


def posting_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's message distribution by weekday and hour."""
    return activity.compute_posting_time_profile(_messages(spark, data_dir))


def channel_content_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of messages with media, links, hashtags and mentions."""
    return activity.compute_content_mix(_messages(spark, data_dir))


def album_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums (media messages posted together) with their total and distinct detection counts."""
    return activity.group_albums(
        _messages(spark, data_dir), _detections(spark, data_dir)
    )


def top_products_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top ten products by detection count."""
    return products.get_top_products_per_channel(
        _detections(spark, data_dir), _messages(spark, data_dir)
    )


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly detection and channel counts per product."""
    return products.compute_weekly_trend(
        _detections(spark, data_dir), _messages(spark, data_dir)
    )


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring product pairs and their lift."""
    return products.compute_cooccurrence(_detections(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and ranks at confidence thresholds from 25% to 95%."""
    return products.sweep_confidence_thresholds(_detections(spark, data_dir))


def compare_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's prices for a product with the median across all channels."""
    messages, detections = (
        read_input(spark, data_dir, name) for name in ("raw_messages", "raw_detections")
    )
    return prices.compare_prices(messages, detections)


def keyword_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products for each searched keyword."""
    keywords = get_searched_keywords(read_input(spark, data_dir, "report_requests"))
    return products.get_top_products_per_keyword(
        keywords, _messages(spark, data_dir), _detections(spark, data_dir)
    )


def top_hashtags_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per month."""
    return content.get_top_hashtags_by_month(_messages(spark, data_dir))


def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link statistics for each web host that channels link to."""
    return content.aggregate_linked_hosts(_messages(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms across all messages, for use as keyword suggestions."""
    return content.find_frequent_terms(_messages(spark, data_dir))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per channel and month, with rollups."""
    return sketches.estimate_distinct_senders(_messages(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence percentiles per class and month."""
    return sketches.estimate_confidence_quantiles(_detections(spark, data_dir))


def channel_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel-to-handle edges of the mention graph."""
    return network.mentions(_messages(spark, data_dir))


def channel_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's PageRank in the mention graph."""
    return network.compute_pagerank(_messages(spark, data_dir))


def channel_discovery_hops(
    spark: SparkSession, data_dir: str, channel: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Return the handles reachable from `channel` in the mention graph."""
    return network.compute_discovery_hops(_messages(spark, data_dir), channel)


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of channel names and chats connected by renames and reused names."""
    return network.find_identity_groups(_messages(spark, data_dir))


def message_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `message_versions` table, with one row per message text version and its validity period."""
    versions = history.build_edit_history(_read_feed(spark, data_dir))
    return create_scratch_store(spark, data_dir).publish("message_versions", versions)


def deleted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages deleted between consecutive scrapes."""
    return history.find_deleted_messages(_read_feed(spark, data_dir))


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names each chat was loaded under, with their validity periods."""
    return history.build_name_history(_messages(spark, data_dir))


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message ids used by more than one chat."""
    return health.find_id_collisions(
        _read_feed(spark, data_dir), _messages(spark, data_dir)
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each chat's message id sequence."""
    return health.find_missing_id_ranges(_messages(spark, data_dir))


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data freshness and ingestion delay metrics per channel."""
    return health.compute_freshness(_messages(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled and pending media message counts per channel and month."""
    return health.compute_enrichment_coverage(
        _messages(spark, data_dir), _detections(spark, data_dir)
    )
