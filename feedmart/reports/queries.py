"""Predefined report queries that run on a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmart.reports import core, documents, requests
from feedmart.sources.dataset import read_input
from feedmart.storage import new_scratch_path

DEFAULT_CHANNEL = "zelvoria_market"
DEFAULT_KEYWORD = "cream"


def top_products(
    spark: SparkSession, data_dir: str, limit: int = core.DEFAULT_PRODUCT_LIMIT
) -> DataFrame:
    """Return the most frequently detected object classes."""
    return core.top_products(read_input(spark, data_dir, "raw_detections"), limit)


def channel_activity(
    spark: SparkSession, data_dir: str, channel: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Count a channel's messages per day."""
    return core.channel_activity(read_input(spark, data_dir, "raw_messages"), channel)


def channel_activity_by_timestamp(
    spark: SparkSession, data_dir: str, channel: str = DEFAULT_CHANNEL
) -> DataFrame:
    """Count a channel's messages per posting time, labelling each row with its day."""
    return core.channel_activity(
        read_input(spark, data_dir, "raw_messages"), channel, grain="timestamp"
    )


def search_messages(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    limit: int = core.DEFAULT_SEARCH_LIMIT,
) -> DataFrame:
    """Return the latest messages that contain a keyword."""
    return core.search_messages(
        read_input(spark, data_dir, "raw_messages"), keyword, limit
    )


def search_messages_with_wildcards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 messages that match a keyword with both the % and _ wildcards."""
    return search_messages(spark, data_dir, "NEW%s_rum", limit=100)


def search_messages_literal(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = ("50%", "sale_50")
) -> DataFrame:
    """Return all messages that contain any of the phrases, treating wildcards as literal characters."""
    return core.export_matches(read_input(spark, data_dir, "raw_messages"), *phrases)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all logged keyword searches."""
    request_log = read_input(spark, data_dir, "report_requests")
    return requests.run_search_requests(
        request_log, read_input(spark, data_dir, "raw_messages")
    )


def report_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code for each logged request."""
    request_log = read_input(spark, data_dir, "report_requests")
    return requests.get_request_outcomes(
        request_log, read_input(spark, data_dir, "raw_messages")
    )


def report_documents(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Write the three reports as JSON documents, with an activity document for every channel."""
    return documents.publish_reports(
        read_input(spark, data_dir, "raw_messages"),
        read_input(spark, data_dir, "raw_detections"),
        keyword,
        new_scratch_path(spark, "reports"),
    )
