"""Predefined queries on the feed, message lake and media lake of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.sources import feed, media_lake, snapshots
from feedmart.sources.dataset import read_input, create_scratch_store
from feedmart.storage import new_scratch_path


def channel_feed_totals(
    spark: SparkSession, data_dir: str, cap: int = feed.MESSAGE_CAP
) -> DataFrame:
    """Count, per visit, the messages available in the channel and those saved within the cap."""
    return feed.aggregate_visit_totals(read_input(spark, data_dir, "channel_feed"), cap)


def validate_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message lake file can be loaded and, if not, the reason."""
    return snapshots.validate_snapshots(read_input(spark, data_dir, "message_files"))


def media_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `media_manifest` table: every media file with its channel, file type and size."""
    listing_df = media_lake.MediaArchive(
        read_input(spark, data_dir, "media_files")
    ).files()
    return create_scratch_store(spark, data_dir).publish(
        "media_manifest", media_lake.media_manifest(listing_df)
    )


def restore_media_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived media files to a lake folder and list that folder recursively."""
    lake = media_lake.MediaLake(spark, new_scratch_path(spark, "media"))
    lake.restore(read_input(spark, data_dir, "media_files"))
    return lake.files().select("path", "size_bytes")
