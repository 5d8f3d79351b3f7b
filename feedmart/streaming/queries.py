"""Entry points that run the streaming jobs against a dataset directory.

Each replays a table in arrival order as `num_batches` input batches, restarting the job after each one, and
returns the output table built in scratch space. The result does not depend on the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.reports.requests import get_searched_keywords
from feedmart.sources.dataset import read_input, create_scratch_store
from feedmart.sources.message_lake import MessageLake
from feedmart.storage import new_scratch_path
from feedmart.streaming import detections, feed, ingest, sessions
from feedmart.streaming.runner import split_by_arrival_time, replay
from feedmart.vision.detectors import make_colour_detector

# The arrival timestamp column of each input table.
_ARRIVAL_TIME_COLUMNS = {
    "channel_feed": "scraped_at",
    "message_files": "modified_at",
    "media_files": "modified_at",
    "raw_messages": "loaded_at",
    "raw_detections": "detected_at",
}


def _read_input_batches(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int
) -> list[DataFrame]:
    return split_by_arrival_time(
        read_input(spark, data_dir, table_name),
        _ARRIVAL_TIME_COLUMNS[table_name],
        num_batches,
    )


def stream_lake_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load lake files as they arrive, and return the messages that were added."""
    store = create_scratch_store(spark, data_dir, "raw_messages")
    lake = MessageLake(spark, new_scratch_path(spark, "messages"))
    for files_df in _read_input_batches(spark, data_dir, "message_files", num_batches):
        lake.restore(files_df)
        ingest.ingest_new_files(lake, store, arrivals=files_df)
    return store.raw_messages.read_added().drop("loaded_at")


def stream_image_detection(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Label images with the colour detector as they land."""
    store = create_scratch_store(spark, data_dir)
    detector = make_colour_detector(read_input(spark, data_dir, "detector_classes"))
    file_batches = _read_input_batches(spark, data_dir, "media_files", num_batches)
    replay(
        lambda stream_df: ingest.start_image_detection(stream_df, store, detector),
        file_batches,
    )
    return ingest.image_labels(store).read().drop("error")


def stream_staging_quarantine(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stage or quarantine messages as they are loaded, and return the outcome counts per load date."""
    store = create_scratch_store(spark, data_dir)
    message_batches = _read_input_batches(spark, data_dir, "raw_messages", num_batches)
    replay(lambda stream_df: ingest.start_staging(stream_df, store), message_batches)
    return ingest.staging_outcomes(store)


def stream_channel_activity(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Count each channel's distinct messages per day from the live feed."""
    store = create_scratch_store(spark, data_dir)
    feed_batches = _read_input_batches(spark, data_dir, "channel_feed", num_batches)
    replay(
        lambda stream_df: feed.start_channel_activity(stream_df, store), feed_batches
    )
    return feed.live_activity(store).read()


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Raise alerts on the live feed for the keywords that users have searched for."""
    store = create_scratch_store(spark, data_dir)
    keywords_df = get_searched_keywords(read_input(spark, data_dir, "report_requests"))
    feed_batches = _read_input_batches(spark, data_dir, "channel_feed", num_batches)
    replay(
        lambda stream_df: feed.start_keyword_alerts(stream_df, keywords_df, store),
        feed_batches,
    )
    return feed.keyword_alerts(store).read()


def stream_top_products(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Rank products per seven-day sliding window as detections are stored."""
    store = create_scratch_store(spark, data_dir)
    detection_batches = _read_input_batches(
        spark, data_dir, "raw_detections", num_batches
    )
    replay(
        lambda stream_df: detections.start_top_products(stream_df, store),
        detection_batches,
    )
    return detections.weekly_top_products(store).read()


def stream_detection_facts(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Join the stream of detections to the stream of loaded messages."""
    store = create_scratch_store(spark, data_dir)
    replay(
        lambda detections_df, messages_df: detections.start_detection_facts(
            detections_df, messages_df, store
        ),
        _read_input_batches(spark, data_dir, "raw_detections", num_batches),
        _read_input_batches(spark, data_dir, "raw_messages", num_batches),
    )
    input_dfs = (
        read_input(spark, data_dir, name) for name in ("raw_detections", "raw_messages")
    )
    return detections.get_current_facts(*input_dfs, store).drop("is_late")


def stream_posting_sessions(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Group each channel's messages into posting sessions as they are loaded."""
    store = create_scratch_store(spark, data_dir)
    message_batches = _read_input_batches(spark, data_dir, "raw_messages", num_batches)
    replay(
        lambda stream_df: sessions.start_posting_sessions(stream_df, store),
        message_batches,
    )
    return sessions.posting_sessions(store).read()
