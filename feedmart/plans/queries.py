"""Predefined queries that run the batch jobs on a dataset directory.

The dataset is never modified. Lakes and tables are written to scratch space and read back from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmart.functions.paths import scrape_date
from feedmart.functions.times import timestamp_literal
from feedmart.plans import collect, daily, enrich, failures, load, merge, refresh
from feedmart.sources.dataset import (
    read_input,
    create_scratch_lake,
    create_scratch_store,
)
from feedmart.sources.feed import MESSAGE_CAP
from feedmart.sources.media_lake import MediaArchive, MediaLake
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.snapshots import (
    MESSAGE_FIELDS,
    parse_snapshots,
    explode_snapshot_messages,
)
from feedmart.sources.store import Store
from feedmart.storage import new_scratch_path
from feedmart.vision.detectors import make_colour_detector


def collect_channel_snapshots(
    spark: SparkSession, data_dir: str, cap: int = MESSAGE_CAP
) -> DataFrame:
    """Write the feed as JSON snapshots, read them back and return one row per array element."""
    lake = MessageLake(spark, new_scratch_path(spark, "messages"))
    collect.collect_messages(read_input(spark, data_dir, "channel_feed"), lake, cap)
    elements = explode_snapshot_messages(parse_snapshots(lake.read(lake.days())))
    return elements.select("scrape_date", "channel", "element_no", *MESSAGE_FIELDS)


def archive_full_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's latest scrapes, uncapped, as partitioned JSON Lines and read them back."""
    archive_dir = new_scratch_path(spark, "visits")
    collect.archive_visits(read_input(spark, data_dir, "channel_feed"), archive_dir)
    return collect.read_archived_visits(spark, archive_dir)


def store_media_files(
    spark: SparkSession, data_dir: str, cap: int = MESSAGE_CAP
) -> DataFrame:
    """Save the feed's attachments as files and return the outcome for each."""
    lake = MediaLake(spark, new_scratch_path(spark, "media"))
    store = create_scratch_store(spark, data_dir)
    return collect.collect_media(
        read_input(spark, data_dir, "channel_feed"), lake, store, cap
    ).drop("error")


def load_lake_day(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 3, 3)
) -> DataFrame:
    """Load one daily partition of the lake and return the full raw message table."""
    store = create_scratch_store(spark, data_dir, "raw_messages")
    load.load_day(create_scratch_lake(spark, data_dir), store, run_date)
    return store.raw_messages.read()


def backfill_lake(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill all missed days and return the row count reconciliation for each file."""
    store = create_scratch_store(spark, data_dir, "raw_messages")
    return load.reconcile_file_counts(
        load.load_days(create_scratch_lake(spark, data_dir), store, first, last), store
    )


def load_by_channel_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake into a table keyed by channel and id, and return the inserted rows."""
    messages = read_input(spark, data_dir, "raw_messages")
    store = Store(
        spark, new_scratch_path(spark, "store"), ids_per_channel=True, messages=messages
    )
    load.load_days(create_scratch_lake(spark, data_dir), store)
    return store.raw_messages.read_added().drop("loaded_at")


def load_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every scrape without a message cap, load the whole lake and return the inserted rows."""
    lake = MessageLake(spark, new_scratch_path(spark, "messages"))
    store = create_scratch_store(spark, data_dir, "raw_messages")
    collect.collect_messages(
        read_input(spark, data_dir, "channel_feed"), lake, cap=None
    )
    load.load_days(lake, store)
    scrape_date_col = scrape_date(col("file_path")).alias("scrape_date")
    return store.raw_messages.read_added().select(
        *MESSAGE_FIELDS, "channel", scrape_date_col, "file_path"
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small files into one table partitioned by day, and return it."""
    store = create_scratch_store(spark, data_dir)
    load.compact_days(create_scratch_lake(spark, data_dir), store)
    return load.sightings(store).read()


def enrich_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the pending media messages with the colour detector, and return the outcome for each."""
    result = enrich.enrich_images(
        create_scratch_store(spark, data_dir, "raw_messages", "raw_detections"),
        MediaArchive(read_input(spark, data_dir, "media_files")),
        make_colour_detector(read_input(spark, data_dir, "detector_classes")),
    )
    return result.outcomes.drop("channel", "error")


def retry_failed_images(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 2, 25, tzinfo=UTC),
) -> DataFrame:
    """Label images from the files available before `first_run`, retry with all files and return the attempt log."""
    store = create_scratch_store(spark, data_dir, "raw_messages", "raw_detections")
    files = read_input(spark, data_dir, "media_files")
    detector = make_colour_detector(read_input(spark, data_dir, "detector_classes"))
    for available_files in (
        files.filter(col("modified_at") < timestamp_literal(first_run)),
        files,
    ):
        enrich.enrich_with_log(store, MediaArchive(available_files), detector)
    return enrich.attempt_log_table(store).read()


def relabel_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored detections with the colour detector's output, and return the change per class."""
    return enrich.relabel_images(
        create_scratch_store(spark, data_dir, "raw_messages", "raw_detections"),
        MediaArchive(read_input(spark, data_dir, "media_files")),
        make_colour_detector(read_input(spark, data_dir, "detector_classes")),
    )


def record_media_failures(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 3, 9)
) -> DataFrame:
    """Save the feed's attachments, label the pending messages and return the failure log for both steps."""
    store = create_scratch_store(spark, data_dir, "raw_messages", "raw_detections")
    lake = MediaLake(spark, new_scratch_path(spark, "media"))
    collect.collect_media(read_input(spark, data_dir, "channel_feed"), lake, store)
    detector = make_colour_detector(read_input(spark, data_dir, "detector_classes"))
    enrich.enrich_images(
        store,
        MediaArchive(read_input(spark, data_dir, "media_files")),
        detector,
        run_date=run_date,
    )
    return failures.media_failures(store).read()


def append_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the selected candidate boxes and return the full detection table with new rows flagged."""
    store = create_scratch_store(spark, data_dir, "raw_detections")
    existing = store.raw_detections.read().withColumn("is_new", lit(False))
    enrich.append_boxes(
        store,
        read_input(spark, data_dir, "detector_boxes"),
        read_input(spark, data_dir, "detector_classes"),
    )
    return existing.unionByName(
        store.raw_detections.read_added().withColumn("is_new", lit(True))
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 3, 9)
) -> DataFrame:
    """Run the daily pipeline end to end, starting from empty lakes, and return a summary per channel."""
    store = create_scratch_store(spark, data_dir, "raw_messages", "raw_detections")
    run = daily.run_daily_pipeline(
        run_date,
        read_input(spark, data_dir, "channel_feed"),
        MessageLake(spark, new_scratch_path(spark, "messages")),
        MediaLake(spark, new_scratch_path(spark, "media")),
        store,
        make_colour_detector(read_input(spark, data_dir, "detector_classes")),
    )
    return daily.summarize_channels(run, store)


def upsert_latest_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each feed message into the stored messages and return the merged table."""
    store = create_scratch_store(spark, data_dir, "raw_messages")
    merge.merge_edits(store, read_input(spark, data_dir, "channel_feed"))
    return merge.current_messages(store).read()


def extend_channel_dimension(
    spark: SparkSession,
    data_dir: str,
    first_build: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the channel dimension as of `first_build`, merge all later loads and flag the new channels."""
    store = create_scratch_store(spark, data_dir)
    messages = read_input(spark, data_dir, "raw_messages")
    is_initial_load = col("loaded_at") < timestamp_literal(first_build)
    merge.insert_new_channels(store, messages.filter(is_initial_load))
    first_new_id = merge.insert_new_channels(store, messages.filter(~is_initial_load))
    return (
        merge.stable_channels(store)
        .read()
        .withColumn("is_new", col("channel_id") >= first_new_id)
    )


def refresh_activity_incrementally(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (
        datetime(2025, 2, 15, tzinfo=UTC),
        datetime(2025, 2, 22, tzinfo=UTC),
    ),
) -> DataFrame:
    """Refresh the daily counts up to each load time cutoff, then with all remaining rows, and return them."""
    store = create_scratch_store(spark, data_dir, "raw_messages")
    for loaded_before in (*cutoffs, None):
        merge.refresh_activity(store, loaded_before)
    return merge.daily_activity(store).read()


def refresh_warehouse_incrementally(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(2025, 2, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Refresh the marts up to each cutoff, then to the end, and return both fact tables with each row's run number."""
    store = create_scratch_store(spark, data_dir, "raw_messages", "raw_detections")
    for stored_before in (*cutoffs, None):
        refresh.refresh_warehouse(store, stored_before)
    tables = refresh.live_marts(store)
    messages = tables.fct_messages.read().withColumn("model", lit("fct_messages"))
    detections = tables.fct_image_detections.read().withColumn(
        "model", lit("fct_image_detections")
    )
    run_number = sum(
        (
            (col("merged_until") > timestamp_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(1),
    )
    return messages.unionByName(detections, allowMissingColumns=True).select(
        "model",
        "message_id",
        "channel_id",
        "date_id",
        "object_class",
        "confidence",
        run_number.alias("written_in"),
    )
