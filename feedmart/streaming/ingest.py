"""Streaming ingestion of lake files, images and newly loaded messages."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.times import utc_day
from feedmart.operators.joins import broadcast_if_small
from feedmart.operators.ordering import add_row_numbers
from feedmart.plans.load import load_files
from feedmart.schemas import RAW_MESSAGES_SCHEMA
from feedmart.sources.media_lake import MediaLake
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.sources.tables import Table
from feedmart.storage import materialize_with_metrics
from feedmart.streaming.runner import for_each_batch, start
from feedmart.vision.detectors import Detector, explode_detections
from feedmart.vision.images import filter_image_files
from feedmart.warehouse.staging import (
    STAGED_MESSAGES_SCHEMA,
    has_content,
    missing_key_reason,
    stage_messages,
)


def start_lake_ingest(
    lake: MessageLake,
    store: Store,
    arrivals: DataFrame | None = None,
    max_files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load lake files into the raw messages table as they arrive, keeping the first message per key.

    Files not in `ingested_files` with their current modification time are sorted by that time, then by path, and
    loaded `max_files_per_batch` at a time. Snapshots repeat messages of any age, so a watermark would drop valid
    rows. Messages are deduplicated against the raw table instead, which also makes replays idempotent.

    Copying a lake loses the modification times; pass `arrivals` (`path`, `modified_at`) to supply the originals.
    """
    ingested_table = ingested_files(store)

    def load_new_files(listing_df: DataFrame, _: int) -> None:
        new_files_df = listing_df.join(
            ingested_table.read(), ingested_table.columns, "left_anti"
        )
        for files_df in _batch_by_arrival_time(
            new_files_df, arrivals, max_files_per_batch
        ):
            load_files(lake.with_content(files_df), store, precedence=["arrived_at"])
            ingested_table.append(files_df.hint("rebalance"))

    return start(
        for_each_batch(lake.stream(), load_new_files), store, "lake_files", every
    )


def ingest_new_files(
    lake: MessageLake,
    store: Store,
    arrivals: DataFrame | None = None,
    max_files_per_batch: int | None = None,
) -> None:
    """Load all files that have arrived since the last run, then stop."""
    start_lake_ingest(lake, store, arrivals, max_files_per_batch).awaitTermination()


def ingested_files(store: Store) -> Table:
    """Return the table of snapshot files that the stream has loaded or rejected and will not reprocess."""
    return store.table("ingested_files", "stored_path string, modified_at timestamp")


def _batch_by_arrival_time(
    files_df: DataFrame, arrivals: DataFrame | None, batch_size: int | None
) -> Iterator[DataFrame]:
    """Add an `arrived_at` column and yield the files in non-empty batches, in arrival order."""
    if arrivals is None:
        files_df = files_df.withColumn("arrived_at", col("modified_at"))
    else:
        arrival_times_df = broadcast_if_small(
            arrivals.select("path", col("modified_at").alias("arrived_at"))
        )
        files_df = files_df.join(arrival_times_df, "path", "left").withColumn(
            "arrived_at", coalesce("arrived_at", "modified_at")
        )
    files_df, metrics = materialize_with_metrics(files_df, files=count("*"))
    if batch_size and metrics["files"] > batch_size:
        numbered_df = add_row_numbers(
            files_df, ["arrived_at", "path"], "number", start=0
        )
        for offset in range(0, metrics["files"], batch_size):
            yield numbered_df.filter(
                col("number").between(offset, offset + batch_size - 1)
            )
    elif metrics["files"]:
        yield files_df


def image_labels(store: Store) -> Table:
    """Return the table of detections per image file. An image without detections has one row with the reason."""
    return store.table(
        "image_labels",
        "path string, object_class string, confidence double, status string, error string",
    )


def start_image_detection(
    files_df: DataFrame, store: Store, detector: Detector, every: str | None = None
) -> StreamingQuery:
    """Label each image in a stream of files (`path`, `content`) once, writing the results to `image_labels`."""

    def label_images(batch_df: DataFrame, batch_id: int) -> None:
        image_labels(store).append_batch(
            explode_detections(detector.detect(batch_df)), batch_id
        )

    return start(
        for_each_batch(filter_image_files(files_df), label_images),
        store,
        "image_detection",
        every,
    )


def start_lake_detection(
    lake: MediaLake, store: Store, detector: Detector, every: str | None = None
) -> StreamingQuery:
    """Label images as they land in a media lake, writing to `image_labels`. Files already in that table are not read."""
    labels_table = image_labels(store)

    def label_new_images(listing_df: DataFrame, batch_id: int) -> None:
        new_files_df = listing_df.join(
            labels_table.read_before_batch(batch_id), "path", "left_anti"
        )
        new_files_df, metrics = materialize_with_metrics(new_files_df, files=count("*"))
        if metrics["files"]:
            labels_table.append_batch(
                explode_detections(detector.detect(lake.contents(new_files_df))),
                batch_id,
            )

    return start(
        for_each_batch(filter_image_files(lake.stream()), label_new_images),
        store,
        "image_detection",
        every,
    )


def staged_messages_table(store: Store) -> Table:
    """Return the table of streamed messages that have content and all required keys."""
    return store.table("staged_messages", STAGED_MESSAGES_SCHEMA)


def quarantined_messages_table(store: Store) -> Table:
    """Return the table of streamed messages that have content but are missing a key, with the reason."""
    return store.table("staging_quarantine", f"{RAW_MESSAGES_SCHEMA}, reason string")


def _staging_outcomes_table(store: Store) -> Table:
    return store.table(
        "staging_outcomes", "load_day date, outcome string, messages bigint"
    )


def staging_outcomes(store: Store) -> DataFrame:
    """Count streamed messages per load date and outcome: staged, dropped, or the quarantine reason."""
    return (
        _staging_outcomes_table(store)
        .read()
        .groupBy("load_day", "outcome")
        .agg(F.sum("messages").alias("messages"))
    )


def start_staging(
    messages_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Route a stream of raw messages to staging or quarantine, and count the outcomes."""
    outcome = when(has_content(), coalesce("reason", lit("staged"))).otherwise(
        "dropped"
    )

    def route_messages(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.withColumn("reason", missing_key_reason())
        has_all_keys = col("reason").isNull()
        grouped = validated_df.groupBy(
            utc_day("loaded_at").alias("load_day"), outcome.alias("outcome")
        )
        staged_messages_table(store).append_batch(
            stage_messages(validated_df.filter(has_all_keys)), batch_id
        )
        quarantined_messages_table(store).append_batch(
            validated_df.filter(has_content() & ~has_all_keys), batch_id
        )
        _staging_outcomes_table(store).append_batch(
            grouped.agg(count("*").alias("messages")), batch_id
        )

    return start(for_each_batch(messages_df, route_messages), store, "staging", every)
