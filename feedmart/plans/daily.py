"""End-to-end daily pipeline: collect, load, build and enrich."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_micros

from feedmart import storage
from feedmart.functions.times import to_epoch_micros
from feedmart.operators.joins import join_within_scope
from feedmart.plans.build import BuildResult, build_warehouse
from feedmart.plans.collect import collect_media, collect_messages, filter_visits_by_day
from feedmart.plans.enrich import EnrichmentResult, enrich_images
from feedmart.plans.load import LoadResult, load_day
from feedmart.sources.feed import MESSAGE_CAP
from feedmart.sources.media_lake import MediaLake
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.vision.detectors import Detector
from feedmart.warehouse.staging import has_content


@dataclass(frozen=True)
class DailyResult:
    """Results of each step in a pipeline run."""

    attachments: DataFrame
    load: LoadResult
    build: BuildResult
    enrichment: EnrichmentResult


def run_daily_pipeline(
    run_date: date,
    feed: DataFrame,
    messages: MessageLake,
    media: MediaLake,
    store: Store,
    detector: Detector,
    *,
    cap: int | None = MESSAGE_CAP,
    gate: bool = False,
    now: datetime | None = None,
) -> DailyResult:
    """Ingest and load one UTC day of visits, rebuild the warehouse and label all pending images.

    An exception aborts the remaining steps, so labelling runs last to keep a faulty detector from blocking the
    marts. With `gate`, a failed assertion also raises. Every step is idempotent, so an interrupted run can be
    retried. The marts only include detections from before the day's first attempt, so retries do not affect them.
    """
    detection_cutoff = _record_run_start(store, run_date, now or datetime.now(UTC))
    visits_df = filter_visits_by_day(feed, run_date)
    collect_messages(visits_df, messages, cap)
    attachments_df = collect_media(visits_df, media, store, cap)
    load_result = load_day(messages, store, run_date, now)
    build_result = build_warehouse(
        store,
        gate,
        now,
        store.raw_detections.read().filter(col("detected_at") < detection_cutoff),
    )
    if gate:
        build_result.raise_if_failed()
    return DailyResult(
        attachments_df,
        load_result,
        build_result,
        enrich_images(store, media, detector, now, run_date),
    )


def _record_run_start(store: Store, run_date: date, now: datetime) -> Column:
    """Record the time of a run date's first attempt, and return the latest such time across all run dates.

    Using the latest time allows rerunning an earlier date without dropping later detections from the marts.
    """
    runs_dir = f"{store.root}/_runs"
    start_times = dict(
        name.split("_") for name in storage.list_child_names(store.spark, runs_dir)
    )
    if str(run_date) not in start_times:
        start_times[str(run_date)] = to_epoch_micros(now)
        storage.make_marker(
            store.spark, f"{runs_dir}/{run_date}_{to_epoch_micros(now)}"
        )
    return timestamp_micros(lit(max(map(int, start_times.values()))))


def summarize_channels(run_result: DailyResult, store: Store) -> DataFrame:
    """Return per-channel counts of stored, newly inserted and pending records after a run."""
    key_cols = ["message_id", *store.id_scope]

    def tag_rows(df: DataFrame, counter: str) -> DataFrame:
        return df.withColumnRenamed("id", "message_id").select(
            *key_cols, lit(counter).alias("counter")
        )

    counters = ("new_messages", "detections", "new_detections")
    message_counts_df = (
        tag_rows(run_result.load.inserted, "new_messages")
        .union(tag_rows(store.raw_detections.read(), "detections"))
        .union(tag_rows(run_result.enrichment.inserted, "new_detections"))
        .groupBy(*key_cols)
        .agg(
            *(
                count_if(col("counter") == counter).alias(counter)
                for counter in counters
            )
        )
    )
    messages_df = store.raw_messages.read().select(
        col("id").alias("message_id"),
        "channel",
        "media",
        has_content().alias("is_fact"),
    )
    return (
        join_within_scope(
            messages_df, message_counts_df, "message_id", store.id_scope, "left"
        )
        .fillna(0, counters)
        .groupBy("channel")
        .agg(
            count("*").alias("messages"),
            F.sum("new_messages").alias("new_messages"),
            count_if("is_fact").alias("fact_rows"),
            F.sum("detections").alias("detections"),
            F.sum("new_detections").alias("new_detections"),
            count_if(col("media") & (col("detections") == 0)).alias("pending"),
        )
    )
