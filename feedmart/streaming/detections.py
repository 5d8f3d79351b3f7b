"""Streaming jobs that process detections as they are stored."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.times import utc_day
from feedmart.operators.joins import with_counterparts
from feedmart.operators.ranking import top_n_per_group
from feedmart.sources.store import Store
from feedmart.sources.tables import Table, VersionedTable
from feedmart.storage import materialize
from feedmart.streaming.runner import for_each_batch, start
from feedmart.warehouse.staging import has_content

MAX_WAIT = timedelta(days=7)
WATERMARK_DELAY = "1 hour"
# Compact the pending join state after this many batches to bound read amplification.
BATCHES_PER_REWRITE = 16

_DETECTION_KEY = ["message_id", "object_class", "confidence"]
_ARRIVALS_SCHEMA = (
    "message_id bigint, object_class string, confidence double, detected_at timestamp, "
    "id bigint, channel string, chat_id bigint, date_id date, loaded_at timestamp, arrived_in bigint"
)


def weekly_top_products(store: Store) -> VersionedTable:
    """Return the table of the most frequently detected products per sliding window."""
    schema = "window_start timestamp, window_end timestamp, place int, product string, mentions bigint"
    return store.versioned_table(
        "weekly_top_products", schema, ["window_start", "place"]
    )


def start_top_products(
    detections: DataFrame,
    store: Store,
    window_days: int = 7,
    limit: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `weekly_top_products`, with a window starting at every UTC midnight.

    The state is one count per day and class, small enough to retain indefinitely, so late data is never dropped.
    Only these daily counts, not the individual detections, are expanded into the overlapping windows.
    """
    daily_counts_df = detections.groupBy(
        window("detected_at", "1 day").alias("day"),
        col("object_class").alias("product"),
    ).count()

    def rank_products(batch_df: DataFrame, _: int) -> None:
        window_counts_df = (
            materialize(batch_df)
            .groupBy(window("day.start", f"{window_days} days", "1 day"), "product")
            .agg(F.sum("count").alias("mentions"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        ranked_df = top_n_per_group(
            window_counts_df, ["window_start"], [desc("mentions"), "product"], limit
        )
        weekly_top_products(store).replace(ranked_df)

    return start(
        for_each_batch(daily_counts_df, rank_products, "complete"),
        store,
        "top_products",
        every,
    )


def finalized_facts_table(store: Store) -> Table:
    """Return the table of detections that either matched a message or expired unmatched."""
    schema = (
        "message_id bigint, object_class string, confidence double, "
        "matched boolean, channel string, chat_id bigint, date_id date"
    )
    return store.table("live_detection_facts", schema)


def start_detection_facts(
    detections: DataFrame,
    messages: DataFrame,
    store: Store,
    max_wait: timedelta = MAX_WAIT,
    lateness: str = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Join detections to messages loaded at most `max_wait` earlier, appending to `finalized_facts_table`.

    Either stream may run ahead of the other, and each may be out of order by up to `lateness`. Matches are written
    immediately. Unmatched detections are written once the watermark of both streams has passed them, which also
    bounds the state. Rows that arrive behind the watermark are matched by `get_current_facts`.

    The state is a table of pending rows, and each micro-batch runs one batch join on it. Unlike Spark's
    stream-stream join, this avoids a state store lookup and write per row, and it can split a skewed key.
    """
    if store.id_scope:
        raise ValueError(
            "the stream of facts needs a store in which a message is identified by its id alone"
        )
    state_table = store.table("fact_arrivals", _ARRIVALS_SCHEMA)
    delay_micros = _parse_interval_micros(store.spark, lateness)
    event_time = coalesce("detected_at", "loaded_at")
    expiry_time = coalesce("detected_at", col("loaded_at") + lit(max_wait))

    def finalize_facts(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_df = state_table.read_batches(
            _batches_since_compaction(batch_id - 1)
        )
        prev_watermark = _compute_watermark(prev_state_df, delay_micros)
        is_pending = ~_is_before_watermark(expiry_time, prev_watermark)
        state_df = batch_df.filter(
            ~_is_before_watermark(event_time, prev_watermark)
        ).withColumn("arrived_in", lit(batch_id).cast("bigint"))
        if batch_id % BATCHES_PER_REWRITE == 0:
            state_df = state_df.unionByName(prev_state_df.filter(is_pending))
        state_table.append_batch(state_df, batch_id)
        pending_df = state_table.read_batches(
            _batches_since_compaction(batch_id)
        ).filter(is_pending)
        facts_df = _build_new_facts(
            pending_df, batch_id, _compute_watermark(pending_df, delay_micros), max_wait
        )
        finalized_facts_table(store).append_batch(facts_df, batch_id)

    detections_df = detections.select(*_DETECTION_KEY, "detected_at")
    arrivals = detections_df.unionByName(
        _select_message_keys(messages), allowMissingColumns=True
    )
    return start(
        for_each_batch(arrivals, finalize_facts), store, "detection_facts", every
    )


def _build_new_facts(
    pending_df: DataFrame, batch_id: int, watermark: int | None, max_wait: timedelta
) -> DataFrame:
    """Return the new matches in this batch, plus the unmatched detections that are now behind the watermark."""
    is_new = col("arrived_in") == batch_id
    detection_cols = [*_DETECTION_KEY, "detected_at"]
    detections_df = pending_df.filter(col("detected_at").isNotNull()).select(
        *detection_cols, is_new.alias("is_new_detection")
    )
    messages_df = pending_df.filter(col("loaded_at").isNotNull()).drop(*detection_cols)
    is_expired = _is_before_watermark(col("detected_at"), watermark)
    should_emit = when(col("matched"), col("is_new_detection") | is_new).otherwise(
        is_expired
    )
    return _join_messages(detections_df, messages_df, max_wait).filter(should_emit)


def _batches_since_compaction(batch_id: int) -> range:
    """Return the batch ids from the last compaction through `batch_id`, which together hold all pending rows."""
    return range(max(batch_id - batch_id % BATCHES_PER_REWRITE, 0), batch_id + 1)


def _compute_watermark(arrivals: DataFrame, delay_micros: int) -> int | None:
    """Return the slower stream's watermark in epoch microseconds, or None until both streams have data."""
    max_event_times = arrivals.agg(
        *(unix_micros(F.max(time_col)) for time_col in ("detected_at", "loaded_at"))
    ).first()
    return (
        None if None in tuple(max_event_times) else min(max_event_times) - delay_micros
    )


def _is_before_watermark(event_time: Column, watermark: int | None) -> Column:
    return (
        lit(False)
        if watermark is None
        else event_time < timestamp_micros(lit(watermark))
    )


def _parse_interval_micros(spark: SparkSession, text: str) -> int:
    interval_end = timestamp_micros(lit(0)) + lit(text).try_cast("interval")
    micros = spark.range(1).select(unix_micros(interval_end)).first()[0]
    if micros is None or micros < 0:
        raise ValueError(f"not a length of time such as '1 hour': {text!r}")
    return micros


def get_current_facts(
    detections: DataFrame,
    messages: DataFrame,
    store: Store,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Return one fact for each of the streamed `detections`.

    Detections that the stream has not matched are joined to the streamed `messages` again, because either side
    may have arrived behind the watermark. Facts matched this way are flagged with `is_late`.
    """
    matched_df = finalized_facts_table(store).read().filter("matched")
    unmatched_df = detections.join(matched_df, _DETECTION_KEY, "left_anti")
    late_df = _join_messages(
        unmatched_df, _select_message_keys(messages), max_wait
    ).select(*matched_df.columns, col("matched"))
    return matched_df.withColumn("is_late", lit(False)).union(late_df)


def _join_messages(
    detections: DataFrame, message_keys_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    detections_df, candidates_df = with_counterparts(
        detections.withColumn("id", col("message_id")), message_keys_df, ["id"]
    )
    joined_df = detections_df.drop("id").join(
        candidates_df, _message_join_condition(max_wait), "left"
    )
    return joined_df.withColumn("matched", col("id").isNotNull())


def _select_message_keys(messages: DataFrame) -> DataFrame:
    key_cols = (
        "id",
        "channel",
        "chat_id",
        utc_day("date").alias("date_id"),
        "loaded_at",
    )
    return messages.filter(has_content()).select(*key_cols)


def _message_join_condition(max_wait: timedelta) -> Column:
    loaded_at = col("loaded_at")
    return (col("message_id") == col("id")) & col("detected_at").between(
        loaded_at, loaded_at + lit(max_wait)
    )
