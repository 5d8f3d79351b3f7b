"""Incremental sessionization of each channel's messages into posting sessions separated by an inactivity gap.

Spark's session windows need a watermark to emit results, but messages can be months late. The sessions table
therefore serves as the state, and each micro-batch merges its messages into overlapping or adjacent sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.nulls import all_not_null
from feedmart.operators.joins import prepare_lookup
from feedmart.sources.store import Store
from feedmart.sources.tables import VersionedTable
from feedmart.storage import materialize
from feedmart.streaming.runner import for_each_batch, start

SESSION_GAP = timedelta(minutes=30)


def posting_sessions(store: Store) -> VersionedTable:
    """Return the sessions table, with one row per session spanning its first to last message."""
    schema = "channel string, session_start timestamp, session_end timestamp, messages bigint, media_messages bigint"
    return store.versioned_table(
        "posting_sessions", schema, ["channel", "session_start"]
    )


def start_posting_sessions(
    messages_df: DataFrame,
    store: Store,
    session_gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `posting_sessions`. A late message may extend a session or merge two."""
    table = posting_sessions(store)
    gap_micros = session_gap // timedelta(microseconds=1)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            return
        buckets_df = materialize(_aggregate_time_buckets(batch_df, gap_micros))
        stored_df = _find_adjacent_sessions(
            table.read(), buckets_df, gap_micros
        ).withColumn("is_stored", lit(True))
        intervals_df = _with_session_start(
            buckets_df.unionByName(stored_df, allowMissingColumns=True), gap_micros
        )
        superseded_df = intervals_df.filter(
            col("is_stored") & (col("session_start") != col("joint_start"))
        )
        table.merge(
            _merge_sessions(intervals_df, col("joint_start")),
            batch_id,
            deleted=superseded_df,
        )

    valid_df = messages_df.select("channel", "date", "media").filter(
        all_not_null("channel", "date")
    )
    return start(
        for_each_batch(valid_df, upsert_sessions), store, "posting_sessions", every
    )


def _merge_sessions(intervals_df: DataFrame, group_key: Column) -> DataFrame:
    merged_df = intervals_df.groupBy("channel", group_key.alias("label")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.sum("media_messages").alias("media_messages"),
    )
    return merged_df.drop("label")


def _aggregate_time_buckets(messages_df: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate messages to one row per channel and time bucket.

    Each bucket is one session gap wide, so all of its messages belong to the same session.
    """
    intervals_df = messages_df.select(
        "channel",
        col("date").alias("session_start"),
        col("date").alias("session_end"),
        lit(1).alias("messages"),
        when(col("media"), 1).otherwise(0).alias("media_messages"),
    )
    start_micros = unix_micros("session_start")
    return _merge_sessions(intervals_df, start_micros - pmod(start_micros, gap_micros))


def _find_adjacent_sessions(
    sessions_df: DataFrame, buckets_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return the stored sessions within one session gap of the time range of their channel's new buckets."""
    bounds_df = buckets_df.groupBy("channel").agg(
        (unix_micros(F.min("session_start")) - gap_micros).alias("earliest"),
        (unix_micros(F.max("session_end")) + gap_micros).alias("latest"),
    )
    return (
        sessions_df.join(prepare_lookup(bounds_df), "channel")
        .filter(unix_micros("session_end") >= col("earliest"))
        .filter(unix_micros("session_start") <= col("latest"))
        .select(sessions_df.columns)
    )


def _with_session_start(intervals_df: DataFrame, gap_micros: int) -> DataFrame:
    """Add `joint_start`, the start of the merged session each interval belongs to. Intervals may overlap or nest."""
    channel_window = Window.partitionBy("channel").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        channel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        unix_micros("session_start") - unix_micros(prev_max_end) <= gap_micros
    )
    flagged_df = intervals_df.withColumn(
        "opened_at", when(~is_within_gap.eqNullSafe(True), col("session_start"))
    )
    return flagged_df.withColumn("joint_start", F.max("opened_at").over(channel_window))
