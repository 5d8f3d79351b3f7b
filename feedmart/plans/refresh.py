"""Incrementally refresh all four marts from newly ingested rows, keeping channel surrogate keys stable.

Each table's version is a high-water mark on ingestion time, in epoch microseconds. Rows and watermark are therefore
committed atomically, and if a run fails between two tables, the next run resumes each from its own watermark.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from feedmart.functions.times import to_epoch_micros
from feedmart.operators.joins import join_null_safe
from feedmart.sources.store import Store
from feedmart.sources.tables import VersionedTable
from feedmart.storage import materialize
from feedmart.warehouse import marts
from feedmart.warehouse.staging import stage_messages

_AUDIT_FIELDS = "created_at timestamp, updated_at timestamp, merged_until timestamp"
_CHANNELS_SCHEMA = f"channel_id bigint, channel string, chat_id bigint, {_AUDIT_FIELDS}"
_DATES_SCHEMA = (
    "date_id date, year int, month int, day int, yyyymmdd int, day_name string, day_of_week int, month_name string, "
    f"week_start date, month_start date, quarter_start date, year_start date, {_AUDIT_FIELDS}"
)
_FACT_KEY_FIELDS = "message_id bigint, channel_id bigint, date_id date"
_MESSAGES_SCHEMA = (
    f"{_FACT_KEY_FIELDS}, message_text string, media boolean, has_url boolean, has_hashtag boolean, has_mention boolean, "
    f"message_date date, {_AUDIT_FIELDS}"
)
_DETECTIONS_SCHEMA = (
    f"{_FACT_KEY_FIELDS}, object_class string, confidence double, {_AUDIT_FIELDS}"
)


class LiveMarts(NamedTuple):
    """The marts maintained by `refresh_warehouse`. `merged_until` identifies the refresh that last wrote a row."""

    dim_channels: VersionedTable
    dim_dates: VersionedTable
    fct_messages: VersionedTable
    fct_image_detections: VersionedTable


def live_marts(store: Store) -> LiveMarts:
    """Return the store's incremental marts, which are separate from those published by a full build."""
    message_key = ["message_id", *store.id_scope]
    detection_key = [*message_key, "object_class", "confidence"]
    return LiveMarts(
        store.versioned_table(
            "live_marts/dim_channels",
            _CHANNELS_SCHEMA,
            ["channel_id"],
            insert_only=True,
        ),
        store.versioned_table(
            "live_marts/dim_dates", _DATES_SCHEMA, ["date_id"], insert_only=True
        ),
        store.versioned_table(
            "live_marts/fct_messages", store.scoped(_MESSAGES_SCHEMA), message_key
        ),
        store.versioned_table(
            "live_marts/fct_image_detections",
            store.scoped(_DETECTIONS_SCHEMA),
            detection_key,
        ),
    )


def refresh_warehouse(store: Store, stored_before: datetime | None = None) -> None:
    """Merge messages and detections ingested since the last refresh into `live_marts`, including late-arriving ones.

    By default all stored rows are merged, in which case no job may write to the raw tables concurrently.
    """
    now = datetime.now(UTC)
    if stored_before and to_epoch_micros(stored_before) > to_epoch_micros(now):
        raise ValueError(
            "stored_before lies in the future, so rows stored until then would never be merged"
        )
    messages = store.raw_messages.read()
    detections = store.raw_detections.read()
    tables = live_marts(store)
    if stored_before is None:
        versions = [table.version() for table in tables]
        ingest_times = messages.select("loaded_at").union(
            detections.select("detected_at")
        )
        pending = _filter_stored_since(
            None if None in versions else min(versions), ingest_times, "loaded_at"
        )
        new_watermark = pending.agg(unix_micros(F.max("loaded_at")) + 1).first()[0]
    else:
        new_watermark = to_epoch_micros(stored_before)
    if new_watermark is None:
        return

    def filter_increment(
        since: int | None, rows: DataFrame, time_col: str
    ) -> DataFrame:
        return _filter_stored_since(since, rows, time_col).filter(
            col(time_col) < timestamp_micros(lit(new_watermark))
        )

    def stage_increment(since: int | None) -> DataFrame:
        return stage_messages(filter_increment(since, messages, "loaded_at"))

    @cache
    def get_channel_spans(since: int | None) -> DataFrame:
        """Return each channel's min and max date. Both dimensions share one scan unless their watermarks differ."""
        span = array(F.min("date"), F.max("date")).alias("span")
        return materialize(stage_increment(since).groupBy(*marts.CHANNEL_KEY).agg(span))

    def build_message_facts(since: int | None) -> DataFrame:
        dimensions = tables.dim_channels.read(), tables.dim_dates.read()
        return marts.fct_messages(
            stage_increment(since), *dimensions, now, store.id_scope
        )

    change_builders = (
        lambda since: _build_new_channels(
            get_channel_spans(since), tables.dim_channels.read(), now
        ),
        lambda since: _new_days(get_channel_spans(since), tables.dim_dates.read(), now),
        build_message_facts,
        lambda since: _detection_facts(
            filter_increment(since, detections, "detected_at"),
            stage_increment(since),
            store,
            now,
        ),
    )
    for table, build_changes in zip(tables, change_builders, strict=True):
        if not table.has_reached(new_watermark):
            changes = build_changes(table.version())
            table.merge(
                changes.withColumn(
                    "merged_until", timestamp_micros(lit(new_watermark))
                ),
                new_watermark,
            )


def _filter_stored_since(
    since_micros: int | None, rows: DataFrame, time_col: str
) -> DataFrame:
    return (
        rows
        if since_micros is None
        else rows.filter(col(time_col) >= timestamp_micros(lit(since_micros)))
    )


def _build_new_channels(
    spans: DataFrame, existing: DataFrame, now: datetime
) -> DataFrame:
    channel_keys = spans.select(*marts.CHANNEL_KEY)
    new_channels = marts.dim_channels(
        join_null_safe(channel_keys, existing, marts.CHANNEL_KEY, "left_anti"), now
    )
    max_id = existing.agg(F.max("channel_id")).first()[0] or 0
    return new_channels.withColumn("channel_id", col("channel_id") + max_id)


def _new_days(spans: DataFrame, existing: DataFrame, now: datetime) -> DataFrame:
    dates = spans.select(explode("span").alias("date")).union(
        existing.select(col("date_id").cast("timestamp"))
    )
    return marts.dim_dates(dates, now).join(existing, "date_id", "left_anti")


def _detection_facts(
    detections: DataFrame, staged_messages: DataFrame, store: Store, now: datetime
) -> DataFrame:
    """Build facts for new detections, and for orphaned ones whose dimension keys come from a newly staged message."""
    tables = live_marts(store)
    key = ["message_id", *store.id_scope]
    has_dim_keys = col("channel_id").isNotNull() | col("date_id").isNotNull()
    orphans = tables.fct_image_detections.read().filter(~has_dim_keys)
    matched_orphans = join_null_safe(
        orphans,
        staged_messages.withColumnRenamed("id", "message_id").select(*key),
        key,
        "left_semi",
    )

    columns = [*key, "object_class", "confidence"]
    candidates = detections.select(*columns, lit(True).alias("is_new")).union(
        matched_orphans.select(*columns, lit(False))
    )
    candidates, message_facts = tables.fct_messages.with_counterparts(candidates)
    facts = marts.fct_image_detections(
        candidates, message_facts, now, store.id_scope, carried=["is_new"]
    )
    return facts.filter(col("is_new") | has_dim_keys).drop("is_new")
