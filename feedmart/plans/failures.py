"""Persistent log of attachment download failures and image detection failures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from feedmart.sources.store import Store
from feedmart.sources.tables import Table

MEDIA_FAILURES_SCHEMA = "step string, run_date date, channel string, message_id bigint, reason string, file string, detail string"

_FAILURE_KEY = ["step", "run_date", "channel", "message_id"]


def media_failures(store: Store) -> Table:
    """Return the failure log table, with one row per message, run date and `step` (download or detect)."""
    return store.table("media_failures", MEDIA_FAILURES_SCHEMA)


def log_failed_downloads(store: Store, attachments_df: DataFrame) -> None:
    """Log the failures in a `MediaLake.save` report, skipping those already logged."""
    failed_df = attachments_df.filter(col("status") == "failed").withColumn(
        "step", lit("download")
    )
    renamed_df = failed_df.withColumnsRenamed(
        {"scrape_date": "run_date", "id": "message_id", "error": "detail"}
    )
    media_failures(store).append_absent(renamed_df, _FAILURE_KEY)


def log_failed_images(store: Store, outcomes_df: DataFrame, run_date: date) -> None:
    """Log messages with a missing or corrupt image, skipping those already logged for `run_date`."""
    failed_df = outcomes_df.filter(
        col("status").isin("not_found", "error")
    ).withColumns(
        {
            "step": lit("detect"),
            "run_date": lit(run_date),
            "reason": col("status"),
            "file": col("image_path"),
            "detail": coalesce(
                "error", lit("the media lake has no image for this message")
            ),
        }
    )
    media_failures(store).append_absent(failed_df, _FAILURE_KEY)
