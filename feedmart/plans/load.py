"""Load the message lake into tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, zeroifnull

from feedmart.functions.times import timestamp_literal
from feedmart.operators.joins import with_counterparts
from feedmart.operators.ranking import first_per_group
from feedmart.sources.message_lake import MessageLake, snapshot_path
from feedmart.sources.snapshots import (
    parse_snapshots,
    get_rejected_snapshots,
    explode_snapshot_messages,
)
from feedmart.sources.store import Store
from feedmart.sources.tables import AppendResult, Table
from feedmart.storage import materialize_with_metrics

SIGHTINGS_SCHEMA = (
    "file_path string, element_no int, scrape_date date, channel string, id bigint, date timestamp, "
    "message string, from_id bigint, chat_id bigint, media boolean"
)

_logger = logging.getLogger(__name__)


def rejected_files(store: Store) -> Table:
    """Return the table of all lake files rejected by any job, with the rejection reason."""
    return store.table("rejected_files", "path string, reason string")


def sightings(store: Store) -> Table:
    """Return the table of all records from compacted lake files, partitioned by `scrape_date`."""
    return store.table("message_sightings", SIGHTINGS_SCHEMA)


@dataclass(frozen=True)
class LoadResult:
    """Files read and rows inserted by a load. `counts` contains `files`, `rejected`, `offered` and `inserted`."""

    files: DataFrame
    inserted: DataFrame
    counts: dict[str, int]

    @property
    def rejected(self) -> DataFrame:
        return get_rejected_snapshots(self.files)


def load_day(
    lake: MessageLake, store: Store, run_date: date, loaded_at: datetime | None = None
) -> LoadResult:
    """Load the files for one scrape date. Nothing is loaded if its directory does not exist."""
    return load_days(lake, store, run_date, run_date, loaded_at)


def load_days(
    lake: MessageLake,
    store: Store,
    first: date | None = None,
    last: date | None = None,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Load a range of scrape dates, defaulting to all dates.

    Paths are prefixed with the date, so one pass in path order is equivalent to loading each day chronologically.
    """
    return load_files(lake.read(lake.days(first, last)), store, loaded_at)


def load_files(
    files_df: DataFrame,
    store: Store,
    loaded_at: datetime | None = None,
    precedence: Sequence[str] = (),
) -> LoadResult:
    """Append messages with new keys from snapshot files, and log any rejected files.

    The raw table is created if it does not exist. The load is insert-only and idempotent. Records are deduplicated
    by key, keeping the first when ordered by the files' `precedence` columns, snapshot path and position.
    """
    key_cols = ["id", *store.id_scope]
    parsed_df, counts = _parse_and_log_rejects(files_df, store)
    lake_order = [snapshot_path(col("channel"), lit(0)), "part", "element_no"]
    deduped_df = first_per_group(
        explode_snapshot_messages(parsed_df, "part", *precedence),
        key_cols,
        [*precedence, *lake_order],
    )
    messages_df = deduped_df.withColumn(
        "loaded_at", timestamp_literal(loaded_at)
    ).select(store.raw_messages.columns)
    if counts["offered"]:
        # Sort within files so that single-channel queries can skip the row groups of other channels.
        append_result = store.raw_messages.append_absent(
            messages_df, key_cols, lambda df: df.sortWithinPartitions("channel", "date")
        )
    else:
        append_result = AppendResult(messages_df, 0)
        store.raw_messages.create()
    counts["inserted"] = append_result.row_count
    _logger.info("loaded messages into %s: %s", store.raw_messages.path, counts)
    return LoadResult(parsed_df, append_result.rows, counts)


def reconcile_file_counts(load_result: LoadResult, store: Store) -> DataFrame:
    """Break down each file's `offered` record count by outcome for a completed load.

    Each record is counted as `inserted`, `repeated` (a duplicate of a message stored under the file's channel)
    or `collided` (dropped because a message from another channel has the same id).
    """
    key_cols = ["id", *store.id_scope]
    incoming_df = (
        explode_snapshot_messages(load_result.files)
        .groupBy("file_path", "channel", "id")
        .count()
    )
    incoming_df, stored_df = with_counterparts(
        incoming_df, store.raw_messages.read(), key_cols
    )
    matched_df = incoming_df.join(
        stored_df.select(*key_cols, col("channel").alias("owner")), key_cols
    )
    collisions_df = matched_df.filter(~col("channel").eqNullSafe(col("owner")))
    collision_counts_df = collisions_df.groupBy("file_path").agg(
        F.sum("count").alias("collided")
    )
    insert_counts_df = load_result.inserted.groupBy("file_path").agg(
        count("*").alias("inserted")
    )
    duplicate_count = col("offered") - col("inserted") - col("collided")
    return (
        load_result.files.withColumns(
            {"accepted": col("status") == "ok", "offered": col("elements")}
        )
        .join(insert_counts_df.withColumnRenamed("file_path", "path"), "path", "left")
        .join(
            collision_counts_df.withColumnRenamed("file_path", "path"), "path", "left"
        )
        .fillna(0, ["offered", "inserted", "collided"])
        .select(
            "path",
            "accepted",
            "offered",
            "inserted",
            duplicate_count.alias("repeated"),
            "collided",
        )
    )


def compact_days(
    lake: MessageLake, store: Store, first: date | None = None, last: date | None = None
) -> dict[str, int]:
    """Compact a range of scrape dates into the typed `message_sightings` table, overwriting only those partitions."""
    days = lake.days(first, last)
    parsed_df, counts = _parse_and_log_rejects(lake.read(days), store)
    non_empty_days = (
        parsed_df.filter(col("elements") > 0).agg(collect_set("scrape_date")).first()[0]
    )
    sightings(store).replace_days(
        explode_snapshot_messages(parsed_df),
        "scrape_date",
        emptied=set(days) - set(non_empty_days),
    )
    return counts


def _parse_and_log_rejects(
    files_df: DataFrame, store: Store
) -> tuple[DataFrame, dict[str, int]]:
    parsed_df, counts = materialize_with_metrics(
        parse_snapshots(files_df),
        files=count("*"),
        rejected=count_if(col("status") != "ok"),
        offered=zeroifnull(F.sum("elements")),
    )
    if counts["rejected"]:
        rejects_table = rejected_files(store)
        rejects_table.append(
            get_rejected_snapshots(parsed_df).subtract(rejects_table.read())
        )
    return parsed_df, counts
