"""The message lake: a folder with one JSON snapshot per scrape day and channel.

A visit collected without a cap stores additional parts in `<day>/%%part-<n>/<channel>.json`, numbered from 1.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
    zeroifnull,
)

from feedmart import storage
from feedmart.functions.paths import escape_name, unescape_name, join_split_segments
from feedmart.session import configure
from feedmart.sources.files import (
    create_folder_entries,
    read_files,
    walk_folders,
    write_files,
)
from feedmart.sources.folder_stream import stream_listings
from feedmart.sources.snapshots import encode_snapshots, parse_snapshot_path

_PART_FOLDER_PREFIX = "%%part-"
_PART_FOLDER_PATTERN = rf"\A([^/]+)/{_PART_FOLDER_PREFIX}(\d{{1,9}})(?=/)"


def _parse_folder_date(name: str) -> date | None:
    try:
        return (
            date.fromisoformat(name) if re.fullmatch(r"\d{4}-\d\d-\d\d", name) else None
        )
    except ValueError:
        return None


def snapshot_path(channel: Column, part: Column) -> Column:
    """Build the path of one part of a channel's snapshot for the row's `scrape_date`."""
    part_folder = when(part > 0, concat(lit(_PART_FOLDER_PREFIX), part.cast("string")))
    return concat_ws(
        "/",
        col("scrape_date").cast("string"),
        part_folder,
        concat(channel, lit(".json")),
    )


def filter_snapshot_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to snapshots, with `stored_path`, `modified_at`, `scrape_date`, `channel`, `part` and `path`."""
    rejoined_path = join_split_segments(col("stored_path"))
    return (
        listing_df.select(col("path").alias("stored_path"), "modified_at")
        .withColumns(
            parse_snapshot_path(
                regexp_replace(rejoined_path, _PART_FOLDER_PATTERN, "$1")
            )
        )
        .filter(col("channel").isNotNull())
        .withColumn("channel", unescape_name(col("channel")))
        .withColumn(
            "part",
            zeroifnull(
                regexp_extract(rejoined_path, _PART_FOLDER_PATTERN, 2).try_cast("int")
            ),
        )
        .withColumn("path", snapshot_path(col("channel"), col("part")))
    )


class MessageLake:
    """Reads and writes snapshot files. Names are escaped on write where needed and unescaped on read."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = storage.qualify_path(spark, root)
        self._ascii_only = not storage.supports_unicode_paths(spark, root)

    def days(self, first: date | None = None, last: date | None = None) -> list[date]:
        """Return the scrape days that have a folder, oldest first, optionally within inclusive bounds."""
        days = filter(
            None,
            map(_parse_folder_date, storage.list_child_names(self.spark, self.root)),
        )
        return sorted(day for day in days if (first or day) <= day <= (last or day))

    def write(self, messages_df: DataFrame) -> None:
        """Write flattened snapshot messages by `part`, overwriting only the files they belong to."""
        escaped_channel = escape_name(col("channel"), self._ascii_only)
        self._put(
            encode_snapshots(messages_df), snapshot_path(escaped_channel, col("part"))
        )

    def restore(self, archive_df: DataFrame) -> None:
        """Write archived files, given by `path` and text `content`, whether or not they are valid snapshots."""

        def escape_segment(name: Column) -> Column:
            # If escaped, a bare extension would be mistaken for the snapshot of a channel with an empty name.
            return when(name == ".json", name).otherwise(
                escape_name(name, self._ascii_only)
            )

        self._put(
            archive_df, array_join(transform(split("path", "/"), escape_segment), "/")
        )

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the snapshots for the given days, with their `content`. Only those days' folders are listed."""
        folders_df = create_folder_entries(
            self.spark, (day.isoformat() for day in days)
        )
        return self.with_content(
            filter_snapshot_files(walk_folders(folders_df, self.root))
        )

    def with_content(self, snapshots_df: DataFrame) -> DataFrame:
        """Add each snapshot's text as `content`. Unreadable files get null, which causes a load to reject them."""
        return read_files(snapshots_df, self.root, "stored_path").withColumn(
            "content", col("content").cast("string")
        )

    def stream(self) -> DataFrame:
        """Return a stream in which each micro-batch lists all snapshots, regardless of their folder's date."""
        return filter_snapshot_files(stream_listings(self.spark, self.root))

    def _put(self, files_df: DataFrame, stored_path: Column) -> None:
        write_files(
            files_df.select(stored_path.alias("path"), col("content").cast("binary")),
            self.root,
        )
