"""The media lake: attachments under `<yyyy-MM-dd>/<channel>/<file>`, stored in a folder or an archive table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
)

from feedmart import storage
from feedmart.frames import Record, map_records
from feedmart.functions import paths
from feedmart.operators.joins import (
    broadcast_if_small,
    prepare_lookup,
    estimate_total_bytes,
)
from feedmart.session import configure, small_python_batches
from feedmart.sources import files
from feedmart.sources.feed import SNAPSHOT_KEY, VISIT_KEY, has_attachment, newest_first
from feedmart.sources.folder_stream import stream_listings

_SIGHTING_KEY = [*VISIT_KEY, "id"]
_TARGET_KEY = [*_SIGHTING_KEY, "path"]
_WRITE_RESULT_SCHEMA = (
    "path string, size_bytes bigint, sha256 string, write_error string"
)


class MediaSource(Protocol):
    """A source of media files that can be listed without being read."""

    def files(self) -> DataFrame:
        """Return the `path`, `size_bytes` and `modified_at` of every file, including empty ones."""

    def files_near(self, messages_df: DataFrame) -> DataFrame:
        """Return at least those `files` that the messages can reference by `channel` or `file_path`."""

    def contents(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Return the `path` and `content` of the files at the distinct paths in `paths_df` (default: all files)."""


class MediaArchive:
    """A media lake stored as a table of `path`, `modified_at` and `content`."""

    def __init__(self, archive_df: DataFrame) -> None:
        self._archive = archive_df

    def files(self) -> DataFrame:
        size = octet_length("content").cast("bigint")
        return self._archive.select("path", size.alias("size_bytes"), "modified_at")

    def files_near(self, messages_df: DataFrame) -> DataFrame:
        return self.files()

    def contents(self, paths_df: DataFrame | None = None) -> DataFrame:
        df = self._archive.select("path", "content")
        return (
            df
            if paths_df is None
            else df.join(prepare_lookup(paths_df.select("path")), "path", "left_semi")
        )


class MediaLake:
    """A media lake stored in a folder. All listing, reading and writing runs on the executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = storage.qualify_path(spark, root)

    def files(self) -> DataFrame:
        # A scratch table computes the listing once and gives accurate size statistics; Spark would estimate one row.
        return storage.scratch_table(files.list_files(self.spark, self.root))

    def files_near(self, messages_df: DataFrame) -> DataFrame:
        """List only the messages' channel folders under each day, and look up directly referenced image paths."""
        direct_paths_df = messages_df.select(col("file_path").alias("path")).filter(
            paths.has_image_ending(col("path"))
        )
        channels_df = messages_df.select(
            substring_index("channel", "/", 1).alias("name")
        ).distinct()
        days_df = files.expand_folders(
            files.create_folder_entries(self.spark, [""]), self.root
        )
        folders_df = files.expand_folders(days_df, self.root).filter("is_folder")
        matched_df = folders_df.join(
            prepare_lookup(channels_df),
            paths.file_name(col("path")) == col("name"),
            "left_semi",
        )
        listing_df = files.walk_folders(matched_df, self.root).union(
            files.stat_files(direct_paths_df.distinct(), self.root)
        )
        return storage.scratch_table(listing_df)

    def contents(self, paths_df: DataFrame | None = None) -> DataFrame:
        return files.read_files(
            (self.files() if paths_df is None else paths_df).select("path"), self.root
        )

    def stream(self) -> DataFrame:
        """Return a stream in which each micro-batch lists all `files`."""
        return stream_listings(self.spark, self.root)

    def restore(self, archive_df: DataFrame) -> None:
        """Write archived files, given by `path` and `content`, to the lake."""
        files.write_files(archive_df, self.root)

    def save(
        self, feed: DataFrame, select_messages: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write the attachments of the selected messages and return a report row for each.

        `select_messages` filters the messages and adds their `scrape_date`. The `status` is stored, no_file (nothing
        to download) or failed, with a `reason` and the `error`. One failure does not affect other attachments, but a
        storage outage fails the job. File names depend only on the selected messages, so reruns are idempotent.
        Selection and naming use metadata only; the binary content is then written by the tasks that scan it.
        """
        planned_df = _assign_unique_paths(
            select_messages(_extract_attachment_metadata(feed)).filter("has_attachment")
        )
        has_path = col("path").isNotNull()
        planned_df, metrics = storage.materialize_with_metrics(
            planned_df,
            size=estimate_total_bytes(planned_df.select(_TARGET_KEY), has_path),
        )
        targets_df = broadcast_if_small(
            planned_df.filter(has_path).select(_TARGET_KEY), metrics["size"]
        )
        content = col("media.content")
        to_write_df = feed.join(targets_df, _SIGHTING_KEY).select(
            "path", content, sha2(content, 256).alias("sha256")
        )
        written_df = map_records(
            to_write_df,
            partial(_write_attachments, root=self.root),
            _WRITE_RESULT_SCHEMA,
        ).dropDuplicates(["path"])

        is_stored = col("sha256").isNotNull()
        has_write_error = col("write_error").isNotNull()
        reason = when(has_write_error, "bad_name").otherwise(col("fault.reason"))
        report_df = planned_df.join(written_df, "path", "left").select(
            *SNAPSHOT_KEY,
            "id",
            when(is_stored, "stored")
            .when(reason.isNotNull(), "failed")
            .otherwise("no_file")
            .alias("status"),
            when(is_stored, col("path")).alias("path"),
            "size_bytes",
            "sha256",
            "file",
            reason.alias("reason"),
            coalesce("write_error", "fault.error").alias("error"),
        )
        with small_python_batches(report_df.sparkSession):
            return storage.materialize(report_df)


def _extract_attachment_metadata(feed: DataFrame) -> DataFrame:
    """Return each feed row's key and attachment `file` name, with a `fault` if the file cannot be saved."""

    def build_error(reason: str, error: str) -> Column:
        return struct(lit(reason).alias("reason"), lit(error).alias("error"))

    file_name = col("media.file")
    first_error = (
        when(
            col("media.content").isNull(),
            build_error("no_content", "nothing was downloaded"),
        )
        .when(
            ~paths.is_safe_path_segment(file_name),
            build_error("bad_name", "unusable file name"),
        )
        .when(
            ~paths.is_safe_path_segment(col("channel")),
            build_error("bad_name", "unusable channel name"),
        )
    )
    metadata_cols = [
        has_attachment().alias("has_attachment"),
        file_name,
        when(file_name != "", first_error).alias("fault"),
    ]
    return feed.select(*_SIGHTING_KEY, "date", *metadata_cols)


def _assign_unique_paths(attachments: DataFrame) -> DataFrame:
    """Add a unique `path` to each attachment that can be saved.

    Names can only collide if they match after removing numbers in parentheses, so each such group (`family`)
    is processed independently.
    """

    def assign_paths(records: Iterator[Record]) -> Iterator[Record]:
        for (day, channel, _), group in groupby(
            records, itemgetter(*SNAPSHOT_KEY, "family")
        ):
            allocator = _UniqueNameAllocator()
            for record in group:
                is_savable = record["file"] and not record["fault"]
                yield {
                    **record,
                    "path": (
                        f"{day}/{channel}/{allocator.claim(record['file'])}"
                        if is_savable
                        else None
                    ),
                }

    normalized_name = regexp_replace("file", r" \(\d+\)", "")
    group_key = when(col("file") != "", normalized_name).otherwise(
        col("id").cast("string")
    )
    partitioned_df = attachments.withColumn("family", group_key).repartition(
        *SNAPSHOT_KEY, "family"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *SNAPSHOT_KEY, "family", *newest_first()
    )
    return map_records(
        sorted_df,
        assign_paths,
        f"{attachments.schema.toNullable().toDDL()}, path string",
    )


class _UniqueNameAllocator:
    """Allocates unique file names within a folder: 'a.jpg', then 'a (1).jpg', 'a (2).jpg' and so on."""

    def __init__(self) -> None:
        self._taken: set[str] = set()
        self._last_number: Counter[str] = Counter()

    def claim(self, requested_name: str) -> str:
        stem, dot, extension = (
            requested_name.rpartition(".")
            if "." in requested_name
            else (requested_name, "", "")
        )
        name = requested_name
        while name in self._taken:
            self._last_number[requested_name] += 1
            name = f"{stem} ({self._last_number[requested_name]}){dot}{extension}"
        self._taken.add(name)
        return name


def _write_attachments(attachments: Iterator[Record], root: str) -> Iterator[Record]:
    folder = files.Folder(root)
    for attachment in attachments:
        try:
            folder.write(attachment["path"], attachment["content"])
        except OSError as error:
            if not files.is_filename_error(error):
                raise
            yield {"path": attachment["path"], "write_error": str(error)}
        else:
            yield {
                "path": attachment["path"],
                "size_bytes": len(attachment["content"]),
                "sha256": attachment["sha256"],
            }


def media_manifest(listing_df: DataFrame) -> DataFrame:
    """Build a manifest from a file listing, parsing the scrape date, channel, name and file type from each path."""
    path = col("path")
    extension = paths.extension(paths.file_name(path))
    return listing_df.select(
        "path",
        paths.scrape_date(path).alias("scrape_date"),
        paths.parent_name(path).alias("channel"),
        paths.file_name(path).alias("file_name"),
        extension.alias("extension"),
        extension.isin(*paths.IMAGE_EXTENSIONS).alias("is_image"),
        "size_bytes",
    )
