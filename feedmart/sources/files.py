"""Distributed file I/O with one row per file. Every `root` is a qualified path and every `path` is relative to it.

Spark's file source skips empty files and names that start with a dot or an underscore, fails on names with a
colon, and cannot take its input paths from a DataFrame; its writers generate their own file names. Tasks therefore
list, read and write the lakes through Arrow's file systems.
"""

from __future__ import annotations

import errno
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from feedmart.frames import Record, map_records, create_df_from_records
from feedmart.session import parallelism

FILE_LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"

_TEMP_FILE_PREFIX = ".feedmart-draft-"
_FILES_PER_BATCH = 32
_ENTRY_SCHEMA = f"{FILE_LISTING_SCHEMA}, is_folder boolean"
_FILENAME_ERRNOS = (
    errno.EEXIST,
    errno.EILSEQ,
    errno.EINVAL,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
)


def is_filename_error(error: OSError) -> bool:
    """Return whether a file's name caused the error. Others, such as outages, must fail the task so it is retried."""
    return error.errno in _FILENAME_ERRNOS


class Folder:
    """File system access for a task, scoped to a qualified root path. Paths outside the root are rejected."""

    def __init__(self, root: str) -> None:
        if root.startswith("file:"):
            self._filesystem = arrow_fs.LocalFileSystem()
            self._base = root.removeprefix("file:")
        else:
            uri = quote(root.replace("s3a://", "s3://", 1), safe=":/@")
            self._filesystem, self._base = arrow_fs.FileSystem.from_uri(uri)
        self._has_folders = self._filesystem.type_name in ("local", "hdfs")

    def _resolve(self, path: str) -> str:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"path leads out of its folder: {path!r}")
        return f"{self._base}/{path}" if path else self._base

    def describe(self, path: str) -> Record | None:
        """Return a file's metadata, or None if this folder has no file at `path`."""
        try:
            info = self._filesystem.get_file_info(self._resolve(path))
        except ValueError:
            return None
        except OSError as error:
            if is_filename_error(error):
                return None
            raise
        return (
            {"path": path, "size_bytes": info.size, "modified_at": info.mtime}
            if info.is_file
            else None
        )

    def read(self, path: str) -> bytes:
        with self._filesystem.open_input_stream(
            self._resolve(path), compression=None
        ) as source:
            return source.read()

    def read_range(self, path: str, offset: int, size: int) -> bytes:
        with self._filesystem.open_input_file(self._resolve(path)) as source:
            return source.read_at(size, offset)

    def write(self, path: str, content: bytes) -> None:
        """Atomically create or replace a file. Readers never see a partial file, even if the task dies mid-write."""
        target_path = self._resolve(path)
        if not self._has_folders:
            self._put(target_path, content)
            return
        parent_folder = posixpath.dirname(target_path)
        temp_path = f"{parent_folder}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        self._filesystem.create_dir(parent_folder)
        self._put(temp_path, content)
        try:
            self._filesystem.move(temp_path, target_path)
        except OSError:
            self._filesystem.delete_file(temp_path)
            raise

    def entries(self, folder: str, recursive: bool) -> Iterator[Record]:
        """Yield a folder's files and subfolders or, if `recursive`, all files below it."""
        selector = arrow_fs.FileSelector(
            self._resolve(folder), allow_not_found=True, recursive=recursive
        )
        for info in self._filesystem.get_file_info(selector):
            path = info.path[len(self._base) :].lstrip("/")
            if info.is_file and not info.base_name.startswith(_TEMP_FILE_PREFIX):
                yield {
                    "path": path,
                    "size_bytes": info.size,
                    "modified_at": info.mtime,
                    "is_folder": False,
                }
            elif info.type == arrow_fs.FileType.Directory and not recursive:
                yield {"path": path, "is_folder": True}

    def _put(self, full_path: str, content: bytes) -> None:
        with self._filesystem.open_output_stream(full_path, compression=None) as sink:
            sink.write(content)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's binary `content` to its `path` under `root`."""

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        folder = Folder(root)
        for record in records:
            folder.write(record["path"], record["content"])
            yield {"path": record["path"]}

    written_df = map_records(
        files_df.select("path", "content"), write_partition, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def read_files(files_df: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add the `content` of the file at `path_col` under `root`, or null if it is missing or unreadable."""

    def read_partition(records: Iterator[Record]) -> Iterator[Record]:
        folder = Folder(root)
        for record in records:
            try:
                yield {**record, "content": folder.read(record[path_col])}
            except OSError as error:
                if not (
                    isinstance(error, FileNotFoundError | PermissionError)
                    or is_filename_error(error)
                ):
                    raise
                yield record

    schema = f"{files_df.schema.toNullable().toDDL()}, content binary"
    return map_records(
        _repartition_by_path(files_df, path_col),
        read_partition,
        schema,
        _FILES_PER_BATCH,
    )


def stat_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Return a `FILE_LISTING_SCHEMA` row for each `path` that is a file under `root`, without listing any folder."""

    def stat_partition(records: Iterator[Record]) -> Iterator[Record]:
        folder = Folder(root)
        return filter(None, (folder.describe(record["path"]) for record in records))

    return map_records(
        _repartition_by_path(paths_df, "path"), stat_partition, FILE_LISTING_SCHEMA
    )


def create_folder_entries(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Create a DataFrame of folder entries in the format that `expand_folders` expects."""
    return create_df_from_records(
        spark,
        ({"path": folder, "is_folder": True} for folder in folders),
        _ENTRY_SCHEMA,
    )


def expand_folders(entries_df: DataFrame, root: str) -> DataFrame:
    """Replace each `is_folder` entry with its direct children, then repartition all entries by path."""
    return _repartition_by_path(
        _list_children(entries_df, root, recursive=False), "path"
    )


def walk_folders(entries_df: DataFrame, root: str) -> DataFrame:
    """Return a `FILE_LISTING_SCHEMA` row for each file entry and for every file below each folder entry."""
    return _list_children(entries_df, root, recursive=True).drop("is_folder")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files below `root` as `FILE_LISTING_SCHEMA` rows, expanding two levels first to parallelize the walk."""
    return walk_folders(
        expand_folders(expand_folders(create_folder_entries(spark, [""]), root), root),
        root,
    )


def _list_children(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    def expand_partition(records: Iterator[Record]) -> Iterator[Record]:
        folder = Folder(root)
        for record in records:
            yield from (
                folder.entries(record["path"], recursive)
                if record["is_folder"]
                else [record]
            )

    return map_records(entries_df, expand_partition, _ENTRY_SCHEMA)


def _repartition_by_path(df: DataFrame, path_col: str) -> DataFrame:
    # Path rows are tiny, so Spark would put all the work in a few partitions. Repartitioning by the
    # path column itself is not enough: after a `distinct`, Spark optimizes that shuffle away as redundant.
    return df.repartition(parallelism(df.sparkSession), xxhash64(path_col))
