"""Join messages to files in the media lake.

A message matches a file either directly, through its `file_path`, or by name: photos are saved as
`.../<channel>/photo_<UTC time of the post>.jpg`. Messages with the same channel and second thus share a photo.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from feedmart.functions.paths import photo_path_suffix, photo_endings
from feedmart.functions.times import file_time_token
from feedmart.operators.joins import join_within_scope, prepare_lookup
from feedmart.storage import materialize
from feedmart.vision.images import filter_image_files


def _expected_photo_suffix() -> Column:
    return photo_path_suffix(col("channel"), file_time_token("date"))


def get_pending_messages(
    messages: DataFrame, detections: DataFrame, id_scope: Sequence[str] = ()
) -> DataFrame:
    """Return the media messages that have no detections yet."""
    return _join_media_messages_to_detections(
        messages, detections, id_scope, "left_anti"
    )


def labelled_messages(
    messages: DataFrame, detections: DataFrame, id_scope: Sequence[str] = ()
) -> DataFrame:
    """Return the media messages that have at least one detection."""
    return _join_media_messages_to_detections(
        messages, detections, id_scope, "left_semi"
    )


def _join_media_messages_to_detections(
    messages: DataFrame, detections: DataFrame, id_scope: Sequence[str], how: str
) -> DataFrame:
    detection_keys = detections.select("message_id", *id_scope).distinct()
    media_messages = messages.filter("media").select(
        col("id").alias("message_id"), "channel", "date", "file_path"
    )
    return join_within_scope(
        media_messages, detection_keys, "message_id", id_scope, how
    )


def _explode_join_keys(direct_path: Column, suffixes: Column) -> Column:
    """Explode a path and its photo suffixes into (`is_direct`, `target`) keys for joining messages to files."""

    def make_key(is_direct: bool, target: Column) -> Column:
        return struct(lit(is_direct).alias("is_direct"), target.alias("target"))

    suffix_keys = transform(suffixes, lambda suffix: make_key(False, suffix))
    return inline(concat(array(make_key(True, direct_path)), suffix_keys))


def _get_file_join_keys(files: DataFrame) -> DataFrame:
    path = col("path")
    return files.select(path, _explode_join_keys(path, photo_endings(path)))


def with_image_paths(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Add the image that each message matches directly (`direct_path`) and by name (`photo_path`).

    If a photo was downloaded more than once, the earliest download is used.
    """
    image_lookup = prepare_lookup(
        _get_file_join_keys(filter_image_files(files))
        .groupBy("is_direct", "target")
        .agg(F.min("path").alias("path"))
    )
    direct_lookup = image_lookup.filter("is_direct").select(
        col("path").alias("direct_path")
    )
    name_lookup = image_lookup.filter(~col("is_direct")).select(
        "target", col("path").alias("photo_path")
    )
    return (
        messages.join(direct_lookup, col("file_path") == col("direct_path"), "left")
        .join(name_lookup, _expected_photo_suffix() == col("target"), "left")
        .drop("target")
    )


def locate_images(pending: DataFrame, files: DataFrame) -> DataFrame:
    """Return each pending message's `image_path` and its match type (`found_by`): direct, name or not_found."""
    direct_path = col("direct_path")
    photo_path = col("photo_path")
    found_by = (
        when(direct_path.isNotNull(), "direct")
        .when(photo_path.isNotNull(), "name")
        .otherwise("not_found")
    )
    return with_image_paths(pending, files).select(
        "message_id",
        "channel",
        file_time_token("date").alias("time_token"),
        coalesce(direct_path, photo_path).alias("image_path"),
        found_by.alias("found_by"),
    )


def reconcile_media(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the media `messages` that reference each file, and set `copy_of` to the original path for duplicates.

    A duplicate has the same `content` and, apart from the scrape date, the same `path` as an earlier file.
    Contents are compared by SHA-256, so they are read once and never shuffled.
    """
    path_without_date = regexp_replace("path", r"\A[^/]*/", "")
    file_metadata = materialize(
        files.select(
            "path",
            octet_length("content").cast("bigint").alias("size_bytes"),
            concat(unhex(sha2("content", 256)), path_without_date.cast("binary")).alias(
                "identity"
            ),
        )
    )
    duplicate_groups = (
        file_metadata.groupBy("identity")
        .agg(F.min("path").alias("original"), count("*").alias("files"))
        .filter(col("files") > 1)
    )
    return (
        file_metadata.join(prepare_lookup(duplicate_groups), "identity", "left")
        .join(_count_referencing_messages(file_metadata, messages), "path", "left")
        .fillna(0, "messages")
        .select(
            "path",
            "size_bytes",
            "messages",
            nullif("original", "path").alias("copy_of"),
        )
    )


def _count_referencing_messages(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the media messages that reference each `path`. A message matching both ways counts once, by name."""
    file_path = col("file_path")
    suffix = col("ending")
    direct_only_path = when(~file_path.endswith(suffix).eqNullSafe(True), file_path)
    reference_counts = (
        messages.filter("media")
        .withColumn("ending", _expected_photo_suffix())
        .select(_explode_join_keys(direct_only_path, array(suffix)))
        .groupBy("is_direct", "target")
        .count()
    )
    matched_files = _get_file_join_keys(files).join(
        reference_counts, ["is_direct", "target"]
    )
    return matched_files.groupBy("path").agg(F.sum("count").alias("messages"))
