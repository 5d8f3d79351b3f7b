"""Column expressions for lake paths, which are '/'-separated and relative to the lake root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    try_element_at,
    try_url_decode,
    url_encode,
    when,
)

from feedmart.functions.times import parse_iso_date

# File extensions treated as images.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp", "bmp", "tif", "tiff")

MAX_NAME_BYTES = 200

# Matches names that are empty, hidden from Spark, rejected by Hadoop or a file system, or look already escaped.
_UNSAFE_NAME_PATTERN = r"\A\z|\A[._]|[/:\x00]|%%"
_ESCAPE_MARKER = "%%"
_CONTINUATION_MARKER = "%%/%%"


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def parent_name(path: Column) -> Column:
    """Return the parent directory name, or null if there is none."""
    return try_element_at(split(path, "/"), lit(-2))


def scrape_date(path: Column) -> Column:
    """Parse the first path segment as a date, returning null if it is not a valid date."""
    return parse_iso_date(substring_index(path, "/", 1))


def extension(name: Column) -> Column:
    """Return the lowercase file extension, or an empty string if the name has no dot or only a leading one."""
    return lower(regexp_extract(name, r"(?s)\A.+\.([^.]*)\z", 1))


def has_image_ending(path: Column) -> Column:
    """Check whether a path ends with a dot and an image extension (case-insensitive)."""
    return path.rlike(rf"(?i)\.({'|'.join(IMAGE_EXTENSIONS)})\z")


def photo_path_suffix(channel: Column, time_token: Column) -> Column:
    """Build the path suffix of a message's photo, which is independent of the scrape date."""
    return concat(lit("/"), channel, lit("/photo_"), time_token, lit(".jpg"))


def photo_endings(path: Column) -> Column:
    """Return every suffix of a path that `photo_path_suffix` could produce, so suffix matching can use an equi-join.

    A path of standard depth has one suffix. Deeper paths have more because channel names may contain slashes.
    """
    return regexp_extract_all(path, lit(r"(?s)(?=(/.*/photo_[^/]*\.jpg\z))"), 1)


def is_safe_path_segment(name: Column) -> Column:
    """Check whether a name can be used unescaped as a single path segment, with no risk of path traversal."""
    return ~name.rlike(r"\A\.*\z|[/\x00]") & (octet_length(name) <= MAX_NAME_BYTES)


def escape_name(name: Column, ascii_only: bool = False) -> Column:
    """Escape a name so that it is valid in a file path and visible to Spark.

    Safe names are unchanged. Others are URL-encoded, prefixed with a marker and, if long, split into subdirectories.
    """
    unsafe_pattern = (
        rf"{_UNSAFE_NAME_PATTERN}|\P{{ASCII}}" if ascii_only else _UNSAFE_NAME_PATTERN
    )
    is_safe = ~name.rlike(unsafe_pattern) & (octet_length(name) <= MAX_NAME_BYTES)
    # The lookahead avoids splitting the file extension.
    chunked = regexp_replace(
        url_encode(name),
        rf"\G.{{{MAX_NAME_BYTES}}}(?=.{{8}})",
        f"$0{_CONTINUATION_MARKER}",
    )
    return when(is_safe, name).otherwise(concat(lit(_ESCAPE_MARKER), chunked))


def join_split_segments(path: Column) -> Column:
    """Remove continuation markers from long escaped names, so that every remaining '/' separates two names."""
    return replace(path, lit(_CONTINUATION_MARKER))


def unescape_name(name: Column) -> Column:
    """Decode a name produced by `escape_name`."""
    encoded = substr(join_split_segments(name), lit(len(_ESCAPE_MARKER) + 1))
    return coalesce(
        when(name.startswith(_ESCAPE_MARKER), try_url_decode(encoded)), name
    )
