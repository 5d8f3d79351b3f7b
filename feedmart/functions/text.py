"""Extract hashtags, handles, hosts and words from message text. Null input returns a null array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    transform,
)

_HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"
# The lookbehind excludes email addresses.
_HANDLE_PATTERN = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"
_LINK_HOST_PATTERN = r"(?i)https?://([A-Za-z0-9.-]*)"
_WORD_PATTERN = r"\p{L}{2,}"


def _extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    return transform(
        regexp_extract_all(text, lit(pattern), 1), lambda match: lower(match)
    )


def hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags, lowercased and without the '#'."""
    return array_distinct(_extract_lowercase_matches(text, _HASHTAG_PATTERN))


def handles(text: Column | str) -> Column:
    """Extract the distinct mentioned handles, lowercased and without the '@'."""
    return array_distinct(_extract_lowercase_matches(text, _HANDLE_PATTERN))


def link_hosts(text: Column | str) -> Column:
    """Extract the lowercased host of every HTTP(S) URL, stripping trailing dots and keeping duplicates."""
    hosts = transform(
        _extract_lowercase_matches(text, _LINK_HOST_PATTERN),
        lambda host: rtrim(host, lit(".")),
    )
    return array_remove(hosts, "")


def words(text: Column | str) -> Column:
    """Tokenize text into words of two or more letters, preserving case and duplicates."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)
