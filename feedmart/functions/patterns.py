"""Keyword matching with SQL wildcards.

In a keyword, % matches any sequence of characters, _ matches exactly one, and a backslash escapes the next
character. Spark's built-in LIKE rejects a backslash before a non-special character and can take exponential
time with many % wildcards, so keywords are compiled to regular expressions that never backtrack across a %.

The intermediate representation is a *pattern*: the lowercased keyword with its escapes resolved. Since it
contains no other uppercase letters, M (many) and O (one) serve as placeholders for the two wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    transform,
    translate,
)


def build_search_pattern(keyword: Column) -> Column:
    """Build a pattern that matches the keyword anywhere in lowercased text."""
    pattern = concat(lit("%"), lower(keyword), lit("%"))
    for escape, placeholder in (("\\\\", "B"), ("\\%", "P"), ("\\_", "U")):
        pattern = replace(pattern, lit(escape), lit(placeholder))
    pattern = translate(pattern, "%_BPU\\", "MO\\%_")
    # Only the last M in a run of wildcards matters. Drop the others to normalize equivalent searches.
    return regexp_replace(pattern, "M(?=O*M)", "")


def extract_longest_literal(pattern: Column) -> Column:
    """Return the longest wildcard-free substring of a pattern. Every matching text contains it."""
    literals = transform(
        split(pattern, "[MO]+"),
        lambda literal: struct(length(literal), literal.alias("piece")),
    )
    return array_max(literals)["piece"]


def least_length(pattern: Column) -> Column:
    """Return the minimum length of a text that matches the pattern."""
    return length(replace(pattern, lit("M")))


def is_substring_search(pattern: Column) -> Column:
    """Check whether the pattern is equivalent to a substring search for its longest literal."""
    return pattern.rlike(r"\AM([^MO]+M)?\z")


def pattern_to_regex(pattern: Column) -> Column:
    """Convert a pattern to an equivalent regular expression for lowercased text."""
    body = regexp_replace(pattern, r"\p{Punct}", r"\\$0")
    body = replace(translate(body, "O", "."), lit("M"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>"), body, lit(r"\z)"))


def matches_keyword(text: Column, keyword: str, literal: bool = False) -> Column:
    """Check whether the text contains the keyword (case-insensitive). Set `literal` to disable wildcards."""
    if literal or not set(keyword) & set("%_\\"):
        return lower(text).contains(lower(lit(keyword)))
    return rlike(lower(text), pattern_to_regex(build_search_pattern(lit(keyword))))
