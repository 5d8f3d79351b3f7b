"""Validate and process a log of report requests in a single batch job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    lower,
    rlike,
    sequence,
    when,
)

from feedmart.functions import patterns
from feedmart.operators.joins import broadcast_if_small, prepare_lookup
from feedmart.operators.matching import match_substrings
from feedmart.operators.ranking import top_n_per_group
from feedmart.reports import core
from feedmart.storage import materialize

OK = 200
NOT_FOUND = 404
INVALID_ARGUMENT = 422


def _is_report_type(report: str) -> Column:
    return col("report") == report


def _has_valid_limit() -> Column:
    return coalesce(col("row_limit").between(*core.LIMIT_BOUNDS), lit(True))


def _has_valid_keyword() -> Column:
    return coalesce(length("keyword").between(*core.KEYWORD_LENGTH_BOUNDS), lit(False))


def _effective_limit() -> Column:
    return when(
        _is_report_type("top_products"),
        coalesce("row_limit", lit(core.DEFAULT_PRODUCT_LIMIT)),
    ).when(
        _is_report_type("search_messages"),
        coalesce("row_limit", lit(core.DEFAULT_SEARCH_LIMIT)),
    )


def get_request_outcomes(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each request's status code, plus the effective limit for successful product and search requests."""

    def ok_if(condition: Column, error_status: int) -> Column:
        return when(condition, OK).otherwise(error_status)

    status = (
        when(
            _is_report_type("top_products"), ok_if(_has_valid_limit(), INVALID_ARGUMENT)
        )
        .when(
            _is_report_type("search_messages"),
            ok_if(_has_valid_limit() & _has_valid_keyword(), INVALID_ARGUMENT),
        )
        .when(_is_report_type("channel_activity"), ok_if(col("is_stored"), NOT_FOUND))
        .otherwise(NOT_FOUND)
    )
    channels = messages.select("channel").distinct().withColumn("is_stored", lit(True))
    with_status = requests.join(prepare_lookup(channels), "channel", "left").withColumn(
        "status", status
    )
    limit = when(col("status") == OK, _effective_limit())
    return with_status.select(
        "request_id", "report", "status", limit.alias("effective_limit")
    ).distinct()


def get_searched_keywords(requests: DataFrame) -> DataFrame:
    """Return the distinct lowercased search keywords of valid length in a `needle` column."""
    searches = requests.filter(
        _is_report_type("search_messages") & _has_valid_keyword()
    )
    return searches.select(lower("keyword").alias("needle")).distinct()


def run_search_requests(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Run all valid search requests, with the same results as calling `search_messages` for each.

    Patterns are deduplicated and matched in a single scan: a text is only tested against patterns whose
    longest literal substring it contains. Matches are ranked using only date and id, the text is joined back
    for each pattern's top matches, and each request's limit is applied last.
    """
    valid_requests = requests.filter(
        _is_report_type("search_messages") & _has_valid_keyword() & _has_valid_limit()
    )
    searches = valid_requests.select(
        "request_id",
        patterns.build_search_pattern(col("keyword")).alias("pattern"),
        _effective_limit().alias("row_limit"),
    )
    distinct_patterns = searches.select("pattern").distinct()
    distinct_patterns = materialize(
        distinct_patterns.withColumn(
            "needle", patterns.extract_longest_literal(col("pattern"))
        )
    )
    texts = core.to_search_results(messages)
    has_literal = col("needle") != ""
    matches = _match_literal_patterns(texts, distinct_patterns.filter(has_literal))
    matches = matches.union(
        _match_wildcard_only_patterns(texts, distinct_patterns.filter(~has_literal))
    )
    top_matches = top_n_per_group(
        matches, ["pattern"], core.search_order(), core.LIMIT_BOUNDS[1]
    )

    result_columns = ("place", "message_id", "channel", "text", "date")
    results = texts.join(prepare_lookup(top_matches.drop("date")), "message_id").select(
        "pattern", *result_columns
    )
    return (
        searches.distinct()
        .join(prepare_lookup(results), "pattern")
        .filter(col("place") <= col("row_limit"))
        .select("request_id", *result_columns)
    )


def _match_literal_patterns(texts: DataFrame, search_patterns: DataFrame) -> DataFrame:
    """Return `pattern`, `message_id` and `date` for all matches of patterns with a literal substring (`needle`)."""
    pattern = col("pattern")
    regex = when(
        ~patterns.is_substring_search(pattern), patterns.pattern_to_regex(pattern)
    )
    pattern_lookup = broadcast_if_small(search_patterns.withColumn("regex", regex))
    candidates = match_substrings(texts, "text", search_patterns).join(
        pattern_lookup, "needle"
    )
    matches = candidates.filter(col("regex").isNull() | rlike(lower("text"), "regex"))
    return matches.select("pattern", "message_id", "date")


def _match_wildcard_only_patterns(
    texts: DataFrame, search_patterns: DataFrame
) -> DataFrame:
    """Return `pattern`, `message_id` and `date` for the top matches of wildcard-only patterns.

    These patterns only require a minimum text length, which cannot exceed the maximum keyword length. Lengths
    are therefore capped at that maximum, and only the top-ranked texts of each length need to be considered.
    """
    capped_length = least(length(lower("text")), lit(core.KEYWORD_LENGTH_BOUNDS[1]))
    text_lengths = texts.filter(col("text").isNotNull()).select(
        "message_id", "date", capped_length.alias("length")
    )
    top_per_length = top_n_per_group(
        text_lengths, ["length"], core.search_order(), core.LIMIT_BOUNDS[1]
    )
    candidates = top_per_length.withColumn(
        "least_length", explode(sequence(lit(0), "length"))
    )
    pattern_lengths = search_patterns.withColumn(
        "least_length", patterns.least_length(col("pattern"))
    )
    return candidates.join(broadcast(pattern_lengths), "least_length").select(
        "pattern", "message_id", "date"
    )
