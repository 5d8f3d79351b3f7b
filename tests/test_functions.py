"""Tests that compare column expressions with plain Python results on edge cases."""

import re
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lower, rlike

from feedmart.frames import create_df_from_records
from feedmart.functions import paths, patterns, text, times
from tests.odd_dataset import CHANNELS, PATH_UNSAFE_CHANNELS
from tests.support import at, settings, collect_tuples


def apply_column_function(spark, function, inputs, data_type="string"):
    df = create_df_from_records(
        spark, [{"value": value} for value in inputs], f"value {data_type}"
    )
    return [result for (result,) in collect_tuples(df.select(function(col("value"))))]


def assert_function_results(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    timestamps = [at("2025-03-09T02:30:00.25"), at("1969-12-31T23:59:59.5"), None]
    expected = {
        times.utc_day: [date(2025, 3, 9), date(1969, 12, 31), None],
        times.utc_midnight: [at("2025-03-09"), at("1969-12-31"), None],
        times.utc_month: [date(2025, 3, 1), date(1969, 12, 1), None],
        times.utc_hour: [2, 23, None],
        times.file_time_token: ["2025-03-09_02-30-00", "1969-12-31_23-59-59", None],
        times.format_iso_time: [
            "2025-03-09T02:30:00.25+00:00",
            "1969-12-31T23:59:59.5+00:00",
            None,
        ],
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        for function, results in expected.items():
            assert (
                apply_column_function(spark, function, timestamps, "timestamp")
                == results
            )
        assert apply_column_function(
            spark, times.parse_iso_time, ["2025-03-09T02:30:00"]
        ) == [at("2025-03-09T02:30")]


def test_parse_iso_time_handles_valid_and_invalid_formats(spark):
    valid = [
        *(
            "2025-03-01T01:45:24+03:00",
            "2025-03-01T01:45:24Z",
            "2025-03-01T01:45:24.123456-0530",
        ),
        *(
            "2025-03-01T01:45:24",
            "2025-03-01 01:45:24,5+03",
            "2025-03-01T01:45+03:00",
            "2025-03-01T01Z",
        ),
        *(
            "20250301T014524Z",
            "20250301T0145",
            "2024-02-29",
            "2025-W01-1",
            "2020W537T0145Z",
        ),
    ]
    invalid = [
        *(
            "",
            "2025",
            "2025-03",
            "10:30",
            "now",
            "epoch",
            "2025-3-1T01:45:24Z",
            " 2025-03-01T01:45:24Z",
        ),
        *(
            "2025-02-30T00:00:00Z",
            "2025-03-01T25:00:00Z",
            "2025-03-01T01:45:24+25:00",
            "0000-01-01",
        ),
        *(
            "2025-03-01T01:45:24 UTC",
            "2025-03-01T01:45:24Z\n",
            "2025-03-01T",
            "2025-W53-1",
            "2025-366",
            "2025-000",
        ),
    ]
    assert_function_results(
        spark,
        times.parse_iso_time,
        {"2024-366": at("2024-12-31"), "2025060T01+03": at("2025-02-28T22:00")},
    )
    assert_function_results(
        spark,
        times.parse_iso_time,
        {value: at(value) for value in valid} | dict.fromkeys(invalid),
    )


def test_path_component_extraction(spark):
    assert_function_results(
        spark,
        paths.extension,
        {
            "a.JPG": "jpg",
            "a.tar.gz": "gz",
            ".png": "",
            "..png": "png",
            "a.": "",
            "a": "",
        },
    )
    assert_function_results(
        spark, paths.parent_name, {"a/b/c": "b", "c": None, "/c": "", "a/b/": "b"}
    )
    assert_function_results(
        spark,
        paths.scrape_date,
        {"2024-02-29/a": date(2024, 2, 29), "2025-02-29/a": None, "2025-1-1/a": None},
    )
    assert_function_results(
        spark,
        paths.has_image_ending,
        {"a/.TiFF": True, "a.jpg.zip": False, "ajpg": False, "a.jpg\n": False},
    )
    suffix_cases = {
        "d/a/b/photo_1.jpg": ["/a/b/photo_1.jpg", "/b/photo_1.jpg"],
        "a/photo_1.jpg": [],
        "d/a/x.jpg": [],
    }
    assert_function_results(spark, paths.photo_endings, suffix_cases)


@pytest.mark.parametrize("ascii_only", [False, True])
def test_escaped_names_are_path_safe_and_round_trip(spark, ascii_only):
    rng = Random(0)
    fragments = ["%", "%%", "2F", "+", " ", "/", ":", ".", "_", "\0", "😀" * 30]
    names = [
        *CHANNELS,
        *PATH_UNSAFE_CHANNELS,
        *("".join(rng.choices(fragments, k=8)) for _ in range(500)),
    ]
    escaped = apply_column_function(
        spark, lambda name: paths.escape_name(name, ascii_only), names
    )
    assert "".join(escaped).isascii() == ascii_only
    assert apply_column_function(spark, paths.unescape_name, escaped) == names
    for segment in "/".join(escaped).split("/"):
        assert re.fullmatch(r"[^._:\0][^:\0]*", segment)
        assert len(f".{segment}.json.crc".encode()) <= 255


def test_escape_name_leaves_safe_names_unchanged(spark):
    assert_function_results(
        spark,
        paths.escape_name,
        {name: name for name in ("Crème 100%", "a+b.v2", "a%20b", "ዋጋ")},
    )


def test_text_extraction(spark):
    assert_function_results(
        spark,
        text.hashtags,
        {
            "#a#B #A_1, # #ዋጋ! ##x": ["a", "b", "a_1", "ዋጋ", "x"],
            "#ΟΔΟΣ": ["οδος"],
            None: None,
        },
    )
    assert_function_results(
        spark,
        text.handles,
        {"@One, (@one) me@mail.example é@two @a@b @@c @": ["one", "two", "a", "c"]},
    )
    assert_function_results(
        spark,
        text.link_hosts,
        {"HTTP://A.b../x http://a.b:8 https://. http://": ["a.b", "a.b"]},
    )
    assert_function_results(
        spark, text.words, {"a 500mg Écran_x 𝒜𝒜 𝒜": ["mg", "Écran", "𝒜𝒜"]}
    )


def matches_like_pattern(keyword, value):
    tokens = re.findall(r"\\.|.", f"%{keyword.lower()}%", re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(regex, value.lower(), re.DOTALL) is not None


def test_patterns_agree_with_naive_matcher(spark):
    rng = Random(0)
    alphabet = "%%__\\\\aMOB.(\n💊"
    keywords = {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(250)}
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(60)}
    pairs = [
        {"keyword": keyword, "text": value}
        for keyword, value in product(keywords, texts)
    ]
    pattern = patterns.build_search_pattern(col("keyword"))
    lower_text = lower("text")
    results_df = create_df_from_records(
        spark, pairs, "keyword string, text string"
    ).select(
        "*",
        rlike(lower_text, patterns.pattern_to_regex(pattern)),
        lower_text.contains(patterns.extract_longest_literal(pattern)),
        patterns.is_substring_search(pattern),
    )
    for keyword, value, matches, has_literal, is_substring_search in collect_tuples(
        results_df
    ):
        assert matches == matches_like_pattern(keyword, value), (keyword, value)
        assert (
            has_literal == matches if is_substring_search else has_literal >= matches
        ), (keyword, value)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    texts = ["a" * 4096, "a" * 4096 + "b"]
    assert apply_column_function(
        spark, lambda value: patterns.matches_keyword(value, "a%" * 49 + "b"), texts
    ) == [False, True]
