"""Tests for suffix arrays, checked against naive sorting, and the repetition filters built on them."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.queries import repetition_report
from feedmart.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    with_repetition_metrics,
)
from feedmart.llm.suffix_arrays import maximal_repeats, suffix_array
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_column_by_id,
    documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import read_records, sorted_tuples, values

SEQUENCES = st.lists(st.integers(0, 2), max_size=60).map(lambda symbols: [*symbols, 9])


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.integers(1, 5))
def test_maximal_repeats_match_brute_force(symbols, min_length):
    text = "".join(map(str, symbols))
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + min_length, len(text))
    ]
    repeated = {
        (start, end)
        for start, end in spans
        if text.find(text[start:end]) != text.rfind(text[start:end])
    }
    maximal = sorted(
        (start, end)
        for start, end in repeated
        if not {(start - 1, end), (start, end + 1)} & repeated
    )
    assert (
        list(zip(*maximal_repeats(np.array(symbols), min_length), strict=True))
        == maximal
    )


def test_spans_cover_every_occurrence_using_code_point_offsets(spark):
    text = "é ab 😀 c x ab 😀\nc y"
    (metrics,) = values(
        with_repetition_metrics(
            documents(spark, [text]), RepetitionRules(3, 1, 100, 100)
        ),
        "repetition",
    )
    assert [text[span["start"] : span["end"]] for span in metrics.pop("spans")] == [
        "ab 😀 c",
        "ab 😀\nc",
    ]
    assert metrics == dict(
        n_words=9,
        word_chars=11,
        repeated_words=6,
        repeated_chars=8,
        longest_repeat=3,
        passes=True,
    )


def test_thresholds_are_inclusive(spark):
    def repeat_with_filler(passage, n_filler_words):
        return f"{passage} {generate_random_text(1, n_filler_words)} {passage}"

    long_words = " ".join(f"{i}{'x' * 60}" for i in range(8))
    should_pass = {
        generate_random_text(2, 20): True,
        generate_random_text(2, 19): False,
        repeat_with_filler(" ".join("abcdefghijklmno"), 70): True,
        repeat_with_filler(" ".join("abcdefghijklmno"), 69): False,
        repeat_with_filler(long_words, 400): True,
        repeat_with_filler(long_words, 100): False,
        repeat_with_filler(generate_random_text(3, 200), 2000): True,
        repeat_with_filler(generate_random_text(3, 201), 2000): False,
    }
    assert set(
        values(drop_repetitive(documents(spark, list(should_pass))), "text")
    ) == set(filter(should_pass.get, should_pass))


def test_ignores_repeats_across_documents(spark):
    docs_df = documents(
        spark, [generate_random_text(1, 50)] * 3 + [None, ""], ids=[1, 1, None, 2, 3]
    )
    assert sorted_tuples(
        with_repetition_metrics(docs_df),
        "doc_id",
        "repetition.repeated_words",
        "repetition.passes",
    ) == [
        (1, 0, True),
        (1, 0, True),
        (2, 0, False),
        (3, 0, False),
        (None, 0, True),
    ]


def test_very_long_texts_are_not_truncated(spark):
    texts = [
        "spam " * 400_000,
        f"{generate_random_text(1, 300_000)} {generate_random_text(1, 250)}",
        "short",
    ]
    assert collect_column_by_id(
        with_repetition_metrics(documents(spark, texts)), "repetition.longest_repeat"
    ) == {
        0: 399_999,
        1: 250,
        2: 0,
    }


def test_preserves_extra_columns_and_overwrites_existing_output_column(spark):
    docs_df = with_clashing_columns(
        documents(spark, [generate_random_text(1, 30)])
    ).selectExpr("*", "1 AS repetition")
    assert_clashing_columns_survive(with_repetition_metrics(docs_df))
    assert (
        with_repetition_metrics(docs_df).columns
        == drop_repetitive(docs_df).columns
        == docs_df.columns
    )
    assert values(drop_repetitive(docs_df), "repetition") == [1]


def test_additional_thresholds_have_low_false_positive_rate(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_records(data_dir, "labels") if row["quality"]
    }
    report_df = repetition_report(spark, data_dir)
    assert report_df.filter("base_failed AND kept").isEmpty()
    assert (
        len(
            high_quality_ids
            & set(values(report_df.filter("NOT base_failed AND NOT kept"), "doc_id"))
        )
        <= len(high_quality_ids) / 100
    )


def test_rejects_zero_min_repeat_words():
    with pytest.raises(ValueError):
        RepetitionRules(min_repeat_words=0)
