"""Tests for line deduplication: brute-force comparison, skewed lines, long documents, and null or duplicate IDs."""

import random
from collections import defaultdict

import pytest

from feedmart.llm.lines import (
    LineDedupRules,
    drop_recurring_lines,
    build_keep_bitmaps,
    with_kept_lines,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    large_data_paths,
    sorted_tuples,
    collect_tuples,
)

FOOTER = "all prices include tax and delivery"


def brute_force_remove_lines(rows, rules):
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        for position, line in enumerate(text.split("\n")):
            occurrences[line.strip().lower()].append(
                (-doc_id if rules.prefer_largest_id else doc_id, position, doc_id)
            )

    def should_keep(doc_id, position, key):
        if (
            len(key) < rules.min_chars
            or len({occurrence[2] for occurrence in occurrences[key]})
            < rules.min_documents
        ):
            return True
        _, first_position, canonical_doc_id = min(occurrences[key])
        return doc_id == canonical_doc_id and (
            rules.keep_repeats or position == first_position
        )

    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if should_keep(doc_id, n, line.strip().lower())
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupRules(7),
        LineDedupRules(0, 2, False, False),
        LineDedupRules(7, 1, True, False),
    ],
)
def test_matches_brute_force_on_skewed_random_documents(spark, rules):
    rng = random.Random(1)

    def generate_line():
        text = FOOTER if rng.random() < 0.4 else f"line {rng.randrange(1500)}"
        return rng.choice([text, text.upper(), f" {text}\t"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.choice([1, 5, 64, 65, 130])))
        for _ in range(60)
    ]
    with large_data_paths(spark):
        result = collect_tuples(drop_recurring_lines(documents(spark, texts), rules))
    assert_same_rows(result, brute_force_remove_lines(list(enumerate(texts)), rules))


def test_bitmaps_omit_words_and_documents_with_no_dropped_lines(spark):
    long_text = "\n".join(
        FOOTER if i in (63, 100_001) else f"line {i}" for i in range(200_000)
    )
    docs_df = documents(spark, [long_text, FOOTER, FOOTER, "other"])
    bitmaps_df = build_keep_bitmaps(docs_df)
    assert dict(collect_tuples(bitmaps_df, "doc_id", "keep")) == {
        0: [(0, 2**63 - 1), (1562, ~(1 << 33))],
        1: [(0, ~1)],
    }
    assert sorted_tuples(
        with_kept_lines(docs_df, bitmaps_df),
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
    ) == [
        (0, 200_000, 2),
        (1, 1, 1),
        (2, 1, 0),
        (3, 1, 0),
    ]


def test_keeps_frequent_line_found_in_only_two_documents(spark):
    assert build_keep_bitmaps(
        documents(spark, ["\n".join([FOOTER] * 500), FOOTER])
    ).isEmpty()


def test_handles_null_and_duplicate_ids_and_null_texts(spark):
    rows = [
        (None, f"a\n{FOOTER}"),
        (1, f"{FOOTER}\nb"),
        (1, f"{FOOTER}\nb"),
        (1, "c\nd"),
        (2, FOOTER),
        (3, None),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    assert sorted_tuples(drop_recurring_lines(docs_df)) == [
        (1, "b"),
        (1, "b"),
        (1, "c\nd"),
        (2, FOOTER),
        (3, None),
        (None, "a"),
    ]


def test_preserves_extra_columns(spark):
    assert_clashing_columns_survive(
        drop_recurring_lines(with_clashing_columns(documents(spark, [FOOTER] * 3)))
    )


def test_plan_reuses_range_partitioning_for_windows_and_has_no_python_udfs(spark):
    plan = (
        build_keep_bitmaps(documents(spark, [FOOTER] * 3))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    window_subplan = plan[plan.index("Window") :]
    assert (
        "Exchange rangepartitioning" in window_subplan
        and "Exchange hashpartitioning" not in window_subplan
    )
    assert "Python" not in plan and "Arrow" not in plan
