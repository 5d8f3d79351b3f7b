"""Tests for exact benchmark overlap detection with single-shard and multi-shard indexes."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm.benchmark_index import BenchmarkIndex
from feedmart.llm.decontamination import (
    OverlapConfig,
    cut_contamination,
    drop_contaminated,
    with_contamination,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_column_by_id,
    documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import sorted_tuples, values


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1000])
def test_matches_brute_force_on_random_texts(spark, shard_bytes):
    rng = random.Random(3)
    items = [rng.choices("abcdé", k=rng.choice([0, 3, 4, 9])) for _ in range(25)]
    texts = [rng.choices("abcdé", k=rng.randrange(50)) for _ in range(80)]
    input_dfs = documents(spark, [", ".join(text) for text in texts]), benchmark(
        spark, [" ".join(item) for item in items]
    )
    result = collect_column_by_id(
        with_contamination(*input_dfs, OverlapConfig(4, shard_bytes)), "contamination"
    )

    for doc_id, words in enumerate(texts):
        expected_hits = {
            (item_id, start + offset)
            for item_id, item in enumerate(items)
            for ngram in (item[i : i + 4] for i in range(max(len(item) - 3, 1)))
            for start in range(len(words))
            if words[start : start + len(ngram)] == ngram
            for offset in range(len(ngram))
        }
        actual = result[doc_id]
        covered_positions = [
            pos
            for span in actual["spans"]
            for pos in range(span["first_word"], span["end_word"])
        ]
        assert covered_positions == sorted({pos for _, pos in expected_hits})
        assert (actual["n_words"], actual["n_hit"]) == (
            len(words),
            len(covered_positions),
        )
        assert actual["items"] == sorted({item_id for item_id, _ in expected_hits})
        assert all(
            (s["start"], s["end"]) == (3 * s["first_word"], 3 * s["end_word"] - 2)
            for s in actual["spans"]
        )


def test_hash_collision_is_not_a_match():
    index = BenchmarkIndex.of(pa.array([1]), pa.array(["a b c"]), 3)
    # Simulate a collision: the stored n-gram becomes `c b a` but keeps the same hash.
    colliding_index = replace(index, word_ids=np.array([2, 1, 0], np.int32))
    assert [
        idx.scan(pa.array(["a b c"]))[0]["items"].as_py()
        for idx in (index, colliding_index)
    ] == [[1], []]


def test_removes_contaminated_passages_or_documents(spark):
    item = generate_random_text(1, 12)
    prefix = generate_random_text(2, 300_000)
    first_half = item[: len(item) // 2]
    second_half = item[len(item) // 2 :]
    docs_df = documents(
        spark, [f"{prefix} {item.upper()}. End", first_half, second_half, None, ""]
    )
    assert values(drop_contaminated(docs_df, benchmark(spark, [item])), "doc_id") == [
        1,
        2,
        3,
        4,
    ]
    assert collect_column_by_id(
        cut_contamination(docs_df, benchmark(spark, [item])), "text"
    ) == dict(enumerate([f"{prefix} . End", first_half, second_half, None, ""]))


def test_handles_null_ids_duplicate_ids_and_empty_benchmark(spark):
    docs_df = documents(spark, ["one", "one", "two"], [1, 1, None])
    columns = "doc_id", "contamination.n_hit", "contamination.items"
    benchmark_df = benchmark(spark, ["one", "One!", "two", None], [5, 5, None, 6])
    assert sorted_tuples(with_contamination(docs_df, benchmark_df), *columns) == [
        (1, 1, [5]),
        (1, 1, [5]),
        (None, 1, []),
    ]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 3


def test_preserves_extra_columns_and_avoids_shuffle(spark):
    docs_df = with_clashing_columns(documents(spark, ["a b", "c"]))
    benchmark_df = with_clashing_columns(benchmark(spark, ["a"]))
    for operator in (with_contamination, drop_contaminated, cut_contamination):
        result = operator(docs_df, benchmark_df)
        assert_clashing_columns_survive(result)
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
