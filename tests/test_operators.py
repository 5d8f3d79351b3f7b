"""Compare the generic operators with brute-force results on skewed data (one key has at least a third of the rows)."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from feedmart.frames import create_df_from_records
from feedmart.operators import checks, graphs, joins
from feedmart.operators.matching import match_substrings
from feedmart.operators.ordering import OrderedGroups, add_row_numbers
from tests.support import (
    assert_same_rows,
    large_data_paths,
    sorted_tuples,
    collect_tuples,
    values,
)


def make_df(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_df_from_records(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def test_row_numbers_follow_code_point_order_with_nulls_last(spark, any_size):
    sorted_rows = [
        (name, chat)
        for name in ("", "B", "a", "ｚ", "😀", None)
        for chat in (*range(-3, 40), None)
    ]
    shuffled_df = make_df(
        spark,
        Random(0).sample(sorted_rows, len(sorted_rows)),
        "name string, chat bigint",
    )
    numbered_df = add_row_numbers(shuffled_df, ["name", "chat"], "number", start=10)
    assert sorted_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 10)
    ]


def test_windows_span_blocks_of_skewed_group(spark):
    rng = Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, str(step % 7)]), step, rng.randrange(3))
        for step in range(400)
    ]
    expected = []
    for group, step, weight in rows:
        preceding = [w for g, s, w in rows if g == group and s < step]
        following = [(s, w) for g, s, w in rows if g == group and s > step]
        expected.append(
            (
                group,
                step,
                weight,
                following[0][0] if following else None,
                sum(preceding),
                sum(w for _, w in following),
            )
        )
    with large_data_paths(spark):
        ordered_groups = OrderedGroups.of(
            make_df(spark, rows, "name string, step int, weight int"),
            ["name"],
            ["step"],
        )
        assert (
            ordered_groups.blocks.filter("name = 'hot'")
            .select("_block")
            .distinct()
            .count()
            > 2
        )
        result_df = (
            ordered_groups.with_next("next", ["step"])
            .with_sums(col("weight"), "earlier", "later")
            .rows
        )
        assert_same_rows(
            collect_tuples(result_df.withColumn("next", col("next.step"))), expected
        )


def test_anti_join_stored_is_null_safe(spark, any_size):
    stored_df = make_df(spark, [("a", 1), (None, 2), ("a", 1)], "name string, id int")
    incoming_df = make_df(
        spark, [("a", 1), ("a", 2), (None, 2), (None, 1)], "name string, id int"
    )
    assert sorted_tuples(
        joins.anti_join_stored(incoming_df, stored_df, ["name", "id"])
    ) == [("a", 2), (None, 1)]


@pytest.mark.parametrize(
    "needles",
    [[], [""], ["", "a", "ab", "ba", "é💊", "\0a", "abababab💊", "ß", "b\nb"]],
)
def test_match_substrings_returns_each_match_once(spark, any_size, needles):
    rng = Random(0)
    fragments = ["a", "B", "ab" * 4, "É", "💊", "\0", "\n", "Ã"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)),
    ]
    texts_df = make_df(spark, enumerate(texts), "id int, text string")
    matches_df = match_substrings(
        texts_df,
        "text",
        make_df(spark, [(needle,) for needle in needles * 2], "needle string"),
    )
    expected = [
        (i, t, n)
        for i, t in enumerate(texts)
        for n in needles
        if t is not None and n in t.lower()
    ]
    assert_same_rows(collect_tuples(matches_df), expected)


def test_substrings_with_common_prefix_match_across_shards(spark):
    needles = [f"https://shop.example/{number}" for number in range(30)]
    texts = [f"see HTTPS://shop.example/{number}" for number in range(100)]
    texts_df = make_df(spark, zip(texts), "text string")
    with large_data_paths(spark):
        matches = collect_tuples(
            match_substrings(
                texts_df, "text", make_df(spark, zip(needles), "needle string")
            )
        )
    assert_same_rows(
        matches,
        [
            (text, needle)
            for text in texts
            for needle in needles
            if needle in text.lower()
        ],
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    rng = Random(0)
    nodes = rng.sample(range(-500, 500), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    cycle = nodes[400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        collect_tuples(
            graphs.connected_components(make_df(spark, edges, "source int, target int"))
        ),
        expected,
    )


def test_shortest_paths_follow_directed_edges_to_any_depth(spark):
    edges = [*((node, node + 1) for node in range(14)), (0, 0), (2, 5), (9, 1), (99, 0)]
    distances_df = graphs.shortest_path_lengths(
        make_df(spark, [(0,)], "node int"),
        make_df(spark, edges, "source int, target int"),
    )
    assert sorted_tuples(distances_df) == [
        (node, node if node < 5 else node - 2) for node in range(15)
    ]


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (3, 0, 2), (1, 0, 5)]
    scores = dict.fromkeys(range(6), 1 / 6)
    for _ in range(4):
        contributions = defaultdict(float)
        for node, score in scores.items():
            targets = {t: w for s, t, w in edges if s == node} or dict.fromkeys(
                scores, 1
            )
            for target, weight in targets.items():
                contributions[target] += score * weight / sum(targets.values())
        scores = {node: 0.15 / 6 + 0.85 * contributions[node] for node in scores}
    nodes_df = make_df(spark, [(node,) for node in scores], "node int")
    ranks_df = graphs.page_rank(
        nodes_df,
        make_df(spark, edges, "source int, target int, weight int"),
        iterations=4,
    )
    assert_same_rows(collect_tuples(ranks_df), list(scores.items()))


def test_checks_return_and_count_failures(spark):
    df = make_df(
        spark,
        [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (None, "a"), (None, "a")],
        "id int, name string",
    )
    parent_df = make_df(spark, [(1, "a"), (1, "a"), (None, "b")], "id int, name string")
    suite = [
        checks.not_null("id"),
        checks.UniqueCheck("id"),
        checks.RelationshipCheck("id", parent_df),
        checks.UniqueCheck("name", within=["id"]),
        checks.RelationshipCheck("name", parent_df, within=["id"]),
    ]
    failing_ids = [values(check.failures(df), "id") for check in suite]
    assert failing_ids == [[None, None], [1], [2], [1, None], [1, 1, 2, None, None]]
    expected = [
        (check.name, check.column, len(ids), 6)
        for check, ids in zip(suite, failing_ids, strict=True)
    ]
    assert_same_rows(collect_tuples(checks.count_failures(df, suite)), expected)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_single_scan_dimension_key_counts_match_individual_checks(
    spark, any_size, copies
):
    edge_case_rows = [
        (1, "a"),
        (2, "a"),
        (2, None),
        (None, ""),
        (None, None),
        (3, "b"),
    ] * copies
    df = make_df(spark, edge_case_rows, "id int, name string")
    parent_df = make_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "id int, name string"
    )
    suite = [
        checks.not_null("id"),
        checks.not_null("name"),
        checks.UniqueCheck("id"),
        checks.RelationshipCheck("id", parent_df),
        checks.RelationshipCheck("name", parent_df),
    ]
    expected = [
        (check.name, check.column, check.failures(df).count(), len(edge_case_rows))
        for check in suite
    ]
    assert_same_rows(
        collect_tuples(checks.count_failures(df, suite, dimension_keys=["id", "name"])),
        expected,
    )
