"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from feedmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from feedmart.llm.jaccard_tiles import link_tile
from feedmart.llm.minhash import BandingConfig, compute_lsh_buckets
from feedmart.llm.queries import near_duplicate_classes
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import (
    large_data_paths,
    read_records,
    sorted_tuples,
    collect_tuples,
    values,
)


def brute_force_classes(texts_by_id):
    """Return (doc id, cluster id, link count) for each text, using exact all-pairs Jaccard similarity."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts_by_id.items()):
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    cluster_ids, link_counts = {doc_id: doc_id for doc_id in texts_by_id}, Counter()
    for (a, b), count in intersection_sizes.items():
        if 5 * count >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - count):
            link_counts.update((a, b))
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted(
        (doc_id, cluster_ids[doc_id], link_counts[doc_id]) for doc_id in texts_by_id
    )


def edited(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def compute_classes_and_count_tile_rows(spark, texts):
    """Cluster with ten texts per slice and return the result and the total number of rows read by all tiles."""
    tile_rows = spark.sparkContext.accumulator(0)

    def counting_link_tile(tile, *args):
        tile_rows.add(len(tile))
        return link_tile(tile, *args)

    with patch("feedmart.llm.jaccard_join.link_tile", counting_link_tile):
        result = cluster_near_duplicates(
            documents(spark, texts), SimilarityConfig(slice_texts=10)
        )
    return sorted_tuples(result), tile_rows.value


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    expected = brute_force_classes(
        {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
    )
    assert sorted_tuples(near_duplicate_classes(spark, data_dir)) == expected
    assert sum(doc_id != cluster_id for doc_id, cluster_id, _ in expected) > 50


def test_matches_brute_force_on_skewed_multi_tile_group_and_long_chain(spark):
    rng = random.Random(2)
    texts = [
        edited(generate_random_text(1, 150), rng, rng.randrange(4)) for _ in range(200)
    ]
    texts += [
        edited(generate_random_text(4, 400), rng, rng.randrange(6)) for _ in range(80)
    ]
    texts.append(generate_random_text(2, 150))
    for _ in range(40):
        texts.append(edited(texts[-1], rng, 2))
    texts += [
        f"{generate_random_text(3, 60)} {generate_random_text(seed, 12)}"
        for seed in range(10, 60)
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts)
    config = SimilarityConfig(slice_texts=16)
    expected = brute_force_classes(dict(enumerate(texts)))
    with large_data_paths(spark):
        assert sorted_tuples(cluster_near_duplicates(docs_df, config)) == expected
    assert values(drop_near_duplicates(docs_df, config), "doc_id") == sorted(
        {row[1] for row in expected}
    )


def test_near_duplicate_group_scales_linearly(spark):
    rng = random.Random(3)
    texts = [edited(generate_random_text(1, 150), rng, 1) for _ in range(1000)]
    texts.append(f"{generate_random_text(1, 140)} {generate_random_text(2, 40)}")
    result, tile_rows = compute_classes_and_count_tile_rows(spark, texts)
    assert result == [*((doc_id, 0, 999) for doc_id in range(1000)), (1000, 1000, 0)]
    # A text is compared with the outlier once in each of its few candidate groups. All pairs would need 100 tiles in each.
    assert 0 < tile_rows < 5 * len(texts)


def make_templated_pages(count):
    # With 80 shared shingles, two pages with 10 unique shingles each just reach the threshold, as does a page with 20 against the template.
    unique_word_counts = [0, 10, 10, *(11 + page % 15 for page in range(count))]
    texts = [
        f"{generate_random_text(1, 84)} {generate_random_text(seed, n_words)}"
        for seed, n_words in enumerate(unique_word_counts, 2)
    ]
    return [*texts, f"{texts[17]} reprinted"]


def test_pages_sharing_only_a_template_scale_linearly(spark):
    texts = make_templated_pages(300)
    result, tile_rows = compute_classes_and_count_tile_rows(spark, texts)
    assert result == brute_force_classes(dict(enumerate(texts)))
    assert result[-1] == (len(texts) - 1, 17, 1)
    # With 5x the pages, an all-pairs comparison would read 25x the rows.
    assert (
        compute_classes_and_count_tile_rows(spark, make_templated_pages(1500))[1]
        < 10 * tile_rows
    )


def test_handles_edge_case_rows_threshold_boundary_and_long_texts(spark):
    rows = [
        (1, generate_random_text(1, 104), 1, 1),
        (2, generate_random_text(1, 84), 1, 1),
        (3, generate_random_text(2, 104), 3, 0),
        (4, generate_random_text(2, 83), 4, 0),
        (5, "Two words", 5, 2),
        (5, "Two words", 5, 2),
        (6, "two\nWORDS", 5, 2),
        (None, "Two words", None, 0),
        (0, None, 0, 0),
        (7, None, 7, 0),
        (8, "", 8, 1),
        (9, "", 8, 1),
        (-1, " ", -1, 0),
        (10, generate_random_text(3, 300_000), 10, 1),
        (11, generate_random_text(3, 299_000), 10, 1),
        (
            12,
            f"{generate_random_text(3, 200_000)} {generate_random_text(4, 100_000)}",
            12,
            0,
        ),
    ]
    docs_df = documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    assert Counter(collect_tuples(cluster_near_duplicates(docs_df))) == Counter(
        (doc_id, *expected) for doc_id, _, *expected in rows
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    texts = [
        generate_random_text(1, 100),
        generate_random_text(1, 99),
        generate_random_text(1, 100),
        generate_random_text(2, 100),
        generate_random_text(2, 100),
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, texts, [7, 3, 5, 9, 9, 1]))
    )
    assert values(deduplicated_df, "doc_id") == [1, 3, 9]
    assert_clashing_columns_survive(deduplicated_df)


def test_banding_maximises_rows_per_band_for_target_recall():
    assert SimilarityConfig().banding == BandingConfig(35, 5)
    assert (
        BandingConfig(34, 5).recall(0.8)
        < SimilarityConfig().recall
        <= BandingConfig(35, 5).recall(0.8)
    )
    assert BandingConfig.for_recall(0.8, 0.9999, 192) == BandingConfig(31, 6)
    with pytest.raises(ValueError):
        BandingConfig.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability(spark):
    texts = [
        generate_random_text(seed, n_words)
        for seed in range(400)
        for n_words in (104, 84)
    ]
    buckets_df = documents(spark, texts).select(
        "doc_id", compute_lsh_buckets("text", 5, BandingConfig(31, 6))
    )
    buckets = [doc_buckets for _, doc_buckets in sorted_tuples(buckets_df)]
    collision_counts = [
        len(set(a) & set(b)) for a, b in zip(buckets[::2], buckets[1::2], strict=True)
    ]
    assert sum(collision_counts) / (400 * 31) == pytest.approx(0.8**6, abs=0.015)
    assert min(collision_counts) > 0
