"""Verify the candidate pairs in one tile of the similarity join against their full shingle sets.

A tile compares two slices of texts, or one slice with itself. Pairs exist only as in-memory matrices within the task.
The output has one row per linked text, with its link count and the root of its connected component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedmart.llm.words import LOWER_CASE, TokenizedTexts, factorize_windows

TILE_LINKS_SCHEMA = (
    "node bigint, first_id bigint, n_links bigint, root_node bigint, root_id bigint"
)
CORE_MEMBERS_SCHEMA = "node bigint, first_id bigint, copies bigint, core bigint"
NO_CORE = -1

# Batch size for the matrix multiplication. Batching bounds memory and keeps float32 sums exact.
_SHINGLES_PER_MATMUL = 2048


def link_tile(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Return a `TILE_LINKS_SCHEMA` row per linked text. Link counts include every exact duplicate of a linked text."""
    tile = tile.sort_by(
        [("first_id", "ascending"), ("node", "ascending")]
    ).combine_chunks()
    left_idx, right_idx = _get_tile_candidate_pairs(tile)
    if len(left_idx):
        is_similar = (
            _compute_jaccard_similarities(
                tile["text"].chunk(0), left_idx, right_idx, shingle_words
            )
            >= threshold
        )
        left_idx = left_idx[is_similar]
        right_idx = right_idx[is_similar]

    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left_idx, copies[right_idx], len(tile)) + np.bincount(
        right_idx, copies[left_idx], len(tile)
    )
    roots = _find_component_roots(len(tile), left_idx, right_idx)
    links = {
        "node": tile["node"],
        "first_id": tile["first_id"],
        "n_links": n_links.astype(np.int64),
        "root_node": tile["node"].take(roots),
        "root_id": tile["first_id"].take(roots),
    }
    return pa.table(links).filter(n_links > 0)


def select_core_members(
    tile: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Return a `CORE_MEMBERS_SCHEMA` row per text in a slice whose similarity to the centroid is at least `threshold`.

    The centroid is the set of shingles found in a majority of the voters, which are extra rows replicated to every
    slice.
    """
    tile = tile.combine_chunks()
    is_voter = tile["is_voter"].to_numpy()
    shingle_ids, text_ids = _build_shingle_text_pairs(
        tile["text"].chunk(0), shingle_words
    )
    is_in_centroid = 2 * np.bincount(shingle_ids, is_voter[text_ids]) > is_voter.sum()
    n_common = np.bincount(text_ids, is_in_centroid[shingle_ids])
    is_similar = (
        n_common / (np.bincount(text_ids) + is_in_centroid.sum() - n_common)
        >= threshold
    )
    members = tile.select(["node", "first_id", "copies", "anchor"]).rename_columns(
        {"anchor": "core"}
    )
    return members.filter(is_similar & ~is_voter)


def _get_tile_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs whose first common bucket belongs to this tile's anchor and that share no core.

    These conditions ensure that no pair is counted twice.
    """
    buckets = tile["buckets"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
    bands = tile["anchored_bands"].chunk(0)
    is_anchored = np.zeros(buckets.shape, bool)
    is_anchored[bands.value_parent_indices().to_numpy(), bands.flatten().to_numpy()] = (
        True
    )

    low_slice = tile["low_slice"][0].as_py()
    high_slice = tile["high_slice"][0].as_py()
    left, right = (
        np.flatnonzero(tile["slice"].to_numpy() == slice_id)
        for slice_id in (low_slice, high_slice)
    )
    is_candidate = np.zeros((len(left), len(right)), bool)
    for band in range(np.flatnonzero(is_anchored.any(axis=0))[-1], -1, -1):
        np.copyto(
            is_candidate,
            is_anchored[left, band, None],
            where=buckets[left, band, None] == buckets[right, band],
        )
    cores = tile["core"].to_numpy()
    is_candidate &= (cores[left, None] != cores[right]) | (cores[right] == NO_CORE)
    left_pos, right_pos = np.nonzero(
        np.triu(is_candidate, 1) if low_slice == high_slice else is_candidate
    )
    return left[left_pos], right[right_pos]


def _build_shingle_text_pairs(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text) id pairs, sorted by shingle. Shingles are compared by words, not hashes."""
    windows, counts = TokenizedTexts.of(texts, LOWER_CASE).windows(shingle_words)
    pair_keys = np.sort(
        factorize_windows(windows) * len(texts)
        + np.repeat(np.arange(len(texts)), counts)
    )
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts))


def _compute_jaccard_similarities(
    texts: pa.Array, left_idx: np.ndarray, right_idx: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the exact Jaccard similarity of each given pair of texts."""
    shingle_ids, text_ids = _build_shingle_text_pairs(texts, shingle_words)
    sizes = np.bincount(text_ids, minlength=len(texts))
    n_common = _count_common_shingles(shingle_ids, text_ids, left_idx, right_idx)
    return n_common / (sizes[left_idx] + sizes[right_idx] - n_common)


def _count_common_shingles(
    shingle_ids: np.ndarray,
    text_ids: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Count the shingles common to each pair, given the sparse text-by-shingle matrix entries sorted by shingle."""
    text_count = text_ids.max() + 1
    is_left, is_right = (
        np.bincount(indices, minlength=text_count) > 0
        for indices in (left_idx, right_idx)
    )
    doc_freq, left_freq, right_freq = (
        np.bincount(shingle_ids, mask[text_ids])
        for mask in (is_left | is_right, is_left, is_right)
    )
    can_be_common = (doc_freq > 1) & (left_freq > 0) & (right_freq > 0)
    is_needed = can_be_common[shingle_ids]
    column_ids, text_ids = (
        np.cumsum(can_be_common)[shingle_ids[is_needed]] - 1,
        text_ids[is_needed],
    )

    n_common = np.zeros((is_left.sum(), is_right.sum()))
    column_count = can_be_common.sum()
    for start in range(0, column_count, _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, column_count - start)
        batch = slice(*np.searchsorted(column_ids, [start, start + width]))
        incidence = np.zeros((text_count, width), np.float32)
        incidence[text_ids[batch], column_ids[batch] - start] = 1
        n_common += incidence[is_left] @ incidence[is_right].T
    return n_common[
        np.cumsum(is_left)[left_idx] - 1, np.cumsum(is_right)[right_idx] - 1
    ]


def _find_component_roots(
    row_count: int, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given the edges as index pairs."""
    roots = np.arange(row_count)
    while len(left_idx):
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left_idx = roots[left_idx]
        right_idx = roots[right_idx]
        left_idx, right_idx = (
            left_idx[left_idx != right_idx],
            right_idx[left_idx != right_idx],
        )
    return roots
