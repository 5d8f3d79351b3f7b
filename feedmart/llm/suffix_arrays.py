"""Vectorised, linear-memory suffix arrays and longest common prefix (LCP) arrays for integer sequences.

Each sequence must end with a unique sentinel symbol so that no comparison runs past its end.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    As in Larsson and Sadakane, "Faster Suffix Sorting" (2007), each iteration sorts only the suffixes still tied.
    """
    order = np.arange(len(symbols))
    tied_indices = np.arange(len(symbols))
    rank = np.empty_like(order)
    keys, prefix_length = symbols, 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffixes = order[tied_indices][key_order]
        keys = keys[key_order]
        order[tied_indices] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_indices = tied_indices[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends, both ascending, of repeated substrings not contained in a longer repeat.

    The occurrences of a repeat form a suffix array interval in which the LCP of adjacent suffixes is at least the
    repeat's length. The innermost interval around a suffix, which it shares with its predecessor or successor,
    gives the longest repeat starting at that position. Occurrences may overlap.
    """
    order = suffix_array(symbols)
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    lcp = _lcp_array(symbols, predecessor)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[predecessor] = np.maximum(lcp[predecessor], lcp)

    starts = np.flatnonzero(repeat_lengths >= min_length)
    ends = starts + repeat_lengths[starts]
    is_maximal = np.diff(ends, prepend=-1) > 0
    return starts[is_maximal], ends[is_maximal]


def _lcp_array(symbols: np.ndarray, predecessor: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its `predecessor` in the suffix array, indexed by start position.

    A match that continues the one at the previous position is reducible: both end at the same offset. The irreducible
    matches have a total length of O(n log n); see Kärkkäinen, Manzini and Puglisi,
    "Permuted Longest-Common-Prefix Array" (2009).
    """
    positions = np.arange(len(symbols))
    has_match = (symbols == symbols[predecessor]) & (predecessor != positions)
    is_reducible = np.concatenate(
        [[False], has_match[:-1] & (np.diff(predecessor) == 1)]
    )
    irreducible = np.flatnonzero(has_match & ~is_reducible)
    match_ends = positions.copy()
    match_ends[irreducible] += _match_lengths(
        symbols, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing in strides that grow as fewer pairs match."""
    lengths = np.zeros(len(left_starts), np.int64)
    active_pairs, stride = np.arange(len(left_starts)), 2
    while len(active_pairs):
        offsets = lengths[active_pairs] + np.arange(stride)[:, None]
        left, right = (
            symbols.take(starts[active_pairs] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=0)
        lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=0), stride
        )
        active_pairs = active_pairs[~has_mismatch]
        stride = min(2 * stride, 1 + len(symbols) // (1 + len(active_pairs)))
    return lengths
