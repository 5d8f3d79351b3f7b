"""Hash index of the word windows (n-grams) in benchmark items, used to scan texts for matches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa

from feedmart.llm.batches import (
    to_utf8_bytes,
    group_values_by_row,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)
from feedmart.llm.spans import merge_overlapping_spans
from feedmart.llm.words import (
    LOWER_CASE_NO_PUNCTUATION,
    NO_WORD_ID,
    TokenizedTexts,
    extend_hashes,
    factorize_windows,
    mix64,
)

# The occupancy table has at least 2 ** 4 slots per window, so a single lookup rejects most non-matches.
_EXTRA_SLOT_BITS = 4


@dataclass(frozen=True)
class BenchmarkIndex:
    """Distinct benchmark windows sorted by hash, each with its words and the items that contain it."""

    vocabulary: dict[bytes, int]
    word_ids: np.ndarray
    hashes: np.ndarray
    is_occupied: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: frozenset[int]
    holder_offsets: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, window_words: int
    ) -> BenchmarkIndex:
        """Index every window of `window_words` words. A shorter, non-empty item is indexed as a single window."""
        words = TokenizedTexts.of(texts, LOWER_CASE_NO_PUNCTUATION)
        windows, window_counts = words.windows(window_words)
        window_ids = factorize_windows(windows)
        _, first_indices, occurrence_counts = np.unique(
            window_ids, return_index=True, return_counts=True
        )
        starts = concat_ranges(words.text_offsets[:-1], window_counts)[first_indices]
        lengths = (windows[first_indices] != NO_WORD_ID).sum(axis=1, dtype=np.int32)
        distinct_lengths = frozenset(np.unique(lengths).tolist())

        hashes = np.empty(len(starts), np.uint64)
        for length, window_hashes in _rolling_hashes(words.ids, distinct_lengths):
            hashes[lengths == length] = window_hashes[starts[lengths == length]]
        hash_order = np.argsort(hashes)
        is_occupied = np.zeros(1 << len(hashes).bit_length() + _EXTRA_SLOT_BITS, bool)
        is_occupied[_hashes_to_slots(hashes, is_occupied)] = True

        window_to_item = np.repeat(
            np.arange(len(window_counts), dtype=np.int32), window_counts
        )
        return cls(
            vocabulary={
                word: word_id
                for word_id, word in enumerate(to_utf8_bytes(words.vocabulary))
            },
            word_ids=words.ids,
            hashes=hashes[hash_order],
            is_occupied=is_occupied,
            starts=starts[hash_order],
            lengths=lengths[hash_order],
            distinct_lengths=distinct_lengths,
            holder_offsets=sizes_to_offsets(occurrence_counts[hash_order]),
            holders=window_to_item[np.argsort(np.argsort(hash_order)[window_ids])],
            item_ids=item_ids,
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return `n_words`, the merged `spans` of matching windows and the matched `items` for each text."""
        words = TokenizedTexts.of(texts, LOWER_CASE_NO_PUNCTUATION)
        positions, windows = self._occurrences(words)
        starts, ends = merge_overlapping_spans(
            positions, positions + self.lengths[windows]
        )
        span_rows = words.text_of(starts)
        span_starts, span_ends = words.spans(starts, ends)
        offsets = words.text_offsets[span_rows]
        spans = to_struct_array(
            start=span_starts,
            end=span_ends,
            first_word=starts - offsets,
            end_word=ends - offsets,
        )
        item_rows, item_indices = self._items(words.text_of(positions), windows)
        return to_struct_array(
            n_words=words.counts,
            spans=group_values_by_row(span_rows, spans, len(texts)),
            items=group_values_by_row(
                item_rows, self.item_ids.take(item_indices), len(texts)
            ),
        )

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and window index of each hash match, verified word by word."""
        id_lookup = np.fromiter(
            map(
                self.vocabulary.get, to_utf8_bytes(words.vocabulary), repeat(NO_WORD_ID)
            ),
            np.int32,
        )
        word_ids = id_lookup[words.ids]
        matches = [np.empty((2, 0), np.int64)]
        for length, hashes in _rolling_hashes(word_ids, self.distinct_lengths):
            candidates = np.flatnonzero(
                self.is_occupied[_hashes_to_slots(hashes, self.is_occupied)]
            )
            left, right = (
                np.searchsorted(self.hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            hits = np.stack(
                [np.repeat(candidates, right - left), concat_ranges(left, right - left)]
            )
            is_in_one_text = words.text_of(hits[0]) == words.text_of(
                hits[0] + length - 1
            )
            hits = hits[:, is_in_one_text & (self.lengths[hits[1]] == length)]
            for offset in range(length):
                hits = hits[
                    :,
                    word_ids[hits[0] + offset]
                    == self.word_ids[self.starts[hits[1]] + offset],
                ]
            matches.append(hits)
        positions, windows = np.concatenate(matches, axis=1)
        return positions, windows

    def _items(
        self, text_indices: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, window) index pairs to distinct (text, item) index pairs."""
        text_indices, windows = _distinct_pairs(text_indices, windows)
        starts = self.holder_offsets[windows]
        counts = self.holder_offsets[windows + 1] - starts
        return _distinct_pairs(
            np.repeat(text_indices, counts), self.holders[concat_ranges(starts, counts)]
        )


def _rolling_hashes(
    word_ids: np.ndarray, lengths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the hashes of the windows starting at every position."""
    hashes = word_hashes = mix64(word_ids)
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = extend_hashes(hashes[:-1], word_hashes[length:])


def _hashes_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & len(table) - 1


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major << 32 | minor), 1 << 32)
