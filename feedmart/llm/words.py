"""Represent a batch of texts as a flat array of word ids, and build sliding windows (n-grams) over it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from feedmart.llm.batches import (
    to_utf8_bytes,
    buffer_to_byte_strings,
    sizes_to_offsets,
    concat_ranges,
)

_SPACE_BYTE = ord(" ")
_ALL_BYTES = bytes(range(256))

# Byte translation tables for normalizing text. Bytes mapped to a space separate words. Only ASCII is affected.
CASE_SENSITIVE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = CASE_SENSITIVE.lower()
LOWER_CASE_NO_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE
    for byte in _ALL_BYTES.lower()
)

# Padding id for texts that are shorter than the window size.
NO_WORD_ID = -1

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated, dictionary-encoded words of a batch of texts. Equal words have equal `ids`."""

    ids: np.ndarray
    vocabulary: pa.Array
    text_offsets: np.ndarray
    _content: np.ndarray
    _word_bounds: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Split texts into words using one of this module's translation tables. Null texts have no words."""
        utf8_texts = to_utf8_bytes(texts)
        content = np.frombuffer(
            b" ".join([b"", *utf8_texts, b""]).translate(translation_table), np.uint8
        )
        in_word = content != _SPACE_BYTE
        bounds = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        words = buffer_to_byte_strings(
            content[in_word], sizes_to_offsets(bounds[1] - bounds[0])
        ).dictionary_encode()
        text_starts = sizes_to_offsets([len(text) + 1 for text in utf8_texts]) + 1
        text_offsets = np.searchsorted(bounds[0], text_starts)
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            text_offsets,
            content,
            bounds,
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.text_offsets, positions, side="right") - 1

    def sum_by_text(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values`, grouped by the text that contains the corresponding word position."""
        return np.bincount(self.text_of(positions), values, len(self.counts)).astype(
            np.int64
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert ranges of word positions to start and end code point offsets within their own text."""
        continuation_bytes = np.flatnonzero((self._content & 0xC0) == 0x80)
        byte_offsets = (
            self._text_starts[self.text_of(starts)],
            self._word_bounds[0, starts],
            self._word_bounds[1, ends - 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        continuation_bytes = np.flatnonzero((self._content & 0xC0) == 0x80)
        starts, ends = self._word_bounds
        return (
            ends
            - starts
            - np.bincount(
                np.searchsorted(ends, continuation_bytes), minlength=len(starts)
            )
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return every sliding window of `size` words within a text as a row of ids, and the row count per text.

        A non-empty text with fewer than `size` words produces one row, padded with `NO_WORD_ID`.
        """
        window_counts = np.where(
            self.counts > 0, np.maximum(self.counts - size + 1, 1), 0
        )
        if not len(self.ids):
            return self.ids.reshape(0, size), window_counts
        padded_ids = np.insert(
            self.ids, np.repeat(self.text_offsets[1:], size), NO_WORD_ID
        )
        padded_starts = self.text_offsets[:-1] + size * np.arange(len(window_counts))
        return (
            sliding_window_view(padded_ids, size)[
                concat_ranges(padded_starts, window_counts)
            ],
            window_counts,
        )


def factorize_windows(windows: np.ndarray) -> np.ndarray:
    """Assign each distinct row of word ids a unique zero-based code, in order of first appearance."""
    offsets = np.arange(len(windows) + 1) * windows.shape[1] * windows.itemsize
    return (
        buffer_to_byte_strings(windows.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIERS[1]
    return mixed ^ mixed >> 31


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element, whose own hash is given in `following`."""
    return hashes * _GOLDEN_GAMMA + following
