"""MinHash signatures over word shingles, with LSH banding so that similar texts share a bucket."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct

from feedmart.llm.batches import (
    to_utf8_bytes,
    group_values_by_row,
    sizes_to_offsets,
    map_text_chunks,
)
from feedmart.llm.words import LOWER_CASE, TokenizedTexts, extend_hashes, mix64


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding of `bands` * `rows` MinHash values. Texts share a bucket if they match on every row of a band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_hashes: int
    ) -> BandingConfig:
        """Return the banding that reaches `recall` at the given `similarity` with the fewest false positives.

        More rows reject more dissimilar pairs but require more bands; `max_hashes` caps `bands` * `rows`.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def compute_lsh_buckets(
    text: Column | str, shingle_words: int, banding: BandingConfig
) -> Column:
    """Return a text's LSH bucket in each band as an array of 64-bit hashes, empty if the text has no words."""
    return map_text_chunks(
        text,
        partial(_compute_chunk_buckets, shingle_words=shingle_words, banding=banding),
        "array<bigint>",
    )


def compute_shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct shingles of a text as an array of 64-bit hashes."""
    return array_distinct(
        map_text_chunks(
            text,
            partial(_build_shingle_lists, shingle_words=shingle_words),
            "array<bigint>",
        )
    )


def _build_shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(counts), hashes.view(np.int64)
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count of each text."""
    words = TokenizedTexts.of(texts, LOWER_CASE)
    shingles, counts = words.windows(shingle_words)
    # Append a sentinel entry for missing words, whose id of -1 indexes the last element.
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*to_utf8_bytes(words.vocabulary), b""]),
        np.uint64,
    )
    return (
        mix64(reduce(extend_hashes, (word_hashes[ids] for ids in shingles.T))),
        counts,
    )


def _compute_chunk_buckets(
    texts: pa.Array, shingle_words: int, banding: BandingConfig
) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    non_empty = np.flatnonzero(counts)
    minhashes = _compute_minhashes(
        hashes.astype(np.uint32),
        sizes_to_offsets(counts)[non_empty],
        banding.bands * banding.rows,
    )
    by_row = mix64(minhashes).reshape(banding.rows, banding.bands, len(non_empty))
    buckets = reduce(extend_hashes, by_row, mix64(np.arange(banding.bands))[:, None])
    return group_values_by_row(
        np.repeat(non_empty, banding.bands),
        pa.array(buckets.T.ravel().view(np.int64)),
        len(texts),
    )


def _compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each text's minimum hash per permutation. Multiplying by an odd number permutes the 32-bit integers."""
    permuted = np.empty_like(hashes)
    multipliers = mix64(np.arange(num_permutations)).astype(np.uint32) | 1
    return np.stack(
        [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), offsets)
            for factor in multipliers
        ]
    )
