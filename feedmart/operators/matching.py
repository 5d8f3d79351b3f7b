"""Multi-pattern substring matching without a cross join between texts and patterns."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, explode, lower, pmod, xxhash64

from feedmart.storage import materialize_with_metrics, scratch_table

# Approximate number of patterns sent to each task per pass. Each is at most as long as a search keyword.
NEEDLES_PER_SHARD = 100_000


def match_substrings(df: DataFrame, text_col: str, needles: DataFrame) -> DataFrame:
    """Return each row once per distinct `needle` found in its lower-cased text, with that needle as a column.

    Needles are hash-partitioned into shards, and each shard's automaton scans the texts once, without a
    shuffle. Shards are processed sequentially, so only one is in memory at a time.
    """
    needles, metrics = materialize_with_metrics(
        needles.select("needle").distinct(), needles=count("*")
    )
    num_shards = max(1, math.ceil(metrics["needles"] / NEEDLES_PER_SHARD))

    def match_shard(shard: int) -> DataFrame:
        shard_needles = (
            needles.filter(pmod(xxhash64("needle"), num_shards) == shard)
            .toArrow()["needle"]
            .to_pylist()
        )
        matches = _find_substrings(lower(text_col), shard_needles)
        return df.filter(col(text_col).isNotNull()).withColumn(
            "needle", explode(matches)
        )

    materialized_shards = [
        scratch_table(match_shard(shard)) for shard in range(1, num_shards)
    ]
    return reduce(DataFrame.union, materialized_shards, match_shard(0))


def _find_substrings(text: Column, needles: Sequence[str]) -> Column:
    @arrow_udf("array<string>")
    def find_needles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_AhoCorasickMatcher(needles).find, batches)

    return find_needles(text)


class _AhoCorasickMatcher:
    """Aho-Corasick matcher that scans the UTF-8 bytes of an entire batch of texts in one pass.

    Decoding as Latin-1 maps each byte to one character, so the string automaton reports byte offsets.
    """

    def __init__(self, needles: Sequence[str]) -> None:
        self._needles = pa.array(needles, pa.string())
        self._sizes = np.array([len(needle.encode()) for needle in needles], np.int64)
        self._trie = ahocorasick.Automaton()
        for needle_idx, needle in enumerate(needles):
            self._trie.add_word(needle.encode().decode("latin-1"), needle_idx)
        self._trie.make_automaton()

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the distinct needles found in each text. `texts` must not contain nulls."""
        _, offsets_buffer, data_buffer = texts.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        haystack = str(
            memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], "latin-1"
        )
        offsets = offsets - offsets[0]

        matches = chain.from_iterable(
            self._trie.iter(haystack) if len(self._trie) else ()
        )
        last_byte, needle_idx = np.fromiter(matches, np.int64).reshape(-1, 2).T
        row_idx = np.searchsorted(offsets, last_byte, side="right") - 1
        is_within_text = last_byte - self._sizes[needle_idx] + 1 >= offsets[row_idx]

        row_base_ids = np.arange(len(texts) + 1) * len(self._needles)
        empty_match_ids = [
            row_base_ids[:-1] + empty_idx
            for empty_idx in np.flatnonzero(self._sizes == 0)
        ]
        match_ids = np.unique(
            np.concatenate(
                [(row_base_ids[row_idx] + needle_idx)[is_within_text], *empty_match_ids]
            )
        )
        matched_needles = self._needles.take(match_ids % max(len(self._needles), 1))
        return pa.ListArray.from_arrays(
            np.searchsorted(match_ids, row_base_ids).astype(np.int32), matched_needles
        )
