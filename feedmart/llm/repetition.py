"""Quality filter that rejects repetitive documents.

A suffix array over a document's words finds its maximal repeats. Their spans are merged, and the rules limit both
the share of the document they cover and the length of the longest repeat. Documents are evaluated map-side, so no
shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedmart.llm.batches import (
    group_values_by_row,
    sizes_to_offsets,
    map_text_chunks,
    to_struct_array,
)
from feedmart.llm.spans import merge_overlapping_spans
from feedmart.llm.suffix_arrays import maximal_repeats
from feedmart.llm.words import CASE_SENSITIVE, TokenizedTexts

_REPETITION_TYPE = (
    "struct<n_words: bigint, word_chars: bigint, repeated_words: bigint, repeated_chars: bigint, "
    "longest_repeat: bigint, spans: array<struct<start: bigint, end: bigint>>, passes: boolean>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds, all inclusive. Only repeats of at least `min_repeat_words` words are counted."""

    min_repeat_words: int = 8
    min_words: int = 20
    max_percent_of_words: int = 30
    max_percent_of_chars: int = 30
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise ValueError("min_repeat_words must be at least 1")


def with_repetition_metrics(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add a `repetition` struct with each text's repetition metrics and pass/fail result.

    Words are split on ASCII whitespace and compared case-sensitively. `n_words` and `word_chars` count the words and
    their code points; `repeated_words` and `repeated_chars` count those within any occurrence of a repeat.
    `longest_repeat` is measured in words, `spans` holds the merged repeats, and `passes` is true if all rules are met.

    Each row is evaluated independently and without truncation, even if its id is null or duplicated. A null or
    empty text has no words. Empty input yields empty output.
    """
    return documents.withColumn("repetition", _repetition_column(rules))


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the documents that pass the repetition rules, unchanged. See `with_repetition_metrics`."""
    return documents.filter(_repetition_column(rules)["passes"])


def _repetition_column(rules: RepetitionRules) -> Column:
    return map_text_chunks(
        "text", partial(_evaluate_repetition, rules=rules), _REPETITION_TYPE
    )


def _evaluate_repetition(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = TokenizedTexts.of(texts, CASE_SENSITIVE)
    starts, ends = _find_repeats_within_texts(words, rules.min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text_of(starts), ends - starts)

    starts, ends = merge_overlapping_spans(starts, ends)
    char_offsets = sizes_to_offsets(words.lengths())
    word_chars = np.diff(char_offsets[words.text_offsets])
    repeated_words = words.sum_by_text(starts, ends - starts)
    repeated_chars = words.sum_by_text(
        starts, char_offsets[ends] - char_offsets[starts]
    )
    span_starts, span_ends = words.spans(starts, ends)
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        repeated_words=repeated_words,
        repeated_chars=repeated_chars,
        longest_repeat=longest_repeat,
        spans=group_values_by_row(
            words.text_of(starts),
            to_struct_array(start=span_starts, end=span_ends),
            len(texts),
        ),
        passes=(words.counts >= rules.min_words)
        & (100 * repeated_words <= rules.max_percent_of_words * words.counts)
        & (100 * repeated_chars <= rules.max_percent_of_chars * word_chars)
        & (longest_repeat <= rules.max_repeat_words),
    )


def _find_repeats_within_texts(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each text's maximal repeats using a single suffix array for the whole chunk.

    Each text gets its own symbol range and end sentinel, so repeats never match across texts.
    """
    text_index = np.repeat(np.arange(len(words.counts)), words.counts + 1)
    sentinel = len(words.vocabulary)
    symbols = np.insert(words.ids, words.text_offsets[1:], sentinel) + text_index * (
        sentinel + 1
    )
    starts, ends = maximal_repeats(symbols, min_length)
    return starts - text_index[starts], ends - text_index[starts]
