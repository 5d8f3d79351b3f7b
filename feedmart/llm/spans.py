"""Merge overlapping spans and replace spans in text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8, size, when


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return the resulting starts and ends in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in a text. `spans` is an array of structs with `start` and `end`, sorted by `start`.

    Overlapping spans are replaced as one. Texts without spans, including nulls, never leave the JVM.
    """

    def replace_in_text(original: str, row_spans: list[dict[str, int]]) -> str:
        segments, position = [], 0
        for span in row_spans:
            if span["start"] >= position:
                segments.append(original[position : span["start"]])
            position = max(position, span["end"])
        return replacement.join([*segments, original[position:]])

    @arrow_udf("string")
    def replace_in_batch(originals: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(originals.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                original and replace_in_text(original, row_spans)
                for original, row_spans in rows
            ],
            pa.string(),
        )

    return coalesce(
        replace_in_batch(when(size(spans) > 0, make_valid_utf8(text)), spans), text
    )
