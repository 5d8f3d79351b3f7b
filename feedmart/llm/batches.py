"""Helpers for applying NumPy functions to a text column in size-bounded chunks, plus offset and index utilities."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1024 * 1024


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about `chunk_bytes`. Texts are never split, so a chunk may exceed that size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def map_text_chunks(
    text: Column | str, scan: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `scan` to a text column chunk by chunk. It must return one value of `return_type` per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [
            scan(texts[chunk]).cast(arrow_type) for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return scan_batch(text)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def buffer_to_byte_strings(
    content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return zero-copy slices of a buffer between consecutive byte offsets, as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """Group values into one list per row. `row_indices` gives the row of each value and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine parallel arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
