"""Pack tokenised documents into training sequences with minimal padding.

`split_documents` tokenises documents and splits them into pieces, `pack_pieces` assigns each piece a sequence and
offset, and `assemble_sequences` concatenates them. Pieces are hash-partitioned into pools of bounded size, so every
pool has the same length distribution, and each pool is balanced in a single task with Karmarkar-Karp differencing.

Token ids are stored as binary, four little-endian bytes each, so a training data loader can use them directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.batches import (
    CHUNK_BYTES,
    buffer_to_byte_strings,
    iter_chunk_slices,
    sizes_to_offsets,
    concat_ranges,
)
from feedmart.llm.differencing import pack_windows
from feedmart.llm.tokens import TOKEN_ID_DTYPE, Encoder, TokenizerConfig
from feedmart.storage import scratch_table

SEQUENCE_TOKENS = 1024

_SEQUENCES_PER_POOL = 1 << 24


def split_documents(
    documents: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = SEQUENCE_TOKENS,
    split_remainders: bool = True,
) -> DataFrame:
    """Tokenise and split documents into pieces: `doc_id`, `start`, `length`, `ids` and the total count `doc_tokens`.

    Each document yields as many full sequences as possible. A remainder longer than half a sequence is split again,
    since large pieces are hard to balance. With `split_remainders=False`, a document that fits is never split, which
    raises padding on typical text from about 0.5% to 3%. Every token, including EOS, is in exactly one piece.

    A null or empty text yields only the EOS token. Each row is processed independently and without truncation, even
    if its id is null or duplicated. Other columns are ignored. Empty input yields empty output.
    """
    piece_fields = StructType.fromDDL(
        "start bigint, length bigint, ids binary, doc_tokens bigint"
    )
    schema = StructType([documents.schema["doc_id"], *piece_fields])
    arrow_schema = to_arrow_schema(schema)
    max_remainder_tokens = math.ceil(capacity / 2) if split_remainders else capacity

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_config)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                doc_index, start = _compute_piece_starts(
                    np.diff(offsets), capacity, max_remainder_tokens
                )
                bounds = np.append(offsets[doc_index] + start, len(ids))
                token_bytes = buffer_to_byte_strings(
                    ids, bounds * TOKEN_ID_DTYPE.itemsize
                )
                doc_ids = batch["doc_id"][chunk].take(doc_index)
                doc_tokens = np.diff(offsets)[doc_index]
                yield pa.record_batch(
                    [doc_ids, start, np.diff(bounds), token_bytes, doc_tokens],
                    schema=arrow_schema,
                )

    return documents.select("doc_id", "text").mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 4096
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`. Pieces in a sequence are contiguous, but sequence ids have gaps.

    Only `length` is read, and it must be between 1 and `capacity`; other columns are passed through. Duplicate rows
    are separate pieces, and ties are broken by input order. That order is materialised before packing, so task
    retries produce the same assignments. Empty input yields empty output.
    """
    length = col("length")
    out_of_range = raise_error(
        f"the length of a piece must lie between 1 and {capacity}"
    )
    numbered = scratch_table(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            when(length.between(1, capacity), length)
            .otherwise(out_of_range)
            .alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        sequence_index, offset = _assign_piece_positions(
            pool["length"].to_numpy(), capacity
        )
        sequence_id = pool["pool"][0].as_py() * _SEQUENCES_PER_POOL + sequence_index
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_id, "offset": offset}
        )

    pool_count = max(1, math.ceil(numbered.count() / pool_pieces))
    pools = numbered.withColumn("pool", pmod(xxhash64("serial"), pool_count)).groupBy(
        "pool"
    )
    schema = StructType(
        [
            numbered.schema["piece"],
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    return pools.applyInArrow(pack_pool, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `n_tokens` before padding, and `pieces` for attention masks.

    A sequence is padded to `capacity` unless its length is a power of two, in which case it can be batched with
    other short sequences as is.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    token_bytes = aggregate("pieces", lit(b""), lambda acc, x: concat(acc, x["ids"]))
    padded = rpad(
        token_bytes,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, token_bytes).otherwise(padded).alias("ids"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _compute_piece_starts(
    doc_tokens: np.ndarray, capacity: int, max_remainder_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and its start offset within that document."""
    n_full, remainder = np.divmod(doc_tokens, capacity)
    counts = n_full + (remainder + max_remainder_tokens - 1) // max_remainder_tokens
    doc_index = np.repeat(np.arange(len(counts)), counts)
    piece_index = concat_ranges(np.zeros_like(counts), counts)
    n_full_before = np.minimum(piece_index, n_full[doc_index])
    return (
        doc_index,
        n_full_before * capacity + (piece_index - n_full_before) * max_remainder_tokens,
    )


def _assign_piece_positions(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index within the pool and its offset within that sequence."""
    full_indices = np.flatnonzero(lengths == capacity)
    short_indices = np.flatnonzero(lengths < capacity)
    windows = pack_windows(lengths[short_indices].tolist(), capacity)
    packed_order = np.concatenate(
        [short_indices[list(chain.from_iterable(windows))], full_indices]
    )
    counts = [*map(len, windows), *[1] * len(full_indices)]

    token_offsets = sizes_to_offsets(lengths[packed_order])[:-1]
    sequence_index, offset = np.empty((2, len(lengths)), np.int64)
    sequence_index[packed_order] = np.repeat(np.arange(len(counts)), counts)
    offset[packed_order] = token_offsets - np.repeat(
        token_offsets[sizes_to_offsets(counts)[:-1]], counts
    )
    return sequence_index, offset
