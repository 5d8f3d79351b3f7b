"""Count tokens per document in flat token files, which have no index and delimit documents with an end id.

Files are read in blocks, so even a single huge file is processed in parallel across the cluster. Each task finds
the end ids in a block with one vectorised comparison. A prefix scan over two values per block then gives the start
offset and index of each block's first document, no matter how many blocks that document spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    zeroifnull,
)

from feedmart.frames import Record, map_records
from feedmart.session import parallelism
from feedmart.sources.files import Folder, list_files
from feedmart.storage import materialize_with_metrics, qualify_path, scratch_table

_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class TokenFormat:
    """Format of a token file: a flat array of ids of one NumPy integer dtype, with `end_id` after each document."""

    end_id: int
    id_type: str = "<u2"
    suffix: str = ".bin"

    def __post_init__(self) -> None:
        limits = np.iinfo(self.id_type)
        if not limits.min <= self.end_id <= limits.max:
            raise ValueError(
                f"the type {self.id_type} cannot hold the end id {self.end_id}"
            )

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize


def read_document_lengths(
    spark: SparkSession,
    folder: str,
    token_format: TokenFormat,
    block_tokens: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return `path`, `doc_index`, `start`, `n_tokens` and `is_ended` for each document in the files under `folder`.

    Document indices and token offsets are zero-based per file, and `n_tokens` excludes the end id. Two consecutive
    end ids delimit an empty document. Ids after the last end id form a document with `is_ended` false, and trailing
    bytes that do not make up a whole id are ignored. Missing folders, empty folders and empty files produce no rows.
    """
    root = qualify_path(spark, folder)
    block_ends = scratch_table(
        _find_document_ends(
            _plan_blocks(spark, root, token_format, block_tokens), root, token_format
        )
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = block_ends.select(
        "path",
        "first",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "path",
        "first",
        zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("documents_before"),
        zeroifnull(F.max("last_end").over(preceding_blocks) + 1).alias("open_since"),
    )

    spans = transform(
        "ends",
        lambda end, index: struct(
            (col("documents_before") + index).alias("doc_index"),
            coalesce(get("ends", index - 1) + 1, "open_since").alias("start"),
            end.alias("end"),
        ),
    )
    documents = block_ends.join(block_offsets, ["path", "first"]).select(
        "path", "file_tokens", inline(spans)
    )
    return documents.select(
        "path",
        "doc_index",
        "start",
        (col("end") - col("start")).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("is_ended"),
    )


def aggregate_file_totals(lengths: DataFrame) -> DataFrame:
    """Aggregate the output of `read_document_lengths` into `n_documents`, `n_tokens` and `longest` per `path`."""
    return lengths.groupBy("path").agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _plan_blocks(
    spark: SparkSession, root: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return each block's `first` token offset and `size`, with a partition count scaled to the data volume."""
    file_tokens = call_function("div", col("size_bytes"), lit(token_format.id_bytes))
    listing = list_files(spark, root).filter(
        col("path").endswith(token_format.suffix) & (file_tokens > 0)
    )
    files, metrics = materialize_with_metrics(
        listing.select("path", file_tokens.alias("file_tokens")),
        tokens=zeroifnull(F.sum("file_tokens")),
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    num_partitions = max(
        parallelism(spark),
        math.ceil(metrics["tokens"] / (block_tokens * _BLOCKS_PER_TASK)),
    )
    return (
        files.withColumn("first", explode(block_starts))
        .withColumn("size", least(col("file_tokens") - col("first"), lit(block_tokens)))
        .repartition(num_partitions, "path", "first")
    )


def _find_document_ends(
    blocks: DataFrame, root: str, token_format: TokenFormat
) -> DataFrame:
    """Return the file-level token offsets at which documents end, for each block that contains any."""

    def scan_blocks(records: Iterator[Record]) -> Iterator[Record]:
        folder = Folder(root)
        id_bytes = token_format.id_bytes
        for block in records:
            content = folder.read_range(
                block["path"], block["first"] * id_bytes, block["size"] * id_bytes
            )
            is_end = (
                np.frombuffer(content, token_format.id_type, block["size"])
                == token_format.end_id
            )
            ends = block["first"] + np.flatnonzero(is_end)
            if (
                block["first"] + block["size"] == block["file_tokens"]
                and not is_end[-1]
            ):
                ends = np.append(ends, block["file_tokens"])
            if len(ends):
                yield {**block, "ends": ends}

    return map_records(
        blocks,
        scan_blocks,
        "path string, file_tokens bigint, first bigint, ends array<bigint>",
        1,
    )
