"""Detect benchmark passages in training documents, and remove either the passages or the documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every document window is looked up map-side, and
each hash match is verified against the actual words. No shuffle is needed unless the benchmark is too large for a
single broadcast. In that case it is split into shards, which require one pass each plus a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedmart.functions.lambdas import let
from feedmart.llm.batches import map_text_chunks
from feedmart.llm.benchmark_index import BenchmarkIndex
from feedmart.llm.columns import (
    wrap_rows_with_key,
    text_digest,
    unwrap_rows_with_result,
)
from feedmart.llm.spans import replace_spans
from feedmart.operators.joins import estimate_total_bytes
from feedmart.storage import scratch_table


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlap between documents and benchmark items.

    A document overlaps an item if it contains `window_words` consecutive words of the item, or all of a shorter item.
    Each benchmark shard holds about `shard_bytes` of text. Its index is roughly ten times larger, and is held in
    memory on the driver and in every Python worker.
    """

    window_words: int = 10
    shard_bytes: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("window_words must be at least 1")


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a `contamination` struct describing each text's overlap with a benchmark of `item_id` and `text`.

    Matching is case-insensitive for A-Z, and any non-alphanumeric ASCII character separates words. The fields are
    `n_words`; the merged `spans` of all matching windows, in code points (`start`, `end`) and in words (`first_word`,
    `end_word`); the distinct ids of the matched `items`, ascending; and `n_hit`, the number of words in the spans.

    Each row is scanned independently and in full, regardless of its length or a null or duplicate id. Null and empty
    texts have no words, in both inputs. Items with a null id are matched but not listed, and duplicate items count
    once. An empty benchmark matches nothing, and empty `documents` produce empty output.
    """

    def summarize_matches(matches: Column) -> Column:
        sizes = transform(
            matches["spans"], lambda span: span["end_word"] - span["first_word"]
        )
        n_hit = aggregate(
            sizes, lit(0).cast("bigint"), lambda total, size: total + size
        )
        items = array_sort(array_distinct(array_compact(matches["items"])))
        return matches.withField("items", items).withField("n_hit", n_hit)

    return unwrap_rows_with_result(
        _scan_documents(documents, benchmark, overlap),
        "contamination",
        let(col("found"), summarize_matches),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return, unchanged, the documents in which `with_contamination` finds no matches."""
    return (
        _scan_documents(documents, benchmark, overlap)
        .filter(F.size("found.spans") == 0)
        .select("row.*")
    )


def cut_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return all documents, with the spans detected by `with_contamination` removed from their text."""
    cleaned_text = replace_spans(col("row.text"), col("found.spans"), "")
    return unwrap_rows_with_result(
        _scan_documents(documents, benchmark, overlap), "text", cleaned_text
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each document as a `row` struct, with its benchmark matches in `found`."""
    inline_shard, *other_shards = _shard_benchmark(benchmark, overlap.shard_bytes)
    scanned = wrap_rows_with_key(documents, text_digest("text")).withColumn(
        "found", _scan("row.text", inline_shard, overlap)
    )
    if not other_shards:
        return scanned
    merged_matches = let(
        array_append("found_earlier", col("found")), _merge_shard_matches
    )
    return scanned.join(
        _find_matches_by_text(documents, other_shards, overlap), "key", "left"
    ).withColumn(
        "found",
        when(col("found_earlier").isNull(), col("found")).otherwise(merged_matches),
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", "text").distinct()
    shard_count = math.ceil(
        items.agg(estimate_total_bytes(items)).first()[0] / shard_bytes
    )
    if shard_count <= 1:
        return [items]
    items = scratch_table(
        items.withColumn("shard", pmod(xxhash64("item_id", "text"), shard_count))
    )
    return [items.filter(col("shard") == shard_id) for shard_id in range(shard_count)]


def _scan(text_column: str, shard: DataFrame, overlap: OverlapConfig) -> Column:
    items = shard.toArrow()
    index = BenchmarkIndex.of(
        items["item_id"].combine_chunks(),
        items["text"].combine_chunks(),
        overlap.window_words,
    )
    # Broadcast the index's fields, since a broadcast value can only use classes installed on the executors.
    broadcast_fields = shard.sparkSession.sparkContext.broadcast(vars(index))

    def scan_chunk(texts: pa.Array) -> pa.Array:
        return BenchmarkIndex(**broadcast_fields.value).scan(texts)

    span_type = (
        "struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>"
    )
    item_id_type = shard.schema["item_id"].dataType.simpleString()
    return map_text_chunks(
        text_column,
        scan_chunk,
        f"struct<n_words: bigint, spans: array<{span_type}>, items: array<{item_id_type}>>",
    )


def _find_matches_by_text(
    documents: DataFrame, shards: Sequence[DataFrame], overlap: OverlapConfig
) -> DataFrame:
    """Collect matches by text digest, scanning shards sequentially so that only one index is in use at a time."""

    def find_shard_matches(shard: DataFrame) -> DataFrame:
        scanned = documents.select(
            text_digest("text").alias("key"),
            _scan("text", shard, overlap).alias("found"),
        )
        return scratch_table(
            scanned.filter(F.size("found.spans") > 0).dropDuplicates(["key"])
        )

    matches_by_text = reduce(DataFrame.union, map(find_shard_matches, shards)).groupBy(
        "key"
    )
    return scratch_table(
        matches_by_text.agg(collect_list("found").alias("found_earlier"))
    )


def _merge_shard_matches(findings: Column) -> Column:
    """Merge the scan results of several shards into one."""
    spans = flatten(findings["spans"])
    # Sorting starts and ends independently preserves the covered words and eliminates nested spans.
    bounds = [
        array_sort(spans[bound]).alias(bound)
        for bound in ("start", "end", "first_word", "end_word")
    ]
    return struct(
        findings[0]["n_words"].alias("n_words"),
        let(arrays_zip(*bounds), _merge_sorted_spans).alias("spans"),
        flatten(findings["items"]).alias("items"),
    )


def _merge_sorted_spans(spans: Column) -> Column:
    def are_disjoint(left: Column, right: Column) -> Column:
        return coalesce(left["end"] <= right["start"], lit(True))

    return zip_with(
        F.filter(spans, lambda span, index: are_disjoint(get(spans, index - 1), span)),
        F.filter(spans, lambda span, index: are_disjoint(span, get(spans, index + 1))),
        lambda first, last: first.withField("end", last["end"]).withField(
            "end_word", last["end_word"]
        ),
    )
