"""Remove lines duplicated across documents, such as menus and disclaimers, using only built-in Spark functions.

Line hashes are range-partitioned and sorted by document and position, so the first occurrence of each line comes
first in its group. The result is one small keep bitmap per document; the text itself is never part of the sort.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    first,
    flatten,
    lag,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from feedmart.functions.lambdas import let
from feedmart.llm.columns import (
    wrap_rows_with_key,
    null_to_empty,
    unwrap_rows_with_result,
)
from feedmart.storage import scratch_table

_WHITESPACE = " \t\n\v\f\r"
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
_KEEP_ALL_MASK = -1


@dataclass(frozen=True)
class LineDedupRules:
    """Rules for cross-document line deduplication.

    A line is a duplicate if it has at least `min_chars` code points and appears in at least `min_documents`
    documents. It is kept only in the document with the smallest id, or the largest if `prefer_largest_id` is set.
    That document retains every occurrence if `keep_repeats` is set, and only the first otherwise.
    """

    min_chars: int = 20
    min_documents: int = 3
    prefer_largest_id: bool = True
    keep_repeats: bool = True


def build_keep_bitmaps(
    documents: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return `doc_id`, `text_hash` and a `keep` bitmap for each document that has lines to drop.

    The bitmap has one bit per line, set if the line is kept. It is stored as a sparse map from word index to 64-bit
    word that omits words with all bits set, so its size scales with the dropped lines, not the document length.

    Texts are split on line feeds, and a null or empty text counts as one empty line. Lines are compared after
    trimming ASCII whitespace and lowercasing A-Z. Rows with the same id count as one document and are distinguished
    by `text_hash`. A null id is treated as a regular id with the lowest priority. Empty input yields empty output.
    """
    occurrences = scratch_table(_occurrences(documents, rules))
    position = col("position")
    bit = call_function("shiftleft", lit(1).cast("bigint"), position % _WORD_BITS)
    return (
        _find_duplicate_occurrences(occurrences, rules)
        .groupBy(
            "doc_id", "text_hash", (position / _WORD_BITS).cast("int").alias("word")
        )
        .agg(bitwise_not(bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(
            map_from_entries(sort_array(collect_list(struct("word", "bits")))).alias(
                "keep"
            )
        )
    )


def with_kept_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply bitmaps from `build_keep_bitmaps`, adding a `lines` struct: `n_lines`, `n_dropped`, non-null `kept_text`."""

    def build_summary(lines: Column, kept: Column) -> Column:
        return struct(
            size(lines).cast("bigint").alias("n_lines"),
            (size(lines) - size(kept)).cast("bigint").alias("n_dropped"),
            array_join(kept, "\n").alias("kept_text"),
        )

    result = let(
        _split_lines("row.text"),
        lambda lines: let(
            _filter_kept_lines(lines), lambda kept: build_summary(lines, kept)
        ),
    )
    return unwrap_rows_with_result(_join_bitmaps(documents, bitmaps), "lines", result)


def drop_recurring_lines(
    documents: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return all documents without the lines that `build_keep_bitmaps` drops. Unaffected texts are unchanged."""
    deduplicated_text = let(
        _split_lines("row.text"),
        lambda lines: array_join(_filter_kept_lines(lines), "\n"),
    )
    text = when(col("keep").isNull(), col("row.text")).otherwise(deduplicated_text)
    return unwrap_rows_with_result(
        _join_bitmaps(documents, build_keep_bitmaps(documents, rules)), "text", text
    )


def _split_lines(text_col: str) -> Column:
    return split(null_to_empty(text_col), "\n")


def _occurrences(documents: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return the location and 128-bit hash of every line with at least `min_chars` code points."""
    hashed = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    lines = hashed.select(
        "doc_id",
        "text_hash",
        posexplode(_split_lines("text")).alias("position", "line"),
    )
    line = btrim("line", lit(_WHITESPACE))
    # `lower` is several times faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = length(line) == octet_length(line)
    lowercased = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    hash_cols = [xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS]
    long_lines = lines.filter(length(line) >= rules.min_chars).withColumn(
        "line", lowercased
    )
    return long_lines.select(*hash_cols, "doc_id", "text_hash", "position")


def _find_duplicate_occurrences(
    occurrences: DataFrame, rules: LineDedupRules
) -> DataFrame:
    """Return the line occurrences to drop. Hot lines are pre-aggregated and salted by `doc_id` to avoid skew."""
    # Bitwise NOT reverses integer order and, unlike negation, cannot overflow.
    rank = bitwise_not("doc_id") if rules.prefer_largest_id else col("doc_id")
    ranked = occurrences.withColumn(
        "document", struct(rank.isNull().alias("is_unnamed"), rank.alias("rank"))
    )
    location = struct("document", "position")

    ordered_window = Window.partitionBy(*_LINE_HASH_COLUMNS, "run").orderBy(
        "document", "position"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = (
        ranked.join(
            broadcast(_aggregate_hot_lines(ranked, location)),
            _LINE_HASH_COLUMNS,
            "left",
        )
        .withColumn("run", when(col("hot_first").isNotNull(), col("doc_id")))
        .repartitionByRange(*_LINE_HASH_COLUMNS, "run")
        .sortWithinPartitions(*_LINE_HASH_COLUMNS, "run", "document", "position")
        .withColumn(
            "opens_document",
            ~lag("document").over(ordered_window).eqNullSafe(col("document")),
        )
        .withColumns(
            {
                "first": coalesce("hot_first", first(location).over(unbounded_window)),
                "n_documents": coalesce(
                    "hot_documents", count_if("opens_document").over(unbounded_window)
                ),
            }
        )
    )
    is_kept = (
        col("document") == col("first.document")
        if rules.keep_repeats
        else location == col("first")
    )
    return annotated.filter((col("n_documents") >= rules.min_documents) & ~is_kept)


def _aggregate_hot_lines(ranked: DataFrame, location: Column) -> DataFrame:
    """Return the first location and document count of each line with more rows than an average partition.

    There are always fewer such lines than shuffle partitions, so the result is small enough to broadcast.
    """
    num_partitions = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        ranked.groupBy(*_LINE_HASH_COLUMNS)
        .count()
        .filter(col("count") > ranked.count() / num_partitions)
    )
    return scratch_table(
        ranked.join(broadcast(hot_keys), _LINE_HASH_COLUMNS, "left_semi")
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.min(location).alias("hot_first"),
            count_distinct("document").alias("hot_documents"),
        )
    )


def _join_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    rows = wrap_rows_with_key(
        documents, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    return rows.join(
        bitmaps.select(struct("doc_id", "text_hash").alias("key"), "keep"),
        "key",
        "left",
    )


def _filter_kept_lines(lines: Column) -> Column:
    """Return the lines whose bit is set in the `keep` column, or all lines if `keep` is null."""

    def filter_by_word(word_index: Column) -> Column:
        bits = coalesce(try_element_at("keep", word_index), lit(_KEEP_ALL_MASK))
        line_slice = F.slice(lines, word_index * _WORD_BITS + 1, _WORD_BITS)
        return let(
            bits,
            lambda mask: F.filter(
                line_slice, lambda _, index: bit_get(mask, index) == 1
            ),
        )

    word_indices = sequence(lit(0), ((size(lines) - 1) / _WORD_BITS).cast("int"))
    return when(col("keep").isNull(), lines).otherwise(
        flatten(transform(word_indices, filter_by_word))
    )
