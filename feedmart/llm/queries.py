"""Predefined reports over the text tables in a dataset directory. Each runs one operator on a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    split,
    transform,
)

from feedmart.functions.lambdas import let
from feedmart.llm import (
    chats,
    decontamination,
    jaccard_join,
    lines,
    packing,
    repetition,
    secret_scan,
    surrogates,
)
from feedmart.llm.columns import null_to_empty
from feedmart.llm.inputs import read_text_table, get_default_tokenization

# For sample data only: this secret is public, so anyone can recompute the surrogates derived from it.
SAMPLE_SECRET = "feedmart sample data"


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and whether it passes the repetition rules.

    `base_failed` flags documents rejected on word counts alone: too few words, or too many repeated words.
    """
    rules = repetition.RepetitionRules()
    metrics = repetition.with_repetition_metrics(
        read_text_table(spark, data_dir, "documents"), rules
    )
    text = null_to_empty("text")
    n_words = col("repetition.n_words")
    n_repeated = col("repetition.repeated_words")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    n_duplicate_lines = let(
        non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
    )
    return metrics.select(
        "doc_id",
        "repetition.n_words",
        "repetition.word_chars",
        regexp_count(text, lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        n_duplicate_lines.cast("bigint").alias("n_dup_lines"),
        n_repeated.alias("n_repeat_words"),
        (
            (n_words < rules.min_words)
            | (100 * n_repeated > rules.max_percent_of_words * n_words)
        ).alias("base_failed"),
        col("repetition.passes").alias("kept"),
        "repetition.repeated_chars",
        "repetition.longest_repeat",
    )


def recurring_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines deduplication drops from each document, with a checksum of the remaining text."""
    documents = read_text_table(spark, data_dir, "documents")
    return lines.with_kept_lines(documents, lines.build_keep_bitmaps(documents)).select(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        sha2("lines.kept_text", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join.cluster_near_duplicates(
        read_text_table(spark, data_dir, "documents")
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a checksum of each document's plaintext secrets, and the spans of all its secrets."""
    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["decoders"]) == 0
    )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.with_secrets(
        read_text_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_kind(rule.kind) for rule in secret_scan.DEFAULT_SECRET_RULES),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(plaintext_secrets)).cast("bigint").alias("n_encoded"),
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of mentions replaced."""
    documents = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = surrogates.with_surrogates(documents, secret)
    return pseudonymised.select(
        "doc_id", "text", size("surrogates").cast("bigint").alias("n_replaced")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a checksum of the matched items."""
    documents, benchmark = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = col("contamination.items").cast("array<string>")
    return decontamination.with_contamination(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        size(items).cast("bigint").alias("n_items"),
        sha2(array_join(sort_array(items), ","), 256).alias("items_sha256"),
        (col("contamination.n_hit") > 0).alias("contaminated"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return build_packing_layout(
        read_text_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the default tokenizer, replacing each piece's token ids with a checksum."""
    pieces = packing.split_documents(documents, get_default_tokenization(tokenizer_dir))
    checksummed = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksummed)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, excluding any that are a prefix of another."""
    return chats.format_chats(read_text_table(spark, data_dir, "conversations"))
