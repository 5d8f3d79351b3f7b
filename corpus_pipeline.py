"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the last return
the `documents` schema, so a scheduler can run them as separate jobs with intermediate tables.

Every stage processes texts of any length without truncation, accepts nulls in any column and returns empty output
for empty input. Extra columns, regardless of name, pass through the first four stages and are ignored by the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedmart.llm.decontamination import drop_contaminated
from feedmart.llm.inputs import read_text_table
from feedmart.llm.jaccard_join import drop_near_duplicates
from feedmart.llm.lines import drop_recurring_lines
from feedmart.llm.queries import build_packing_layout
from feedmart.llm.repetition import drop_repetitive
from feedmart.storage import new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are repetitive or too short, including null and empty ones."""
    return drop_repetitive(docs)


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in the document with the largest id.

    No rows are dropped, even if their text becomes empty. Rows sharing an id are one document; null text stays null.
    """
    return drop_recurring_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows collapse to one. A row with a null id or text is deduplicated only against identical rows.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows are checked independently; null texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. All rows are packed; null text counts as empty."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the chunks of the packed sequences.

    Each stage's output is written to shared scratch storage and read back, and its temporary tables are cleaned up.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs
