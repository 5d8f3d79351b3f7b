"""Schemas and reader for a dataset's text tables, and the default tokenizer for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm.tokens import TokenizerConfig
from feedmart.session import configure

TEXT_TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or directory, with its declared schema."""
    return (
        configure(spark)
        .read.schema(TEXT_TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def get_default_tokenization(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the default tokenizer config: byte-level BPE with end-of-document token id 0."""
    return TokenizerConfig.from_file(TOKENIZER_FILE, end_id=0, folder=tokenizer_dir)
