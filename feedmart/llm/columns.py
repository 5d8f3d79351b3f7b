"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte digest to shuffle in place of the text. Null and empty texts have the same digest."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def wrap_rows_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside its `key`, to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), key.alias("key"))


def unwrap_rows_with_result(
    keyed_df: DataFrame, column_name: str, result: Column
) -> DataFrame:
    """Flatten the output of `wrap_rows_with_key`, adding or replacing `column_name` with `result`."""
    return keyed_df.select(
        col("row").withField(column_name, result).alias("row")
    ).select("row.*")
