"""Top-N selection, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with a leading 1-based `place` column. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `limit` rows of each group with their 1-based rank.

    Spark applies the limit within each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Unlike `dropDuplicates`, the result does not depend on partitioning."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")
