"""Gap filling for date series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_dates(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    count_cols: Sequence[str],
    step_days: int = 1,
) -> DataFrame:
    """Insert zero-filled rows for the missing dates between each group's first and last date.

    Each row generates the dates up to the next row, which avoids a join with a calendar table.
    """
    next_date = lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    gaps_df = counts_df.withColumn(
        "_missing", coalesce(datediff(next_date, date_col) - step_days, lit(0))
    )
    exploded_df = gaps_df.withColumn(
        "_offset", explode(sequence(lit(0), "_missing", lit(step_days)))
    )
    is_original = col("_offset") == 0
    return exploded_df.select(
        *group_cols,
        date_add(date_col, "_offset").alias(date_col),
        *(
            when(is_original, col(count_col)).otherwise(0).alias(count_col)
            for count_col in count_cols
        ),
    )
