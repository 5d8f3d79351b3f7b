"""Skew-resistant window functions for groups too large for one task.

Spark evaluates each window partition in a single task. Here, rows are first range-partitioned by group and sort
order into evenly sized *blocks*, so a hot key spans many of them. Windows are evaluated per block, and values
that cross block boundaries are propagated through a carry table with at most two rows per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from feedmart.frames import create_df_from_records
from feedmart.operators.joins import join_null_safe
from feedmart.storage import materialize, scratch_table

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into blocks. The `order` columns sort ascending and must be unique within a group."""

    blocks: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition rows into blocks. Boundaries are sampled, so the result is persisted to keep them stable."""
        partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        return cls(scratch_table(partitioned_df), group_cols, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def with_next(self, output_col: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of `columns` from the next row in the group, or null for the group's last row."""
        values = struct(*columns)
        first_rows_df = self._per_block(min_by(values, struct(*self.order)))
        carry_df = first_rows_df.select(
            _BLOCK_COLUMN,
            *self.group,
            lead("_summary").over(self._across_blocks()).alias("_carried"),
        ).filter(col("_carried").isNotNull())
        windowed_df = self.blocks.withColumn(
            output_col, lead(values).over(self._within_block())
        )
        joined_df = self._join_borders(windowed_df, carry_df)
        return replace(
            self,
            blocks=joined_df.withColumn(
                output_col, coalesce(output_col, "_carried")
            ).drop("_carried"),
        )

    def with_sums(
        self, weight: Column, before: str, after: str | None = None
    ) -> OrderedGroups:
        """Add the sum of `weight` over the group's preceding rows and, if `after` is given, its following rows."""

        def build_exclusive_sums(
            value: Column, window: WindowSpec
        ) -> dict[str, Column]:
            running_sum = F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            total = F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            return {"before": running_sum - value, "after": total - running_sum}

        carry_sums = build_exclusive_sums(col("_summary"), self._across_blocks())
        carry_df = (
            self._per_block(F.sum(weight))
            .select(
                _BLOCK_COLUMN,
                *self.group,
                carry_sums["before"].alias("_before"),
                carry_sums["after"].alias("_after"),
            )
            .filter((col("_before") != 0) | (col("_after") != 0))
        )
        output_cols = {
            side: name for side, name in (("before", before), ("after", after)) if name
        }
        local_sums = build_exclusive_sums(weight, self._within_block())
        windowed_df = self.blocks.withColumns(
            {name: local_sums[side] for side, name in output_cols.items()}
        )
        joined_df = self._join_borders(windowed_df, carry_df).withColumns(
            {
                name: col(name) + coalesce(f"_{side}", lit(0))
                for side, name in output_cols.items()
            }
        )
        return replace(self, blocks=joined_df.drop("_before", "_after"))

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.group).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_BLOCK_COLUMN)

    def _per_block(self, agg_expr: Column) -> DataFrame:
        return self.blocks.groupBy(_BLOCK_COLUMN, *self.group).agg(
            agg_expr.alias("_summary")
        )

    def _join_borders(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        # Only a block's first and last groups can span other blocks, which bounds the broadcast size.
        return join_null_safe(
            df, broadcast(carry_df), [_BLOCK_COLUMN, *self.group], "left"
        )


def exact_summary_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `count`, `min`, `median` and `max` of a non-null column per group.

    Spark's built-in `median` holds an entire group in one task. Here, a value contributes to the median if the
    row counts below and above it differ by no more than its own frequency.
    """
    count = col("count")
    value_counts = OrderedGroups.of(
        df.groupBy(*group_cols, value_col).count(), group_cols, [value_col]
    ).with_sums(count, "_below", "_above")
    middle_value = when(F.abs(col("_below") - col("_above")) <= count, col(value_col))
    return value_counts.rows.groupBy(*group_cols).agg(
        F.sum(count).alias("count"),
        F.min(value_col).alias("min"),
        ((F.min(middle_value) + F.max(middle_value)) / 2).alias("median"),
        F.max(value_col).alias("max"),
    )


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive numbers to distinct rows, ascending with nulls last, without a single-partition sort.

    Each task numbers its own block. Only the block sizes, one row per block, are collected to compute offsets.
    """
    sort_exprs = [asc_nulls_last(column) for column in order_cols]
    blocks_df = materialize(
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumns(
            {
                _BLOCK_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    block_stats = (
        blocks_df.groupBy(_BLOCK_COLUMN).agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = []
    for block_id, row_count, min_serial in sorted(block_stats):
        offsets.append({_BLOCK_COLUMN: block_id, "_shift": start - min_serial})
        start += row_count
    joined_df = blocks_df.join(
        broadcast(
            create_df_from_records(
                df.sparkSession, offsets, f"{_BLOCK_COLUMN} int, _shift bigint"
            )
        ),
        _BLOCK_COLUMN,
    )
    return joined_df.select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )
