"""Data-quality checks. Each check can return its failures, and multiple checks can be counted in a single job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    zeroifnull,
)

from feedmart.functions.nulls import all_not_null
from feedmart.operators.joins import join_within_scope
from feedmart.storage import materialize


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that fails each row for which the `fails` condition is true."""

    name: str
    column: str
    fails: Column

    def failures(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails)


def not_null(column: str) -> RowCheck:
    """Build a check that fails each row in which `column` is null."""
    return RowCheck("not_null", column, col(column).isNull())


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check that reports one failure per duplicated non-null value in each `within` group."""

    column: str
    within: Sequence[str] = ()
    name = "unique"

    def failures(self, df: DataFrame) -> DataFrame:
        value_counts = (
            df.filter(all_not_null(self.column))
            .groupBy(*self.within, self.column)
            .count()
        )
        return value_counts.filter(col("count") > 1)

    def tally(self, df: DataFrame) -> DataFrame:
        return self.failures(df).select(lit(1).alias("failures"))


@dataclass(frozen=True)
class RelationshipCheck:
    """Referential integrity check that fails rows whose non-null key, scoped by `within`, is not in `parent`."""

    column: str
    parent: DataFrame
    within: Sequence[str] = ()
    name = "relationships"

    def failures(self, df: DataFrame) -> DataFrame:
        return join_within_scope(
            df.filter(all_not_null(self.column)),
            self.parent,
            self.column,
            self.within,
            "left_anti",
        )

    def tally(self, df: DataFrame) -> DataFrame:
        return self.failures(
            df.groupBy(*self.within, self.column).agg(count("*").alias("failures"))
        )


Check = RowCheck | UniqueCheck | RelationshipCheck


def row_check_aggregates(checks: Sequence[Check]) -> list[Column]:
    """Return aggregate expressions for the row count and each row check's failure count, usable in any grouping."""
    failure_counts = (
        count_if(check.fails).alias(_failure_count_alias(check))
        for check in checks
        if isinstance(check, RowCheck)
    )
    return [count("*").alias("row_count"), *failure_counts]


def count_failures(
    df: DataFrame,
    checks: Sequence[Check],
    precomputed_counts: DataFrame | None = None,
    dimension_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per check with its `assertion`, `column_name` and `failures`, and the table's `row_count`.

    All row checks share one scan, which is skipped if `precomputed_counts` provides `df` already aggregated with
    `row_check_aggregates`. The same scan also covers relationship checks on `dimension_keys`, which should be
    low-cardinality columns. The remaining checks first aggregate their column to its distinct values.
    """
    if dimension_keys:
        value_counts = materialize(_count_per_value(df, dimension_keys, checks))
        precomputed_counts = value_counts.filter("of_first_column")
    counts = (
        df.agg(*row_check_aggregates(checks))
        if precomputed_counts is None
        else precomputed_counts
    )
    for check in checks:
        if isinstance(check, RowCheck):
            continue
        if (
            isinstance(check, RelationshipCheck)
            and check.column in dimension_keys
            and not check.within
        ):
            failures = check.failures(value_counts).select(
                col("row_count").alias(_failure_count_alias(check))
            )
        else:
            failures = check.tally(df).select(
                col("failures").alias(_failure_count_alias(check))
            )
        counts = counts.unionByName(failures, allowMissingColumns=True)
    results = (
        struct(
            lit(check.name).alias("assertion"),
            lit(check.column).alias("column_name"),
            zeroifnull(F.sum(_failure_count_alias(check))).alias("failures"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
        )
        for check in checks
    )
    return counts.agg(array(*results).alias("results")).select(inline("results"))


def _count_per_value(
    df: DataFrame, columns: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Compute `row_check_aggregates` with one grouping set per column. Each set covers all rows; other keys are null."""
    groups = df.groupingSets([[column] for column in columns], *columns)
    return groups.agg(
        (grouping(columns[0]) == 0).alias("of_first_column"),
        *row_check_aggregates(checks),
    )


def _failure_count_alias(check: Check) -> str:
    return f"{check.name}_{check.column}"
