"""Join helpers for inputs that may outgrow the broadcast threshold or have skewed keys.

A side is broadcast only after its size has been measured. Larger inputs are shuffled, and adaptive query execution
(AQE) then splits the skewed partitions. AQE can only do so if neither side feeds directly from an aggregation into
the join, which is one reason why `prepare_lookup` materializes its input first.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from feedmart.storage import materialize_with_metrics

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

_BYTES_PER_ROW = 64
_BYTES_PER_VALUE = 16


def estimate_total_bytes(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate estimating the in-memory hash table size of `rows`, optionally filtered by `condition`."""
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(rows.columns)).cast(
        "bigint"
    )
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
    return zeroifnull(
        F.sum(row_bytes if condition is None else when(condition, row_bytes))
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Without `size_bytes`, measuring it takes one pass.

    Larger DataFrames get a sort-merge join hint, since Spark's own size estimate may be far too low.
    """
    if size_bytes is None:
        size_bytes = rows.agg(estimate_total_bytes(rows)).first()[0]
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows.hint("merge")


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup DataFrame and add a size-based hint for joining it to a larger, possibly skewed table."""
    materialized, metrics = materialize_with_metrics(
        rows, size=estimate_total_bytes(rows)
    )
    return broadcast_if_small(materialized, metrics["size"])


def join_null_safe(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the key columns from the left side."""
    return _join(left, right, dict.fromkeys(key_columns, _null_safe_equal), how)


def join_within_scope(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    scope_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join using standard equality on `id_column` and null-safe equality on `scope_columns`."""
    return _join(
        left,
        right,
        {id_column: operator.eq, **dict.fromkeys(scope_columns, _null_safe_equal)},
        how,
    )


def _null_safe_equal(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _join(
    left: DataFrame,
    right: DataFrame,
    comparators: Mapping[str, Callable[[Column, Column], Column]],
    how: str,
) -> DataFrame:
    right_aliases = {column: f"_right_{column}" for column in comparators}
    condition = [
        comparators[column](col(column), col(alias))
        for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_counterparts(
    rows: DataFrame, stored: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize an incremental batch and prune a large table to the rows that can match it on `key_columns`.

    The batch's id range is pushed down to the scan, which can then skip older files. If the batch's keys are small
    enough to broadcast, they also filter the table with a semi join, so that joining the two results does not
    shuffle the full table.
    """
    id_columns = [
        column
        for column in key_columns
        if isinstance(rows.schema[column].dataType, LongType)
    ]
    id_stats = {
        f"{column}_{agg_func.__name__}": agg_func(column)
        for column in id_columns
        for agg_func in (F.min, F.max, count)
    }
    rows, metrics = materialize_with_metrics(
        rows,
        size=estimate_total_bytes(rows.select(*key_columns)),
        count=count("*"),
        **id_stats,
    )
    for column in id_columns:
        if metrics[f"{column}_count"] == metrics["count"]:
            stored = stored.filter(
                col(column).between(metrics[f"{column}_min"], metrics[f"{column}_max"])
            )
    if metrics["size"] > MAX_BROADCAST_BYTES:
        return rows, stored
    return rows, join_null_safe(
        stored, broadcast(rows.select(*key_columns)), key_columns, "left_semi"
    )


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of an incremental batch whose key is not in a large table, using null-safe equality."""
    rows, candidates = with_counterparts(rows, stored.select(*key_columns), key_columns)
    return join_null_safe(rows, candidates, key_columns, "left_anti")
