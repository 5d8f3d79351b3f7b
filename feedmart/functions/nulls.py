"""Null-check predicates."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))
