"""Help with higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once. Used directly in a lambda, it would be computed per element."""
    return transform(array(value), lambda bound: body(bound))[0]
