"""Key comparisons where nulls count as equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition matching ``cols`` with null equal to null; Spark still plans it as an equi-join."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
