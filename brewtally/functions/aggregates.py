"""Aggregate expressions. All support map-side partial aggregation, avoiding skew on hot keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    mode,
    when,
)

from brewtally.functions import ColumnOrName, as_column


def _order_if_not_null(order_by: ColumnOrName, value: ColumnOrName) -> Column:
    return when(isnotnull(value), as_column(order_by))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName = "seq") -> Column:
    """Return the first non-null value in the given order."""
    return min_by(value, _order_if_not_null(order_by, value))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName = "seq") -> Column:
    """Return the last non-null value in the given order."""
    return max_by(value, _order_if_not_null(order_by, value))


def most_frequent(value: ColumnOrName) -> Column:
    """Return the non-null mode, taking the smallest on ties. For low-cardinality columns."""
    return mode(value, deterministic=True)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by `where`, returning 0 instead of null."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def totals(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def row_count(name: str) -> Column:
    return count(lit(1)).alias(name)
