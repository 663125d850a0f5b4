"""Deduplication with an explicit ordering that determines which row is kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, struct


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal.

    Spark also applies the window group limit before the shuffle, so each map task emits only one
    row per key. List the most selective key first so the sort rarely has to compare the others.
    """
    return _deduplicate(df, keys, [asc(column) for column in order])


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the entire last row for each key, including any null values. See `keep_first`."""
    return _deduplicate(df, keys, [desc(column) for column in order])


def drop_duplicate_rows(
    df: DataFrame, columns: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return each distinct combination of `columns` with the `order` values of its first row."""
    grouped = df.groupBy(*columns)
    if len(order) == 1:
        return grouped.agg(F.min(order[0]).alias(order[0]))
    deduplicated = grouped.agg(F.min(struct(*order)).alias("_first"))
    return deduplicated.select("*", "_first.*").drop("_first")
