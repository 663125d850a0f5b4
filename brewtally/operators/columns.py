"""Helpers for quoting column names, filtering nulls and reordering columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate requiring all of the given columns to be non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def where_present(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to the scan."""
    return df.filter(all_not_null(columns))


def move_columns_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*map(quoted, [*columns, *other_columns]))
