"""Join and union helpers for combining DataFrames on a common key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from brewtally.functions.aggregates import totals
from brewtally.operators.columns import where_present


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_measures(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns of all DataFrames by key, using 0 where a DataFrame lacks the key.

    This is equivalent to a chain of null-safe full outer joins, but requires a single aggregation
    regardless of the number of inputs.
    """
    unioned = stack(dfs)
    measures = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(*totals(*measures))


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may be skewed on a key, or on null, to a lookup with few rows per key.

    Spark broadcasts `lookup_df` if its measured size is small enough. Otherwise AQE splits the
    skewed partition across tasks, but only if no upstream or downstream aggregation shares the
    join's partitioning. Packing the join keys into a struct gives the join its own partitioning.
    """
    join_key = struct(*keys)
    keyed_lookup = (
        where_present(lookup_df, *keys).withColumn("_key", join_key).drop(*keys)
    )
    return df.join(keyed_lookup, join_key == col("_key"), how).drop("_key")


def full_join_coalesce(
    preferred: DataFrame, fallback: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames, coalescing common columns with `preferred` first."""
    common_columns = [
        name
        for name in preferred.columns
        if name in fallback.columns and name not in keys
    ]
    aliases = {name: f"_fallback_{name}" for name in common_columns}
    joined = preferred.join(fallback.withColumnsRenamed(aliases), list(keys), "full")
    merged = joined.withColumns(
        {name: coalesce(name, aliases[name]) for name in common_columns}
    )
    return merged.drop(*aliases.values())


def null_safe_filter_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a `left_semi` or `left_anti` join, treating null keys as equal."""
    filter_keys = other.select(struct(*keys).alias("_wanted"))
    return df.join(filter_keys, struct(*keys) == col("_wanted"), how)
