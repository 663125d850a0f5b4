"""Lookups against the store dimension table (store_code, store).

No join hints are needed: Spark broadcasts the table automatically because its files are small,
and prunes a lookup from the plan when its result is unused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from brewtally.functions.aggregates import row_count
from brewtally.functions.numbers import zero_if_null
from brewtally.functions.text import strip_white_space, with_suffix_toggled
from brewtally.policy import UNKNOWN_ID

# The character for "store". Most store names end with it, but users include it inconsistently.
STORE_SUFFIX = "店"


def _join_store_code(
    df: DataFrame, stores: DataFrame, store_name: Column, output_col: str
) -> DataFrame:
    # Use the smallest code per name so that duplicate store names cannot fan out the join.
    lookup_df = stores.groupBy(col("store").alias("_listed")).agg(
        F.min("store_code").alias(output_col)
    )
    return df.join(lookup_df, store_name == col("_listed"), "left").drop("_listed")


def with_store_code(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store_code` by exact match on `store`. Unmatched names get null."""
    return _join_store_code(df, stores, col("store"), "store_code")


def with_store_name(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store` by joining on `store_code`. Unmatched codes get null."""
    return df.join(stores, "store_code", "left")


def with_fuzzy_store_code(
    df: DataFrame, stores: DataFrame, output_col: str
) -> DataFrame:
    """Add the store code for the trimmed name, falling back to toggling the 店 suffix."""
    trimmed = strip_white_space("store")
    df = _join_store_code(df, stores, trimmed, "_as_trimmed")
    df = _join_store_code(
        df, stores, with_suffix_toggled(trimmed, STORE_SUFFIX), "_as_toggled"
    )
    matched_code = coalesce("_as_trimmed", "_as_toggled")
    return df.withColumn(output_col, matched_code).drop("_as_trimmed", "_as_toggled")


def lacks_store_code() -> Column:
    return zero_if_null("store_code") == UNKNOWN_ID


def count_unmapped_store_names(df: DataFrame) -> DataFrame:
    """Count the rows for each store name that is not mapped to a store code."""
    unmapped = df.filter(isnotnull("store") & lacks_store_code())
    return unmapped.groupBy("store").agg(row_count("row_count"))
