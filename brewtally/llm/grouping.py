"""Skew-resistant joins and prefix sums that avoid shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from brewtally.llm.runtime import get_shuffle_partitions

ROWS_PER_SALT = 256


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join group-level columns onto each row, salting hot keys to mitigate skew.

    `groups` has one row per `key`, with its row count in `members`. A group larger than the
    average partition is spread across all partitions by hashing `salt_by`. There cannot be more
    hot keys than partitions, so they are safe to broadcast.
    """
    num_partitions = get_shuffle_partitions(df)
    total_rows = groups.agg(F.sum("members")).first()[0] or 0
    is_hot_key = col("members") > max(total_rows / num_partitions, ROWS_PER_SALT)
    hot_keys = groups.filter(is_hot_key).select(
        key, lit(num_partitions).alias("_salts")
    )
    salt = pmod(xxhash64(salt_by), coalesce("_salts", lit(1))).cast("int")
    salted_df = _null_safe_join(df, broadcast(hot_keys), [key], "left").withColumn(
        "_salt", salt
    )
    salts = sequence(lit(0), when(is_hot_key, num_partitions - 1).otherwise(0))
    replicated_groups = groups.withColumn("_salt", explode(salts))
    return _null_safe_join(salted_df, replicated_groups, [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add a column with the sum of `amount` over all preceding rows with the same keys.

    The first `order_by` column must be a 64-bit hash. Its leading bits split each group into about
    as many ranges as there are shuffle partitions. Rows are summed within their range, and only
    the range subtotals are combined per group. The result is independent of the number of ranges.
    """
    range_bits = max(get_shuffle_partitions(df).bit_length(), 4)
    bucketed_df = df.withColumn("_range", shiftright(order_by[0], 64 - range_bits))
    range_keys = [*keys, "_range"]

    def sum_preceding(
        value: Column, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    subtotals = bucketed_df.groupBy(*range_keys).agg(F.sum(amount).alias("_subtotal"))
    range_offsets = subtotals.select(
        *range_keys, sum_preceding(col("_subtotal"), keys, ["_range"]).alias("_base")
    )
    joined_df = _null_safe_join(bucketed_df, range_offsets, range_keys, "inner")
    prefix_sum = col("_base") + sum_preceding(amount, range_keys, order_by)
    return joined_df.withColumn(output_column, prefix_sum).drop("_range", "_base")
