"""Exact order statistics computed from histograms to avoid holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, shiftright, sort_array, when

from brewtally.functions.aggregates import row_count
from brewtally.operators.joins import skew_safe_join
from brewtally.operators.sequences import unbounded_frame, rows_through_current


def with_running_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add cumulative (`counted_so_far`) and total (`counted_in_all`) counts for each key.

    The histogram must have one row per key and value.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    return histogram.withColumns(
        {
            "counted_so_far": F.sum(weight_col).over(rows_through_current(window)),
            "counted_in_all": F.sum(weight_col).over(unbounded_frame(window)),
        }
    )


def nth_smallest(value_col: str, n: Column) -> Column:
    """Aggregate running counts to the first value whose count reaches `n`, or null if none does."""
    return F.min(when(col("counted_so_far") >= n, col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate running counts to the nearest-rank percentile, with `percent` from 0 to 100."""
    return nth_smallest(value_col, col("counted_in_all") * percent / 100)


def median(value_col: str) -> Column:
    """Aggregate running counts to the median, averaging the two middle values for an even count."""
    total_count = col("counted_in_all")
    return (
        nth_smallest(value_col, total_count / 2)
        + nth_smallest(value_col, (total_count + 1) / 2)
    ) / 2


def array_median(values: Column) -> Column:
    """Return the median of a small numeric array."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows per key by descending value, sorting only a histogram. Ties share a rank."""
    histogram = df.groupBy(*keys, value_col).agg(row_count("_ties"))
    rank = col("counted_in_all") - col("counted_so_far") + 1
    running_counts = with_running_counts(histogram, keys, value_col, "_ties")
    return skew_safe_join(
        df,
        running_counts.select(*keys, value_col, rank.alias(output_col)),
        [*keys, value_col],
    )
