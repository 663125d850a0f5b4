"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, greatest, lead, least, row_number, when

from brewtally.functions.times import explode_date_range


def fill_missing_dates(
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    start_date: Column | str = "date",
    end_date: Column | str = "date",
) -> DataFrame:
    """Zero-fill the missing dates for each key. The input must be unique by key and `date`.

    Each series spans the key's own date range, extended to `start_date` and `end_date` if needed.
    Each row is exploded into the dates up to the next row, which avoids a calendar table join.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    date_ranges = daily_df.withColumns(
        {
            "_from": when(row_number().over(date_window) > 1, col("date")).otherwise(
                least(start_date, "date")
            ),
            "_to": coalesce(
                lead("date").over(date_window) - 1, greatest(end_date, "date")
            ),
        }
    )
    is_source_date = col("_day") == col("date")
    return date_ranges.withColumn("_day", explode_date_range("_from", "_to")).select(
        col("_day").alias("date"),
        *keys,
        *(
            when(is_source_date, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
