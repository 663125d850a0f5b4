"""Audits for missing and late-arriving orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lead,
    struct,
)

from brewtally.functions.aggregates import row_count
from brewtally.functions.numbers import zero_if_null, safe_divide
from brewtally.functions.times import as_date, month_of, calendar_months_between
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join
from brewtally.operators.sequences import rows_before_current
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import MONTH_KEY
from brewtally.session import materialize
from brewtally.sources import Source

MIN_GAP_DAYS = 3


def find_order_gaps(orders: DataFrame, min_gap_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find consecutive days without orders per store, up to the latest order date of any store."""
    valid_orders = where_present(orders, "ordered_at", "store_code")
    order_dates = materialize(
        valid_orders.select(
            "store_code", as_date("ordered_at").alias("date")
        ).distinct()
    )
    max_date = order_dates.agg(F.max("date")).scalar()
    next_order_date = lead("date").over(
        Window.partitionBy("store_code").orderBy("date")
    )
    return (
        order_dates.withColumn("next_day", next_order_date)
        .withColumn("gap_end", coalesce(col("next_day") - 1, max_date))
        .selectExpr(
            "store_code",
            "date + 1 AS gap_start",
            "gap_end",
            "CAST(datediff(gap_end, date) AS bigint) AS gap_days",
            "next_day IS NULL AS still_open",
        )
        .filter(col("gap_days") >= min_gap_days)
    )


def store_order_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each store's orders, which may indicate closures, lost files or POS outages."""
    return find_order_gaps(CleanTables(spark, source).orders)


def summarize_late_orders(orders: DataFrame) -> DataFrame:
    """Summarize orders that arrived after an order from a later month, by month and store.

    Lateness depends only on when each month's first order arrived, so the window sorts one row
    per store and month instead of all of a store's orders.
    """
    arrivals = where_present(orders, "ordered_at", "store_code").select(
        month_of("ordered_at").alias("month"), "store_code", "seq"
    )
    later_months_window = rows_before_current(
        Window.partitionBy("store_code").orderBy(desc("month"))
    )
    started_later_months = F.filter(
        "later", lambda month: month["first_seq"] < col("last_seq")
    )
    monthly_cutoffs = (
        arrivals.groupBy(*MONTH_KEY)
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .withColumn(
            "later",
            collect_list(struct("month", "first_seq")).over(later_months_window),
        )
        .select(
            *MONTH_KEY,
            array_min("later.first_seq").alias("moved_on_at"),
            zero_if_null(
                calendar_months_between(
                    "month", array_max(started_later_months)["month"]
                )
            ).alias("delay"),
        )
    )
    return (
        skew_safe_join(arrivals, monthly_cutoffs, MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            row_count("order_count"),
            expr("count_if(seq > moved_on_at) AS late_orders"),
            F.max("delay").alias("max_delay_months"),
        )
        .withColumn("late_share", safe_divide("late_orders", "order_count"))
    )


def late_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders that arrived after their store began sending orders for a later month."""
    return summarize_late_orders(CleanTables(spark, source).orders)
