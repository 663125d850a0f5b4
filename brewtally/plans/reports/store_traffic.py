"""Store traffic reports: hourly profiles, top drinks, active customers and visit anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    hour,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    size,
    transform,
    weekday,
    when,
)

from brewtally.functions.aggregates import row_count, total
from brewtally.functions.numbers import safe_divide
from brewtally.functions.times import as_date, month_of
from brewtally.operators.calendar import fill_missing_dates
from brewtally.operators.columns import where_present
from brewtally.operators.quantiles import array_median
from brewtally.operators.sequences import rows_through_current
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import DAY_KEY, MONTH_KEY
from brewtally.session import materialize
from brewtally.sources import Source

TOP_DRINKS = 5
ACTIVE_WINDOW_DAYS = (7, 28)
ANOMALY_HISTORY_WEEKS = 8
ANOMALY_MAD_THRESHOLD = 5


def build_weekly_profile(orders: DataFrame) -> DataFrame:
    """Aggregate orders per store, weekday and hour.

    Grouping sets compute hourly counts by date and by customer, plus daily totals, in one pass.
    """
    weekday_key = ["store_code", "weekday_no"]
    hour_key = ["store_code", "weekday_no", "hour_no"]
    enriched_orders = where_present(orders, "ordered_at").withColumns(
        {
            "date": as_date("ordered_at"),
            "weekday_no": (weekday(as_date("ordered_at")) + 1).cast("long"),
            "hour_no": hour("ordered_at").cast("long"),
        }
    )
    grouping_sets = [
        [*hour_key, "date"],
        [*hour_key, "connected_id"],
        [*weekday_key, "date"],
    ]
    orders_per_date = when(isnotnull("date"), col("orders"))
    hourly_stats = (
        enriched_orders.groupingSets(grouping_sets, *hour_key, "date", "connected_id")
        .agg(row_count("orders"))
        .groupBy(*hour_key)
        .agg(
            F.sum(orders_per_date).alias("order_count"),
            count("connected_id").alias("customers"),
            count("date").alias("dates"),
            F.max(orders_per_date).alias("peak_orders"),
        )
    )
    # The row with a null hour is the all-day subtotal, so it has the highest date count.
    return (
        hourly_stats.withColumn(
            "open_days", F.max("dates").over(Window.partitionBy(*weekday_key))
        )
        .filter("hour_no IS NOT NULL")
        .withColumn("avg_orders", safe_divide("order_count", "open_days"))
        .select(
            *hour_key,
            "order_count",
            "customers",
            "open_days",
            "avg_orders",
            "peak_orders",
        )
    )


def hourly_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each store's orders by weekday and hour, for planning shifts and session slots."""
    return build_weekly_profile(CleanTables(spark, source).published_orders)


def rank_top_drinks(orders: DataFrame, top_n: int = TOP_DRINKS) -> DataFrame:
    """Return the `top_n` drinks by order count per store and month.

    Drink names are free text with unbounded cardinality, so totals are aggregated separately and
    the ranking window keeps only the top rows.
    """
    drink_counts = materialize(
        where_present(orders, "ordered_at", "drink")
        .groupBy(month_of("ordered_at").alias("month"), "store_code", "drink")
        .agg(row_count("order_count"))
    )
    monthly_totals = drink_counts.groupBy(*MONTH_KEY).agg(
        total("order_count").alias("all_orders")
    )
    rank_window = Window.partitionBy(*MONTH_KEY).orderBy(desc("order_count"), "drink")
    ranked = drink_counts.withColumn("place", row_number().over(rank_window))
    top_ranked = ranked.filter(col("place") <= top_n)
    return top_ranked.join(monthly_totals, list(MONTH_KEY)).select(
        *MONTH_KEY,
        col("place").cast("long").alias("drink_rank"),
        "drink",
        "order_count",
        safe_divide("order_count", "all_orders").alias("order_share"),
    )


def top_drinks(spark: SparkSession, source: Source) -> DataFrame:
    """List each store's five most ordered drinks per month, with their share, for purchasing."""
    return rank_top_drinks(CleanTables(spark, source).published_orders)


def customer_days(orders: DataFrame) -> DataFrame:
    """Return distinct (store_code, connected_id, date) rows where all three are non-null."""
    valid = where_present(orders, "store_code", "connected_id", "ordered_at")
    return valid.select(
        "store_code", "connected_id", as_date("ordered_at").alias("date")
    ).distinct()


def with_return_gaps(visit_days: DataFrame) -> DataFrame:
    """Add `is_first` and `days_to_next`. Each window partition has at most one row per date."""
    visit_window = Window.partitionBy("connected_id", "store_code").orderBy("date")
    return visit_days.withColumns(
        {
            "is_first": row_number().over(visit_window) == 1,
            "days_to_next": datediff(lead("date").over(visit_window), "date").cast(
                "long"
            ),
        }
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Compute exact rolling distinct customer counts without exploding visits across days.

    Only a customer's latest visit in the window is counted. Each visit therefore contributes to a
    running total from its date until the customer's next visit or until it leaves the window.
    """
    visits = (
        with_return_gaps(customer_days(orders))
        .groupBy(*DAY_KEY, "days_to_next")
        .agg(row_count("visits"), count_if("is_first").alias("firsts"))
    )
    # Span 0 marks the date visits enter the windows; the other spans mark when they expire.
    span = col("span")
    deltas = (
        visits.withColumn("span", explode(lit([0, *ACTIVE_WINDOW_DAYS])))
        .withColumn("date", col("date") + least(span, "days_to_next").cast("int"))
        .groupBy(*DAY_KEY)
        .agg(
            total("visits", where=span == 0).alias("active_1d"),
            total("firsts", where=span == 0).alias("new_customers"),
            *(
                total("visits", where=span == days).alias(f"gone_{days}")
                for days in ACTIVE_WINDOW_DAYS
            ),
        )
    )
    store_window = Window.partitionBy("store_code")
    running_window = rows_through_current(store_window.orderBy("date"))
    active_counts = {
        f"active_{days}d": F.sum(col("active_1d") - col(f"gone_{days}")).over(
            running_window
        )
        for days in ACTIVE_WINDOW_DAYS
    }
    last_visit = F.max(when(col("active_1d") > 0, col("date"))).over(store_window)
    return (
        fill_missing_dates(deltas, ["store_code"], deltas.columns[len(DAY_KEY) :])
        .withColumns({**active_counts, "last_visit": last_visit})
        .filter("date <= last_visit")
        .select(*DAY_KEY, "active_1d", *active_counts, "new_customers")
        .withColumn("stickiness", safe_divide("active_1d", "active_28d"))
    )


def rolling_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Count each store's distinct customers over the trailing 1, 7 and 28 days, for every day."""
    return active_customers(CleanTables(spark, source).published_orders)


def daily_visitors(orders: DataFrame) -> DataFrame:
    """Count distinct customers (`visit_du`) per date and store, omitting days with none."""
    return customer_days(orders).groupBy(*DAY_KEY).agg(row_count("visit_du"))


def detect_anomalous_days(
    orders: DataFrame,
    weeks: int = ANOMALY_HISTORY_WEEKS,
    mad_threshold: float = ANOMALY_MAD_THRESHOLD,
) -> DataFrame:
    """Find outlier days using the trailing same-weekday median and median absolute deviation."""
    weekday_window = Window.partitionBy("store_code", weekday("date")).orderBy("date")
    history = collect_list("visit_du").over(weekday_window.rowsBetween(-weeks, -1))
    abs_deviations = transform(
        "history", lambda visitors: F.abs(visitors - col("usual"))
    )
    deviation = col("visit_du") - col("usual")
    return (
        fill_missing_dates(daily_visitors(orders), ["store_code"], ["visit_du"])
        .withColumn("history", history)
        .filter(size("history") == weeks)
        .withColumn("usual", array_median(col("history")))
        .withColumn("spread", array_median(abs_deviations))
        .filter(F.abs(deviation) > mad_threshold * greatest("spread", lit(1)))
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .drop("history")
    )


def visit_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Flag days on which a store's visitor count is an outlier for that weekday."""
    return detect_anomalous_days(CleanTables(spark, source).kpi_orders)
