"""Check whether an award period is ready to close and report any blockers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from brewtally.functions.aggregates import row_count, total, totals
from brewtally.functions.flags import points
from brewtally.operators.joins import stack
from brewtally.plans.refresh.run import RefreshOptions, refresh
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.orders import ORDER_TABLE
from brewtally.plans.tables.reservations import RESERVATION_TABLE
from brewtally.plans.tables.views import VIEWING_TABLE
from brewtally.policy import AWARD_FIRST_MONTH, AWARD_LAST_MONTH, KPI_STORES, Period
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds

CLOSE_TABLES = (ORDER_TABLE, RESERVATION_TABLE, VIEWING_TABLE)


def filter_pending(reservations: DataFrame) -> DataFrame:
    return reservations.filter("planned_attendance = 1")


def _filter_since_period_start(
    df: DataFrame, time_col: str, period: Period
) -> DataFrame:
    return df.filter(col(time_col) >= period.start)


def _is_past_threshold(
    time_col: str, period: Period, if_unknown: bool = False
) -> Column:
    return coalesce(col(time_col) >= period.threshold, lit(if_unknown))


def _aggregate_feed_timestamp(df: DataFrame, feed: str, agg_expr: Column) -> DataFrame:
    return df.agg(
        lit(feed).alias("feed"), agg_expr.cast("timestamp_ntz").alias("observed_at")
    )


def get_latest_feed_timestamps(
    orders: DataFrame, views: DataFrame, period: Period
) -> DataFrame:
    """Return the latest order and view timestamps since the period start.

    Data from after the period indicates that the period itself is fully loaded.
    """
    return stack(
        _aggregate_feed_timestamp(
            _filter_since_period_start(df, time_col, period), feed, F.max(time_col)
        )
        for feed, df, time_col in [
            ("order", orders, "ordered_at"),
            ("viewing", views, "date"),
        ]
    )


def get_earliest_pending_start(reservations: DataFrame, period: Period) -> DataFrame:
    """Return the earliest start time of any pending reservation since the period start."""
    pending = _filter_since_period_start(
        filter_pending(reservations), "start_at", period
    )
    return _aggregate_feed_timestamp(pending, "reservation", F.min("start_at"))


def evaluate_close_readiness(
    orders: DataFrame, reservations: DataFrame, views: DataFrame, period: Period
) -> DataFrame:
    """Return one readiness check per feed, with `can_close` true if all three pass."""
    latest_timestamps = get_latest_feed_timestamps(orders, views, period)
    earliest_pending = get_earliest_pending_start(reservations, period)
    feed_checks = stack(
        [
            latest_timestamps.withColumn(
                "ok", _is_past_threshold("observed_at", period)
            ),
            earliest_pending.withColumn(
                "ok", _is_past_threshold("observed_at", period, if_unknown=True)
            ),
        ]
    )
    summary = feed_checks.agg(
        sort_array(collect_list(struct("*"))).alias("verdicts"),
        bool_and("ok").alias("can_close"),
    )
    return summary.select(inline("verdicts"), "can_close")


def pending_per_store(reservations: DataFrame, period: Period) -> DataFrame:
    """Aggregate the period's pending reservations and points by store; null stores form one group."""
    pending = filter_pending(reservations).filter(period.contains("start_at"))
    return pending.groupBy("store_code").agg(
        row_count("pending_count"),
        total(points("planned_attendance")).alias("pending_points"),
    )


def sum_pending(per_store: DataFrame) -> DataFrame:
    """Return the grand total. Unlike a rollup, this yields a row of zeros for empty input."""
    return per_store.agg(*totals("pending_count", "pending_points"))


def build_backlog_report(reservations: DataFrame, period: Period) -> DataFrame:
    per_store = pending_per_store(reservations, period)
    report = stack(
        df.select(lit(is_total).alias("is_total"), "*")
        for is_total, df in [(False, per_store), (True, sum_pending(per_store))]
    )
    return report.orderBy("is_total", "store_code")


def readiness_per_store(
    orders: DataFrame,
    reservations: DataFrame,
    views: DataFrame,
    stores: DataFrame,
    period: Period,
) -> DataFrame:
    """Return close readiness for every listed store in KPI scope, including stores with no data."""
    activity = stack(
        [
            _filter_since_period_start(orders, "ordered_at", period).select(
                "store_code", "ordered_at"
            ),
            _filter_since_period_start(views, "date", period).select(
                "store_code", "date"
            ),
            pending_per_store(reservations, period),
        ]
    )
    per_store = activity.groupBy("store_code").agg(
        F.max("ordered_at").alias("last_order_at"),
        F.max("date").alias("last_view_date"),
        *totals("pending_count"),
    )
    return (
        stores.filter(KPI_STORES.covers())
        .join(per_store, "store_code", "left")
        .fillna(0, ["pending_count"])
        .select(
            *"store_code store last_order_at last_view_date".split(),
            _is_past_threshold("last_order_at", period).alias("orders_ok"),
            _is_past_threshold("last_view_date", period).alias("views_ok"),
            "pending_count",
        )
        .withColumn("can_close", expr("orders_ok AND views_ok AND pending_count = 0"))
    )


def ensure_published(
    spark: SparkSession, source: Source, destination: Destination, *tables: str
) -> Warehouse:
    """Publish any missing feed tables from `source` and return the destination warehouse."""
    warehouse = Warehouse(spark, destination)
    if missing := [name for name in tables if not warehouse.exists(name)]:
        refresh(open_feeds(spark, source), warehouse, RefreshOptions(outputs=missing))
    return warehouse


def read_close_inputs(warehouse: Warehouse, period: Period) -> list[DataFrame]:
    """Read the published orders, reservations and views, excluding months before the period."""
    return [warehouse.read(name, from_month=period.start) for name in CLOSE_TABLES]


def period_close_check(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    first_month: str = AWARD_FIRST_MONTH,
    last_month: str = AWARD_LAST_MONTH,
) -> DataFrame:
    """Check that orders and views are loaded past a period's end and it has no pending reservations."""
    period = Period.of_months(first_month, last_month)
    warehouse = ensure_published(spark, source, destination, *CLOSE_TABLES)
    return evaluate_close_readiness(*read_close_inputs(warehouse, period), period)


def pending_backlog(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    first_month: str = AWARD_FIRST_MONTH,
    last_month: str = AWARD_LAST_MONTH,
) -> DataFrame:
    """Report the pending reservations that block closing a period, per store and in total."""
    period = Period.of_months(first_month, last_month)
    warehouse = ensure_published(spark, source, destination, RESERVATION_TABLE)
    return build_backlog_report(
        warehouse.read(RESERVATION_TABLE, from_month=period.start), period
    )


def store_close_readiness(
    spark: SparkSession,
    source: Source,
    first_month: str = AWARD_FIRST_MONTH,
    last_month: str = AWARD_LAST_MONTH,
) -> DataFrame:
    """Run the close check store by store, so that fresh data cannot hide another store's gap."""
    period = Period.of_months(first_month, last_month)
    tables = CleanTables(spark, source)
    return readiness_per_store(
        tables.orders, tables.reservations, tables.views, tables.stores, period
    )
