"""Reconciliation checks between datasets that record the same facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, max_by, min_by, struct, when

from brewtally.functions.aggregates import row_count, total
from brewtally.functions.flags import points
from brewtally.functions.numbers import zero_if_null, safe_divide
from brewtally.functions.times import as_date, month_of
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures, skew_safe_join
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import DAY_KEY, MONTH_KEY, group_by_day_and_store
from brewtally.plans.tables.orders import ORDER_KEY, validate_orders
from brewtally.plans.tables.reservations import clean_reservations, with_booking_time
from brewtally.policy import KPI_STORES
from brewtally.sources import Source, open_feeds
from brewtally.sources.feeds import empty_feed
from brewtally.sources.schemas import ORDER_HEADERS, is_live


def compare_order_sources(valid_orders: DataFrame) -> DataFrame:
    """Count daily orders by source and by whether their first archived and live records match."""
    payload = struct(*(name for name in ORDER_HEADERS if name not in ORDER_KEY))
    per_order = valid_orders.groupBy(*ORDER_KEY).agg(
        min_by(payload, when(~is_live(), col("seq"))).alias("archived"),
        min_by(payload, when(is_live(), col("seq"))).alias("live"),
        row_count("copies"),
    )
    per_day = per_order.groupBy(as_date("ordered_at").alias("date")).agg(
        expr("count_if(live IS NULL) AS archive_only"),
        expr("count_if(archived IS NULL) AS live_only"),
        expr("count_if(archived = live) AS both_same"),
        expr("count_if(archived != live) AS both_differ"),
        expr("sum(copies) - count(archived) - count(live) AS extra_copies"),
    )
    return per_day.withColumn(
        "fully_archived", expr("live_only = 0 AND both_differ = 0")
    )


def order_source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the order archive with the live tab to find unarchived or overridden orders."""
    raw_orders = open_feeds(spark, source).read("drink_orders")
    return compare_order_sources(validate_orders(raw_orders).accepted)


def compare_headcounts(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    booking_counts = bookings.groupBy("event_id").agg(
        total(1 - col("cancell")).alias("booked"), total("attendance").alias("attended")
    )
    reported_counts = sessions.selectExpr(
        "event_id", "student_reserved", "student_attendance", "true AS has_session"
    )
    reserved_gap = col("student_reserved") - zero_if_null("booked")
    attendance_gap = col("student_attendance") - zero_if_null("attended")
    match_status = (
        when(isnull("has_session"), "no_session")
        .when(isnull("booked"), "no_bookings")
        .when((reserved_gap != 0) | (attendance_gap != 0), "mismatch")
        .otherwise("match")
    )
    return reported_counts.join(booking_counts, "event_id", "full").select(
        "event_id",
        "student_reserved",
        "student_attendance",
        zero_if_null("booked").alias("booked"),
        zero_if_null("attended").alias("attended"),
        reserved_gap.alias("reserved_gap"),
        attendance_gap.alias("attendance_gap"),
        match_status.alias("verdict"),
    )


def session_headcount_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each session's manually entered headcounts with its individual bookings."""
    tables = CleanTables(spark, source, store_codes=False)
    return compare_headcounts(tables.current_sessions, tables.bookings)


def compute_exclusion_impact(
    raw_reservations: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Summarize removed live rows and remaining archived rows for each excluded session.

    Only the excluded sessions' rows are cleaned. This is exact because duplicates share a session.
    """
    excluded_sessions = where_present(exclusions, "event_id")
    affected = skew_safe_join(
        raw_reservations, excluded_sessions, ["event_id"], "left_semi"
    )
    empty_stores = empty_feed(raw_reservations.sparkSession, "stores")
    archived = clean_reservations(affected.filter(~is_live()), empty_stores).rows
    metrics = [
        excluded_sessions.groupBy("event_id").agg(row_count("times_listed")),
        affected.filter(is_live())
        .groupBy("event_id")
        .agg(row_count("live_rows_removed")),
        archived.groupBy("event_id").agg(
            row_count("rows_still_counted"),
            total(points("attendance")).alias("attendance_points"),
            total(points("planned_attendance")).alias("planned_points"),
        ),
    ]
    return align_measures(metrics, ["event_id"])


def excluded_session_leakage(spark: SparkSession, source: Source) -> DataFrame:
    """Report what the exclusion list removes and what still counts because it is archived."""
    feeds = open_feeds(spark, source)
    return compute_exclusion_impact(
        feeds.read("reservations"), feeds.read("excluded_sessions")
    )


def compare_goals(daily_goals: DataFrame, monthly_goals: DataFrame) -> DataFrame:
    latest_daily = group_by_day_and_store(daily_goals, "target_day").agg(
        row_count("revisions"), max_by("du_goal", "seq").alias("du_goal")
    )
    daily_rollup = latest_daily.groupBy(
        month_of("date").alias("month"), "store_code"
    ).agg(
        row_count("goal_days"),
        expr("count_if(revisions > 1) AS conflict_days"),
        total("du_goal").alias("daily_du"),
    )
    latest_monthly = monthly_goals.groupBy(
        col("target_month").alias("month"), "store_code"
    ).agg(row_count("monthly_rows"), max_by("kpi_du", "seq").alias("monthly_du"))
    return (
        daily_rollup.join(latest_monthly, list(MONTH_KEY), "full")
        .fillna(0, ["goal_days", "conflict_days", "monthly_rows", "daily_du"])
        .select(
            *MONTH_KEY,
            "goal_days",
            expr("day(last_day(month)) - goal_days AS missing_days"),
            *"conflict_days monthly_rows daily_du monthly_du".split(),
            safe_divide("daily_du", "monthly_du").alias("du_ratio"),
        )
    )


def goal_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing and conflicting goals, and compare the daily goals with the monthly goal."""
    tables = CleanTables(spark, source)
    return compare_goals(tables.daily_goals, tables.monthly_goals)


def compare_shifts_with_records(
    shift_reports: DataFrame, orders: DataFrame, bookings: DataFrame
) -> DataFrame:
    metrics = [
        group_by_day_and_store(shift_reports, "shift_in_at").agg(
            row_count("reports"),
            total("customer_count").alias("reported_customers"),
            total("invitation").alias("reported_invitations"),
        ),
        group_by_day_and_store(orders, "ordered_at").agg(row_count("order_count")),
        group_by_day_and_store(with_booking_time(bookings), "booked_at").agg(
            row_count("bookings_made")
        ),
    ]
    return (
        align_measures(metrics, DAY_KEY)
        .filter(KPI_STORES.covers())
        .withColumn("served_ratio", safe_divide("reported_customers", "order_count"))
        .withColumn("report_missing", expr("order_count > 0 AND reports = 0"))
    )


def shift_activity_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily staff shift reports with the recorded orders and bookings."""
    tables = CleanTables(spark, source)
    return compare_shifts_with_records(
        tables.shift_reports, tables.orders, tables.bookings
    )
