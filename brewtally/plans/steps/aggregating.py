"""Intermediate aggregates for the KPIs, profiles and period close, across all stores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brewtally.plans.refresh import period_close
from brewtally.plans.refresh.preview import profile_columns
from brewtally.plans.tables import kpis, profiles
from brewtally.plans.tables.clean import CleanTables
from brewtally.policy import (
    AWARD_FIRST_MONTH,
    AWARD_LAST_MONTH,
    RUN_DATE,
    Period,
    fiscal_year_start,
)
from brewtally.sources import Source, open_feeds
from brewtally.sources.schemas import BROCHURE_HEADERS

AWARD_PERIOD = Period.of_months(AWARD_FIRST_MONTH, AWARD_LAST_MONTH)


def daily_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders with a customer ID, and distinct customers, per day and store."""
    return kpis.visits_per_day(CleanTables(spark, source).orders)


def daily_attendance(spark: SparkSession, source: Source) -> DataFrame:
    """Count attended, planned, cancelled and total reservations per day and store."""
    return kpis.attendance_per_day(CleanTables(spark, source).reservations)


def daily_views(spark: SparkSession, source: Source) -> DataFrame:
    """Sum completed views per day and store."""
    return kpis.views_per_day(CleanTables(spark, source).views)


def monthly_visit_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer-days per month and store."""
    return kpis.visits_per_month(CleanTables(spark, source).orders)


def monthly_points(spark: SparkSession, source: Source) -> DataFrame:
    """Sum attended and planned reservations, and their points, per month and store."""
    return kpis.attendance_per_month(CleanTables(spark, source).reservations)


def monthly_views(spark: SparkSession, source: Source) -> DataFrame:
    """Sum completed views per month and store."""
    return kpis.views_per_month(CleanTables(spark, source).views)


def monthly_brochures(spark: SparkSession, source: Source) -> DataFrame:
    """Count brochure requests per month and store."""
    return kpis.brochures_per_month(CleanTables(spark, source).brochures)


def user_visit_summary(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the customer profile columns derived from orders."""
    return profiles.summarize_visits(
        CleanTables(spark, source).orders, fiscal_year_start(run_date)
    )


def user_attendance_summary(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the customer profile columns derived from reservations."""
    reservations = CleanTables(spark, source).reservations
    return profiles.summarize_reservations(reservations, fiscal_year_start(run_date))


def first_last_non_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's first non-null store and last non-null attributes across visits."""
    summary = user_visit_summary(spark, source)
    return summary.select("connected_id", "store_code", *profiles.STUDENT_ATTRIBUTES)


def group_mode(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most frequently booked store."""
    return user_attendance_summary(spark, source).select("connected_id", "store_code")


def visits_since(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each customer's visits in the fiscal year."""
    return user_visit_summary(spark, source, run_date).select(
        "connected_id", "visit_since_april"
    )


def attendance_since(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each customer's attended sessions in the fiscal year."""
    summary = user_attendance_summary(spark, source, run_date)
    return summary.select("connected_id", "attendance_since_april")


def distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the card taps in the brochure feed."""
    return (
        open_feeds(spark, source)
        .read("brochure_actions")
        .select(*BROCHURE_HEADERS)
        .distinct()
    )


def distinct_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct raw store names in the order feed."""
    return open_feeds(spark, source).read("drink_orders").select("store").distinct()


def latest_since(
    spark: SparkSession, source: Source, period: Period = AWARD_PERIOD
) -> DataFrame:
    """Return the latest order and view timestamps since the start of the period."""
    tables = CleanTables(spark, source)
    return period_close.get_latest_feed_timestamps(
        tables.published_orders, tables.views, period
    )


def earliest_pending(
    spark: SparkSession, source: Source, period: Period = AWARD_PERIOD
) -> DataFrame:
    """Return the earliest start time of a pending booking since the start of the period."""
    return period_close.get_earliest_pending_start(
        CleanTables(spark, source).reservations, period
    )


def pending_by_store(
    spark: SparkSession, source: Source, period: Period = AWARD_PERIOD
) -> DataFrame:
    """Sum a period's pending bookings and their points per store."""
    return period_close.pending_per_store(
        CleanTables(spark, source).reservations, period
    )


def pending_rollup(
    spark: SparkSession, source: Source, period: Period = AWARD_PERIOD
) -> DataFrame:
    """Sum a period's pending bookings and their points across all stores."""
    return period_close.sum_pending(pending_by_store(spark, source, period))


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the size, column types and null counts of the raw order and reservation feeds."""
    feeds = open_feeds(spark, source)
    return profile_columns(
        {name: feeds.read(name) for name in ("drink_orders", "reservations")}
    )
