"""Engagement and conversion metrics for sponsoring companies' sessions and brochures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, lit, when

from brewtally.functions.aggregates import row_count, total, totals
from brewtally.functions.flags import flag
from brewtally.functions.numbers import parse_number, safe_divide
from brewtally.functions.times import DAY, HOUR, month_of, seconds_between
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join, stack
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.reservations import with_booking_time
from brewtally.policy import UNKNOWN_ID
from brewtally.sources import Source

SATISFACTION_SCALE = (1, 5)
CONVERSION_DAYS = 30


def is_known_member() -> Column:
    return col("member_id") != UNKNOWN_ID


def _select_company_measures(
    df: DataFrame, time_col: str, **measures: Column
) -> DataFrame:
    return where_present(df, time_col, "company").select(
        month_of(time_col).alias("month"),
        "company",
        *(measure.alias(name) for name, measure in measures.items()),
    )


def compute_engagement(
    sessions: DataFrame, bookings: DataFrame, brochures: DataFrame
) -> DataFrame:
    attended = col("attendance") == 1
    known_member_id = when(is_known_member(), col("member_id"))
    rating = parse_number("satisfaction")
    events = [
        _select_company_measures(
            sessions, "start_at", sessions=flag(isnull("canceled_at"))
        ),
        _select_company_measures(
            bookings,
            "start_at",
            bookings=lit(1),
            attendance=col("attendance"),
            no_show=col("no_show"),
            rating=when(attended & rating.between(*SATISFACTION_SCALE), rating),
            reached=when(attended, known_member_id),
        ),
        _select_company_measures(
            brochures, "requested_at", brochure_requests=lit(1), reached=known_member_id
        ),
    ]
    return (
        stack(events)
        .groupBy("month", "company")
        .agg(
            *totals("sessions", "bookings", "attendance", "no_show"),
            avg("rating").alias("avg_satisfaction"),
            *totals("brochure_requests"),
            count_distinct("reached").alias("students_reached"),
        )
    )


def company_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Report each company's monthly sessions, attendance, satisfaction, brochures and reach."""
    tables = CleanTables(spark, source, store_codes=False)
    return compute_engagement(
        tables.current_sessions, tables.bookings, tables.brochures
    )


def compute_lead_conversion(
    brochures: DataFrame, bookings: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute lead-to-booking conversion by month and company.

    A lead is a member's first brochure request for a company, so a booking matches at most one lead.
    """
    lead_key = ["member_id", "company"]
    leads = (
        where_present(brochures, "company", "requested_at")
        .filter(is_known_member())
        .groupBy(*lead_key)
        .agg(F.min("requested_at").alias("lead_at"))
    )
    conversions = (
        skew_safe_join(with_booking_time(bookings), leads, lead_key, "inner")
        .withColumn("wait", seconds_between("lead_at", "booked_at"))
        .filter(col("wait").between(0, within_days * DAY))
        .groupBy(*lead_key)
        .agg(F.min("wait").alias("wait"), F.max("attendance").alias("attended"))
    )
    return (
        leads.join(conversions, lead_key, "left")
        .groupBy(month_of("lead_at").alias("month"), "company")
        .agg(
            row_count("leads"),
            count("wait").alias("booked"),
            total("attended").alias("attended"),
            safe_divide(count("wait"), count("lead_at")).alias("booking_rate"),
            (avg("wait") / HOUR).alias("avg_hours_to_booking"),
        )
    )


def brochure_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often a brochure request converts to a booking with that company within 30 days."""
    tables = CleanTables(spark, source, store_codes=False)
    return compute_lead_conversion(tables.brochures, tables.bookings)


def get_company_contacts(bookings: DataFrame, brochures: DataFrame) -> DataFrame:
    """Return (member_id, company, met_at) for every booking and brochure request by a known member."""
    contacts = bookings.selectExpr("member_id", "company", "start_at AS met_at").union(
        brochures.select("member_id", "company", "requested_at")
    )
    return where_present(contacts, "company").filter(is_known_member())
