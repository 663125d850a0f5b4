"""Build one profile per customer from orders and reservations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from brewtally.functions.aggregates import (
    first_non_null,
    last_non_null,
    most_frequent,
    row_count,
    total,
)
from brewtally.functions.times import as_date
from brewtally.operators.columns import where_present
from brewtally.operators.dedup import keep_first
from brewtally.operators.joins import full_join_coalesce
from brewtally.operators.stores import with_store_name
from brewtally.plans.tables.clean import CleanTables
from brewtally.policy import PUBLISHED_STORES, RUN_DATE, fiscal_year_start
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source

PROFILE_TABLE = "user_profiles"

STUDENT_ATTRIBUTES = ("university", "faculty", "grade")
PROFILE_COLUMNS = """
    connected_id visit first_ordered_at last_ordered_at visit_since_april attendance cancel
    first_event_datetime last_event_datetime attendance_since_april university faculty grade
    store_code store
""".split()


def deduplicate_visits(orders: DataFrame) -> DataFrame:
    """Keep the first order to arrive for each customer, day and store."""
    customer_orders = where_present(orders, "connected_id").withColumn(
        "date", as_date("ordered_at")
    )
    return keep_first(customer_orders, ["connected_id", "date", "store_code"])


def summarize_visits(orders: DataFrame, since: date) -> DataFrame:
    """Aggregate each customer's visits, first store and last non-null attributes."""
    return (
        deduplicate_visits(orders)
        .groupBy("connected_id")
        .agg(
            row_count("visit"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            count_if(col("date") >= since).alias("visit_since_april"),
            first_non_null("store_code").alias("store_code"),
            *(last_non_null(name).alias(name) for name in STUDENT_ATTRIBUTES),
        )
    )


def summarize_reservations(reservations: DataFrame, since: date) -> DataFrame:
    """Aggregate each customer's attendance, cancellations, top store and last non-null attributes."""
    return (
        where_present(reservations, "connected_id")
        .groupBy("connected_id")
        .agg(
            total("attendance").alias("attendance"),
            count("cancel_note").alias("cancel"),
            F.min("start_at").alias("first_event_datetime"),
            F.max("start_at").alias("last_event_datetime"),
            total("attendance", where=col("start_at") >= since).alias(
                "attendance_since_april"
            ),
            most_frequent("store_code").alias("store_code"),
            *(last_non_null(name).alias(name) for name in STUDENT_ATTRIBUTES),
        )
    )


def build_profiles(
    orders: DataFrame, reservations: DataFrame, stores: DataFrame, since: date
) -> DataFrame:
    """Build profiles for customers with a regular home store, counting activity at all stores.

    Students fill in bookings themselves, so bookings take precedence over orders for attributes
    and home store.
    """
    merged_df = full_join_coalesce(
        summarize_reservations(reservations, since),
        summarize_visits(orders, since),
        ["connected_id"],
    ).fillna(0, ["visit", "attendance", "cancel", "store_code"])
    in_scope_df = merged_df.filter(PUBLISHED_STORES.covers())
    return with_store_name(in_scope_df, stores).select(*PROFILE_COLUMNS)


def build_profiles_as_of(tables: CleanTables, run_date: date) -> DataFrame:
    since = fiscal_year_start(run_date)
    return build_profiles(tables.orders, tables.reservations, tables.stores, since)


def user_profiles(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish each customer's visits, attendance, fiscal-year activity and home store."""
    profiles = build_profiles_as_of(CleanTables(spark, source), run_date)
    return Warehouse(spark, destination).overwrite(PROFILE_TABLE, profiles)
