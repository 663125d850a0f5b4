"""Lookups, joins and unions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brewtally.functions.aggregates import row_count
from brewtally.functions.text import id_text
from brewtally.operators.columns import where_present
from brewtally.operators.dedup import drop_duplicate_rows
from brewtally.operators.joins import align_measures, full_join_coalesce, stack
from brewtally.operators.stores import (
    count_unmapped_store_names,
    with_fuzzy_store_code,
    with_store_code,
    with_store_name,
)
from brewtally.plans.refresh.store_sheets import get_store_questions
from brewtally.plans.tables import kpis, profiles
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.reservations import read_countable_reservations, with_clubs
from brewtally.policy import RUN_DATE, fiscal_year_start
from brewtally.sources import Source, open_feeds
from brewtally.sources.schemas import SESSION_HEADERS


def lookup_store_code(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each order row's store code by exact match on the store name."""
    feeds = open_feeds(spark, source)
    return with_store_code(
        feeds.read("drink_orders").select("seq", "store"), feeds.read("stores")
    )


def lookup_store_name(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each video view row's canonical store name by code, alongside its raw name."""
    feeds = open_feeds(spark, source)
    views = feeds.read("video_views").selectExpr(
        "store_code", "seq", "store AS written_name"
    )
    return with_store_name(views, feeds.read("stores"))


def lookup_tolerant(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match each distinct store name in the goals and orders to a store code."""
    feeds = open_feeds(spark, source)
    names = stack(
        feeds.read(feed).select("store") for feed in ("store_goals", "drink_orders")
    )
    name_counts = names.groupBy("store").agg(row_count("row_count"))
    return with_fuzzy_store_code(name_counts, feeds.read("stores"), "likely_code")


def master_enrich(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each reservation row with its club name and goal, joined on club id."""
    feeds = open_feeds(spark, source)
    club_ids = feeds.read("reservations").select(
        id_text("club_id").alias("club_id"), "seq"
    )
    return with_clubs(club_ids, feeds.read("clubs"))


def exclusion_anti_join(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reservation rows that remain after applying the exclusion list."""
    return read_countable_reservations(open_feeds(spark, source)).select(
        "seq", "origin", "event_id"
    )


def unmapped_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw order rows for each store name with no matching store code."""
    return count_unmapped_store_names(lookup_store_code(spark, source))


def outer_align(spark: SparkSession, source: Source) -> DataFrame:
    """Align monthly views and brochure requests for all stores, filling missing values with 0."""
    tables = CleanTables(spark, source)
    measures = [
        kpis.views_per_month(tables.views),
        kpis.brochures_per_month(tables.brochures),
    ]
    return align_measures(measures, kpis.MONTH_KEY)


def left_join_metric(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the fiscal year attendance of every customer with an order, defaulting to 0."""
    tables = CleanTables(spark, source)
    customers = (
        where_present(tables.orders, "connected_id").select("connected_id").distinct()
    )
    summary = profiles.summarize_reservations(
        tables.reservations, fiscal_year_start(run_date)
    )
    attendance = summary.select("connected_id", "attendance_since_april")
    return customers.join(attendance, "connected_id", "left").fillna(0)


def merge_with_precedence(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each customer's attributes and store, with bookings taking precedence over orders."""
    tables = CleanTables(spark, source)
    start_date = fiscal_year_start(RUN_DATE)
    merged = full_join_coalesce(
        profiles.summarize_reservations(tables.reservations, start_date),
        profiles.summarize_visits(tables.orders, start_date),
        ["connected_id"],
    )
    return merged.select("connected_id", "store_code", *profiles.STUDENT_ATTRIBUTES)


def section_question_join(spark: SparkSession, source: Source) -> DataFrame:
    """List the questions that appear as columns in each store's sheet."""
    feeds = open_feeds(spark, source)
    questions = get_store_questions(
        feeds.read("form_items"), feeds.read("form_responses")
    )
    return feeds.read("stores").join(questions, "store_code")


def union_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Union member data from reservations and card taps by name; missing columns become null."""
    feeds = open_feeds(spark, source)
    common_columns = ["member_id", "company", "university", "grade"]
    return stack(
        [
            feeds.read("reservations").select(*common_columns, "event_id"),
            feeds.read("brochure_actions").select("action_type", *common_columns),
        ]
    )


def union_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of archived and live session rows, deduplicated on their raw values."""
    return drop_duplicate_rows(
        open_feeds(spark, source).read("company_sessions"), [*SESSION_HEADERS]
    )
