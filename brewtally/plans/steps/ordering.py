"""Steps whose results depend on row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewtally.functions.aggregates import row_count, totals
from brewtally.operators.dedup import keep_first
from brewtally.plans.refresh.preview import PREVIEW_ROW_COUNT
from brewtally.plans.steps.files import count_answers_per_question
from brewtally.plans.tables import forms
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.orders import ORDER_KEY, build_orders, validate_orders
from brewtally.plans.tables.reservations import BOOKING_KEY, latest_versions
from brewtally.sources import Source, open_feeds


def sequence_number(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's orders across all stores in ingestion order."""
    numbered_orders = build_orders(open_feeds(spark, source)).rows
    return numbered_orders.select("seq", "connected_id", "visit_count")


def dedup_keep_first(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate valid orders, returning the first row per key with its origin and file name."""
    valid_orders = validate_orders(
        open_feeds(spark, source).read("drink_orders")
    ).accepted
    return keep_first(valid_orders, ORDER_KEY).select(
        *ORDER_KEY, "seq", "origin", "file_name"
    )


def dedup_keep_last(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate bookings, returning the latest raw row per key with its origin."""
    latest = latest_versions(open_feeds(spark, source).read("reservations"))
    return latest.select(*BOOKING_KEY, "seq", "origin", "attend_status")


def section_forward_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Count the questions and raw answers per form section."""
    feeds = open_feeds(spark, source)
    questions = forms.form_questions(feeds.read("form_items"))
    joined = questions.join(
        count_answers_per_question(feeds.read("form_responses")), "question_id", "left"
    )
    return joined.groupBy("section").agg(
        row_count("questions"), *totals("answer_count")
    )


def sort_by_time(spark: SparkSession, source: Source) -> DataFrame:
    """List the form responses sorted by submission time."""
    responses = forms.deduplicate_responses(
        open_feeds(spark, source).read("form_responses")
    )
    return responses.select("submitted_at", "response_id").orderBy(
        "submitted_at", "response_id"
    )


def sort_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count the shift reports per store, in order of code, with unknown stores first."""
    counts = (
        CleanTables(spark, source)
        .shift_reports.groupBy("store_code")
        .agg(row_count("reports"))
    )
    return counts.orderBy("store_code")


def table_head(
    spark: SparkSession, source: Source, length: int = PREVIEW_ROW_COUNT
) -> DataFrame:
    """Return the first `length` raw order rows in ingestion order."""
    return open_feeds(spark, source).read("drink_orders").orderBy("seq").limit(length)
