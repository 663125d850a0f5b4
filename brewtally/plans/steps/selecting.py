"""Row filtering and column projection steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewtally.operators.columns import where_present
from brewtally.plans.refresh.store_sheets import DISPLAY_NAMES
from brewtally.plans.tables import forms, shift_reports
from brewtally.plans.tables.brochures import is_brochure_request
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.sessions import drop_live_drafts
from brewtally.policy import (
    AFFILIATE_STORES,
    AWARD_FIRST_MONTH,
    AWARD_LAST_MONTH,
    PUBLISHED_STORES,
    Period,
)
from brewtally.sources import Source, open_feeds
from brewtally.sources.schemas import ORDER_HEADERS, VIEW_HELPER_HEADERS


def select_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the source columns of the orders, excluding ingestion metadata."""
    return open_feeds(spark, source).read("drink_orders").select(*ORDER_HEADERS)


def drop_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the helper columns from the video views sheet; all other columns pass through."""
    return (
        open_feeds(spark, source)
        .read_with_added_columns("video_views")
        .drop(*VIEW_HELPER_HEADERS)
    )


def rename_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Show the shift reports under the headers that store managers know."""
    reports = CleanTables(spark, source).shift_reports.select(
        *shift_reports.SHIFT_REPORT_COLUMNS
    )
    return reports.withColumnsRenamed(DISPLAY_NAMES)


def rename_from_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Return the answers to the common questions, using question titles as column names."""
    feeds = open_feeds(spark, source)
    questions = forms.common_questions(feeds.read("form_items"))
    return forms.answers_as_columns(
        feeds.read("form_responses"), forms.column_names(questions)
    )


def answers_to_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw response's common fields as strings, before type casting."""
    return shift_reports.read_common_fields(open_feeds(spark, source)).drop("answers")


def filter_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the session rows that have the fields required for validation."""
    scheduled = where_present(
        open_feeds(spark, source).read("company_sessions"), "start_time"
    )
    return drop_live_drafts(scheduled).select("seq", "origin", "event_id", "start_time")


def filter_equals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the card taps that are brochure requests."""
    return (
        open_feeds(spark, source).read("brochure_actions").filter(is_brochure_request())
    )


def filter_store_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders whose store code is in the published range."""
    orders = CleanTables(spark, source).orders
    return orders.filter(PUBLISHED_STORES.covers()).select("seq", "store", "store_code")


def filter_not_in(spark: SparkSession, source: Source) -> DataFrame:
    """Return the video views, excluding affiliate stores."""
    return CleanTables(spark, source).views.filter(
        ~col("store_code").isin(*AFFILIATE_STORES)
    )


def filter_time_bounds(
    spark: SparkSession,
    source: Source,
    first_month: str = AWARD_FIRST_MONTH,
    last_month: str = AWARD_LAST_MONTH,
) -> DataFrame:
    """Return the reservations that start within the given month range."""
    in_period = Period.of_months(first_month, last_month).contains("start_at")
    return (
        CleanTables(spark, source)
        .reservations.filter(in_period)
        .select("seq", "start_at")
    )


def filter_causal_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid responses whose shift had started by the time of submission."""
    responses = shift_reports.read_common_fields(open_feeds(spark, source))
    shifts = shift_reports.with_shift_times(
        shift_reports.validate_responses(responses).accepted
    )
    plausible_shifts = shifts.filter(shift_reports.is_plausible_shift())
    return plausible_shifts.select("response_id", "shift_in_at", "submitted_at")
