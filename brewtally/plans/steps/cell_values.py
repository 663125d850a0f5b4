"""Cell-level parsing steps: each distinct raw value, its row count, and its transformed value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, make_date, year

from brewtally.functions import numbers, text, times
from brewtally.functions.aggregates import row_count
from brewtally.functions.answers import first_text
from brewtally.functions.flags import booking_flags, flag, points
from brewtally.operators.stores import STORE_SUFFIX
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.steps.files import count_answers_per_question
from brewtally.plans.tables import forms, goals, orders, reservations, sessions
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.shift_reports import read_common_fields
from brewtally.policy import (
    AWARD_FIRST_MONTH,
    AWARD_LAST_MONTH,
    FISCAL_FIRST_MONTH,
    Period,
)
from brewtally.sources import Source, open_feeds


def _tally(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(row_count("row_count"))


def _cells(spark: SparkSession, source: Source, feed: str, *columns: str) -> DataFrame:
    return _tally(open_feeds(spark, source).read(feed), *columns)


def _count_answer_values(
    spark: SparkSession, source: Source, *fields: str
) -> DataFrame:
    return _tally(read_common_fields(open_feeds(spark, source)), *fields)


def _validate_column(
    df: DataFrame, column: str, rules: Mapping[str, ColumnRule]
) -> DataFrame:
    return RowValidation(
        df.selectExpr(f"{column} AS written", "*"), {column: rules[column]}
    ).marked


def status_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the flags for each combination of booking status and cancellation note."""
    counts = _cells(spark, source, "reservations", "attend_status", "cancel_note")
    return counts.withColumns(booking_flags("attend_status", "cancel_note"))


def indicator_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the `pickup` values that indicate a priority session."""
    counts = _cells(spark, source, "reservations", "pickup")
    return counts.withColumn(
        "pickup_flag", flag(col("pickup") == reservations.PRIORITY_SESSION)
    )


def regex_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the start time from each distinct session time range."""
    counts = _cells(spark, source, "reservations", "event_time")
    return counts.withColumn("start_clock", times.first_clock_in("event_time"))


def replace_literals(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the university and campus names in the orders using literal replacements."""
    counts = _cells(spark, source, "drink_orders", "university")
    return counts.withColumn(
        "repaired", text.replace_sequentially("university", orders.UNIVERSITY_REPAIRS)
    )


def remove_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Remove the spaces from each distinct staff name."""
    counts = _count_answer_values(spark, source, "staff_name")
    return counts.withColumn("joined", text.without_spaces("staff_name"))


def trim_unicode(spark: SparkSession, source: Source) -> DataFrame:
    """Trim leading and trailing whitespace from each store name in the orders."""
    counts = _cells(spark, source, "drink_orders", "store")
    return counts.withColumn("trimmed", text.strip_white_space("store"))


def toggle_suffix(spark: SparkSession, source: Source) -> DataFrame:
    """Toggle the suffix of each store name in the orders to get its fallback lookup name."""
    toggled = text.with_suffix_toggled("trimmed", STORE_SUFFIX)
    return trim_unicode(spark, source).withColumn("toggled", toggled)


def recode_values(spark: SparkSession, source: Source) -> DataFrame:
    """Map each session format in the reservations to its published name."""
    counts = _cells(spark, source, "reservations", "meetup_type")
    return counts.withColumn(
        "recoded", text.recode("meetup_type", reservations.RESERVATION_FORMATS)
    )


def visit_key(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders per visit key."""
    return _tally(CleanTables(spark, source).orders, "du_id")


def reservation_key(spark: SparkSession, source: Source) -> DataFrame:
    """Count the versions per reservation key."""
    return _tally(CleanTables(spark, source).reservations, "reservation_id")


def id_to_text(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each club id in the reservations to its string lookup key."""
    counts = _cells(spark, source, "reservations", "club_id")
    return counts.withColumn("lookup_id", text.id_text("club_id"))


def parse_mixed_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each order timestamp and flag the values that fail validation."""
    counts = _cells(spark, source, "drink_orders", "ordered_at")
    return _validate_column(counts, "ordered_at", orders.ORDER_RULES)


def parse_timestamp_or_null(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each card tap timestamp; unparseable values become null."""
    counts = _cells(spark, source, "brochure_actions", "acted_at")
    return counts.withColumn("read_as", times.parse_time("acted_at"))


def parse_fixed_format(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the dates and month labels in the video views sheet."""
    counts = _cells(spark, source, "video_views", "view_date", "month_label")
    return counts.withColumns(
        {
            "date": times.parse_day("view_date"),
            "month": times.parse_month("month_label"),
        }
    )


def truncate_to_second(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each submission's UTC timestamp to whole seconds."""
    counts = _cells(spark, source, "form_responses", "create_time")
    return counts.withColumn(
        "utc_time", times.truncate_to_seconds(times.parse_instant("create_time"))
    )


def to_local_time(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each submission timestamp to the stores' local time."""
    counts = _cells(spark, source, "form_responses", "create_time")
    return counts.withColumn(
        "submitted_at", times.local_time(times.parse_instant("create_time"))
    )


def day_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw order rows per day."""
    raw_orders = open_feeds(spark, source).read("drink_orders")
    return _tally(raw_orders.withColumn("date", times.parse_day("ordered_at")), "date")


def month_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Add the month to the daily raw order counts."""
    return day_bucket(spark, source).withColumn("month", times.month_of("date"))


def fiscal_start(spark: SparkSession, source: Source) -> DataFrame:
    """Add the fiscal year start date to the daily raw order counts."""
    start_date = make_date(times.fiscal_year("date"), lit(FISCAL_FIRST_MONTH), lit(1))
    return day_bucket(spark, source).withColumn("fiscal_start", start_date)


def period_bounds(
    spark: SparkSession,
    source: Source,
    first_month: str = AWARD_FIRST_MONTH,
    last_month: str = AWARD_LAST_MONTH,
) -> DataFrame:
    """Flag the daily raw order counts whose date falls within the given month range."""
    in_period = Period.of_months(first_month, last_month).contains("date")
    return day_bucket(spark, source).withColumn("in_period", in_period)


def combine_date_time(spark: SparkSession, source: Source) -> DataFrame:
    """Combine each session date and start time into a start timestamp."""
    counts = _cells(spark, source, "company_sessions", "event_date", "start_time")
    return counts.withColumn(
        "start_at", sessions.session_times(times.parse_day("event_date"))["start_at"]
    )


def default_end_time(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each session's timestamps, defaulting the end to one hour after the start."""
    counts = _cells(
        spark, source, "company_sessions", "event_date", "start_time", "end_time"
    )
    return counts.withColumns(sessions.session_times(times.parse_day("event_date")))


def infer_missing_year(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each shift start time, using the submission year if the year is missing."""
    submission_year = year(times.local_time(times.parse_instant("create_time")))
    counts = _count_answer_values(spark, source, "shift", "create_time")
    return counts.withColumn(
        "shift_in_at", times.parse_time_in_year("shift", submission_year)
    )


def cast_int_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each session attendance count and flag the values that fail validation."""
    counts = _cells(spark, source, "company_sessions", "student_attendance")
    return _validate_column(counts, "student_attendance", sessions.SESSION_RULES)


def cast_int_or_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each reported invitation count; non-numeric values become 0."""
    invitation_count = numbers.zero_if_null(numbers.parse_whole("invitation"))
    return _count_answer_values(spark, source, "invitation").withColumn(
        "read_as", invitation_count
    )


def fill_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Fill null store codes in the video views with 0."""
    counts = _cells(spark, source, "video_views", "store_code")
    return counts.withColumn("counted_under", numbers.zero_if_null("store_code"))


def cast_double(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each satisfaction rating as a double."""
    counts = _cells(spark, source, "reservations", "satisfaction")
    return counts.withColumn("read_as", numbers.parse_number("satisfaction"))


def weighted_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reservation points for each combination of attendance and priority flag."""
    counts = _tally(
        CleanTables(spark, source).reservations, "attendance", "pickup_flag"
    )
    return counts.withColumn("points", points("attendance"))


def coalesce_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Show the store code each video view row would get if missing codes were looked up by name."""
    counts = _cells(spark, source, "video_views", "store", "store_code")
    stores = open_feeds(spark, source).read("stores")
    return goals.resolve_stores(
        counts.selectExpr("store_code AS written_code", "*"), stores
    )


def first_text_answer(spark: SparkSession, source: Source) -> DataFrame:
    """Count the answers by question and first text value; file uploads count as ''."""
    entries = open_feeds(spark, source).read("form_responses").select(inline("answers"))
    return _tally(
        entries.withColumn("answer", first_text("text_answers")),
        "question_id",
        "answer",
    )


def nested_field_default(spark: SparkSession, source: Source) -> DataFrame:
    """List each question's id, or a placeholder if it is missing, with its raw answer count."""
    feeds = open_feeds(spark, source)
    questions = forms.form_questions(feeds.read("form_items"))
    joined = questions.join(
        count_answers_per_question(feeds.read("form_responses")), "question_id", "left"
    )
    return joined.select(
        "item_no", forms.question_id_or_default(), "answer_count"
    ).fillna(0)
