"""Merge and parse company sessions from the archive and live tab, adding start and end times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from brewtally.functions.numbers import parse_whole
from brewtally.functions.text import recode
from brewtally.functions.times import (
    HOUR,
    combine_date_and_time,
    parse_clock,
    parse_day,
    parse_time,
    seconds_interval,
)
from brewtally.operators.columns import where_present
from brewtally.operators.dedup import drop_duplicate_rows
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.tables.publishing import CleanFeed, publish_feed, write_quarantine
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.schemas import SESSION_HEADERS, is_live

SESSION_TABLE = "session_table"

# Published labels for the two session formats, and the mapping from the session system's labels.
ONLINE = "オンライン"
IN_STORE = "対面"
SESSION_FORMATS = {
    "オンラインMeetup (自宅から参加)": ONLINE,
    "Meetup (店舗開催)": IN_STORE,
}

DEFAULT_SESSION_SECONDS = HOUR


def _validate_time_string(text: Column) -> Column:
    return when(isnotnull(parse_clock(text)), text)


SESSION_RULES = {
    "event_id": ColumnRule(required=True),
    "event_date": ColumnRule(parse_day),
    "start_time": ColumnRule(_validate_time_string),
    "company_attendance": ColumnRule(parse_whole, required=True),
    "student_attendance_max": ColumnRule(parse_whole, required=True),
    "student_reserved": ColumnRule(parse_whole, lenient=True),
    "student_attendance": ColumnRule(parse_whole, required=True),
    "created_at": ColumnRule(parse_time),
    "canceled_at": ColumnRule(parse_time),
}
SESSION_COLUMNS = """
    event_id company store session_status event_type company_attendance student_attendance_max
    target_year meetup_type student_reserved student_attendance created_at canceled_at pickup
    start_at end_at
""".split()


def drop_live_drafts(raw_df: DataFrame) -> DataFrame:
    """Drop drafts (live rows with no ID). Archived rows with no ID are left to fail validation."""
    return raw_df.filter(isnotnull("event_id") | ~is_live())


def validate_sessions(raw_df: DataFrame) -> RowValidation:
    """Validate scheduled sessions. Rows without a start time are dropped, not quarantined."""
    return RowValidation(where_present(raw_df, "start_time"), SESSION_RULES)


def session_times(event_date: Column) -> dict[str, Column]:
    """Build `start_at` and `end_at`, using the default duration if the end is null or invalid."""
    start_at = combine_date_and_time(event_date, parse_clock("start_time"))
    parsed_end_at = combine_date_and_time(event_date, parse_clock("end_time"))
    return {
        "start_at": start_at,
        "end_at": coalesce(
            parsed_end_at, start_at + seconds_interval(DEFAULT_SESSION_SECONDS)
        ),
    }


def clean_sessions(
    raw_df: DataFrame, arrival_cols: Sequence[str] = ("seq",)
) -> CleanFeed:
    """Validate and enrich scheduled sessions, keeping every distinct version."""
    validation = validate_sessions(raw_df)
    versions = drop_duplicate_rows(
        validation.accepted, list(SESSION_HEADERS), arrival_cols
    )
    enriched_df = versions.withColumns(
        {
            "meetup_type": recode("meetup_type", SESSION_FORMATS),
            **session_times(col("event_date")),
        }
    )
    return CleanFeed(enriched_df.select(*arrival_cols, *SESSION_COLUMNS), validation)


def build_sessions(feeds: Feeds) -> CleanFeed:
    return clean_sessions(drop_live_drafts(feeds.read("company_sessions")))


def session_table(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    publish: bool = False,
) -> DataFrame:
    """Build the typed table of company sessions, and publish it only if `publish` is set."""
    feed = build_sessions(open_feeds(spark, source))
    warehouse = Warehouse(spark, destination)
    if publish:
        return publish_feed(warehouse, SESSION_TABLE, feed)
    write_quarantine(warehouse, SESSION_TABLE, feed)
    return feed.rows
