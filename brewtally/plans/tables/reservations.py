"""Student bookings of company sessions, enriched with times, status flags, stores and clubs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from brewtally.functions.flags import booking_flags, flag
from brewtally.functions.numbers import parse_number
from brewtally.functions.text import id_text, recode, reservation_id
from brewtally.functions.times import (
    combine_date_and_time,
    first_clock_in,
    parse_day,
    parse_time,
    seconds_interval,
)
from brewtally.operators.columns import where_present
from brewtally.operators.dedup import drop_duplicate_rows, keep_last
from brewtally.operators.joins import skew_safe_join
from brewtally.operators.stores import with_store_code
from brewtally.operators.validation import ColumnRule, RowValidation, evaluate_once
from brewtally.plans.tables.publishing import CleanFeed, publish_feed
from brewtally.plans.tables.sessions import IN_STORE, ONLINE, DEFAULT_SESSION_SECONDS
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.schemas import RESERVATION_HEADERS, is_live

RESERVATION_TABLE = "reservation_table"

BOOKING_KEY = ("event_id", "member_id")
RESERVATION_RULES = {
    "event_id": ColumnRule(required=True),
    "member_id": ColumnRule(required=True),
    "event_date": ColumnRule(parse_day),
}
RESERVATION_COLUMNS = """
    reservation_id start_at end_at event_id connected_id member_id store_code store company
    meetup_type attendance planned_attendance cancell no_show reservation_reason grade
    enrollment_year_month reservation_day graduation_year_month university study_field faculty
    major gender hometown satisfaction reservation_way pickup_flag club_id club_name
    goal_attendance cancel_note
""".split()

# The booking system's labels for session formats and priority sessions.
RESERVATION_FORMATS = {"オンラインMeetup": ONLINE, "Meetup (店舗開催)": IN_STORE}
PRIORITY_SESSION = "注力している"


def drop_excluded(raw_df: DataFrame, excluded_sessions: DataFrame) -> DataFrame:
    """Drop live rows for excluded sessions. Archived rows are final and always kept."""
    live_df = skew_safe_join(
        raw_df.filter(is_live()),
        excluded_sessions.select("event_id"),
        ["event_id"],
        "left_anti",
    )
    return raw_df.filter(~is_live()).union(live_df)


def read_countable_reservations(feeds: Feeds) -> DataFrame:
    return drop_excluded(feeds.read("reservations"), feeds.read("excluded_sessions"))


def validate_reservations(raw_df: DataFrame) -> RowValidation:
    return RowValidation(raw_df, RESERVATION_RULES)


def enrich_reservations(valid_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Derive each row's timestamps, flags, ID and store code. Preserves the row count."""
    with_start_df = evaluate_once(
        valid_df,
        {"start_at": combine_date_and_time("event_date", first_clock_in("event_time"))},
    )
    return with_store_code(with_start_df, stores).withColumns(
        {
            "end_at": col("start_at") + seconds_interval(DEFAULT_SESSION_SECONDS),
            "reservation_id": reservation_id("start_at", "event_id", "connected_id"),
            "meetup_type": recode("meetup_type", RESERVATION_FORMATS),
            "pickup_flag": flag(col("pickup") == PRIORITY_SESSION),
            "club_id": id_text("club_id"),
            **booking_flags("attend_status", "cancel_note"),
        }
    )


def drop_exact_duplicates(
    valid_df: DataFrame, arrival_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate on all source columns, keeping the first row of each distinct booking version."""
    return drop_duplicate_rows(valid_df, list(RESERVATION_HEADERS), arrival_cols)


def clean_reservations(
    raw_df: DataFrame, stores: DataFrame, arrival_cols: Sequence[str] = ("seq",)
) -> CleanFeed:
    """Validate and enrich bookings, keeping every distinct version."""
    validation = validate_reservations(raw_df)
    reservations = enrich_reservations(
        drop_exact_duplicates(validation.accepted, arrival_cols), stores
    )
    return CleanFeed(
        reservations, validation, looks_up_stores=True, dated_by="start_at"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    # Put member_id first: event_id is a poor leading sort key when one session has many rows.
    return keep_last(versions, ["member_id", "event_id"])


def current_bookings(raw_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the latest valid booking per session and member, by arrival order."""
    return enrich_reservations(
        latest_versions(validate_reservations(raw_df).accepted), stores
    )


def with_booking_time(bookings: DataFrame) -> DataFrame:
    """Add `booked_at`, the time the booking was made, or null if it cannot be parsed."""
    return evaluate_once(bookings, {"booked_at": parse_time("reservation_day")})


def get_latest_clubs(clubs: DataFrame) -> DataFrame:
    """Return the latest record per club ID from the manually maintained club list."""
    return (
        where_present(clubs, "club_id")
        .groupBy(id_text("club_id").alias("club_id"))
        .agg(
            max_by("club_name", "seq").alias("club_name"),
            parse_number(max_by("goal_attendance", "seq")).alias("goal_attendance"),
        )
    )


def with_clubs(reservations: DataFrame, clubs: DataFrame) -> DataFrame:
    """Join the club name and goal. Most bookings have a null or free-text club ID and get nulls."""
    return skew_safe_join(reservations, get_latest_clubs(clubs), ["club_id"])


def to_published_schema(
    feed: CleanFeed, clubs: DataFrame, arrival_cols: Sequence[str] = ("seq",)
) -> CleanFeed:
    return replace(
        feed,
        rows=with_clubs(feed.rows, clubs).select(*arrival_cols, *RESERVATION_COLUMNS),
    )


def build_reservations(feeds: Feeds) -> CleanFeed:
    feed = clean_reservations(read_countable_reservations(feeds), feeds.read("stores"))
    return to_published_schema(feed, feeds.read("clubs"))


def reservation_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the archived and live bookings with their times, flags, stores and clubs."""
    feed = build_reservations(open_feeds(spark, source))
    return publish_feed(Warehouse(spark, destination), RESERVATION_TABLE, feed)
