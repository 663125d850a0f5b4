"""Staff shift reports: one per staff member and shift, from the responses to the shift form."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from brewtally.functions.answers import get_answer
from brewtally.functions.numbers import zero_if_null, parse_whole
from brewtally.functions.text import without_spaces
from brewtally.functions.times import local_time, parse_instant, parse_time_in_year
from brewtally.operators.dedup import keep_last
from brewtally.operators.stores import with_store_code
from brewtally.operators.validation import ColumnRule, RowValidation, evaluate_once
from brewtally.plans.tables.forms import (
    COMMON_SECTION,
    MAX_QUESTIONS,
    form_questions,
    without_refetches,
)
from brewtally.plans.tables.publishing import CleanFeed, publish_feed
from brewtally.session import collect_bounded
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds

SHIFT_REPORT_TABLE = "shift_report_table"

# Exact form titles of the questions common to all stores.
COMMON_FIELD_TITLES = {
    "store": "店舗名（シフトインした店舗）",
    "staff_name": "スタッフ名（フルネーム）",
    "staff_number": "スタッフナンバー（7桁）",
    "shift": "シフトイン日時",
    "customer_count": "接客数",
    "target_count": "対象数",
    "non_announcement": "未告知数",
    "invitation": "誘致数",
}

SHIFT_KEY = ("staff_number", "shift_in_at")
SUBMISSION_ORDER = ("create_time", "response_id")
RESPONSE_RULES = {
    "create_time": ColumnRule(parse_instant, required=True),
    "staff_number": ColumnRule(parse_whole, required=True),
    "customer_count": ColumnRule(parse_whole, required=True),
    "target_count": ColumnRule(parse_whole, required=True),
    "non_announcement": ColumnRule(parse_whole, required=True),
}
SHIFT_REPORT_COLUMNS = """
    response_id submitted_at store_code store staff_number staff_name shift_in_at customer_count
    target_count non_announcement invitation
""".split()


def common_field_ids(items: DataFrame) -> dict[str, str | None]:
    """Map each field to the ID of the first common question with its title, or None if absent."""
    has_field_title = col("title").isin(*COMMON_FIELD_TITLES.values())
    matched_df = form_questions(items).filter(
        has_field_title & (col("section") == COMMON_SECTION)
    )
    questions_desc = sorted(
        collect_bounded(matched_df, MAX_QUESTIONS, "common questions"), reverse=True
    )
    ids_by_title = {question.title: question.question_id for question in questions_desc}
    return {
        field: ids_by_title.get(title) for field, title in COMMON_FIELD_TITLES.items()
    }


def with_common_fields(
    responses: DataFrame, field_ids: Mapping[str, str | None]
) -> DataFrame:
    """Add the answer to each common question as a string column."""
    answers = {
        field: get_answer(lit(question_id).cast("string"))
        for field, question_id in field_ids.items()
    }
    return evaluate_once(responses, answers)


def read_common_fields(feeds: Feeds) -> DataFrame:
    field_ids = common_field_ids(feeds.read("form_items"))
    return with_common_fields(feeds.read("form_responses"), field_ids)


class _ResponseValidation(RowValidation):
    @cached_property
    def rejected(self) -> DataFrame:
        """Rejected rows, deduplicated so that a refetched response counts only once."""
        return without_refetches(super().rejected)


def validate_responses(responses: DataFrame) -> RowValidation:
    return _ResponseValidation(responses, RESPONSE_RULES)


def with_shift_times(parsed_df: DataFrame) -> DataFrame:
    """Add `submitted_at` and `shift_in_at`. The shift year defaults to the submission year."""
    submissions = evaluate_once(parsed_df, {"submitted_at": local_time("create_time")})
    shift_in_at = parse_time_in_year("shift", year("submitted_at"))
    return evaluate_once(submissions, {"shift_in_at": shift_in_at})


def is_plausible_shift() -> Column:
    """Check that the shift started at or before submission. Null if its time failed to parse."""
    return col("shift_in_at") <= col("submitted_at")


def latest_submissions(submissions: DataFrame) -> DataFrame:
    return keep_last(submissions, SHIFT_KEY, SUBMISSION_ORDER)


def get_plausible_submissions(valid_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Filter to submissions made at or after the shift start, then enrich and normalize them.

    Filtering before deduplication is safe: if the latest submission for a shift predates the
    shift start, so do all the others.
    """
    plausible_df = with_shift_times(valid_df).filter(is_plausible_shift())
    return with_store_code(plausible_df, stores).withColumns(
        {
            "staff_name": without_spaces("staff_name"),
            "invitation": zero_if_null(parse_whole("invitation")),
        }
    )


def clean_shift_reports(responses: DataFrame, stores: DataFrame) -> CleanFeed:
    """Return the latest valid submission for each shift, retaining the `answers` column."""
    validation = validate_responses(responses)
    reports = latest_submissions(get_plausible_submissions(validation.accepted, stores))
    return CleanFeed(reports, validation, looks_up_stores=True)


def build_shift_reports(feeds: Feeds) -> CleanFeed:
    feed = clean_shift_reports(read_common_fields(feeds), feeds.read("stores"))
    return replace(feed, rows=feed.rows.select(*SHIFT_REPORT_COLUMNS))


def shift_report_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish one report per staff member and shift, keeping the latest submission."""
    feed = build_shift_reports(open_feeds(spark, source))
    return publish_feed(Warehouse(spark, destination), SHIFT_REPORT_TABLE, feed)
