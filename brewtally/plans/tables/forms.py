"""The staff shift form: questions by section, and responses in long and wide format."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    last,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from brewtally.functions.answers import first_text
from brewtally.functions.numbers import first_number_in, zero_if_null
from brewtally.functions.times import local_time, parse_instant
from brewtally.operators.columns import where_present
from brewtally.operators.dedup import keep_first
from brewtally.operators.sequences import rows_through_current
from brewtally.operators.validation import evaluate_once
from brewtally.session import collect_bounded
from brewtally.sources import Source, open_feeds

COMMON_SECTION = 0

# Placeholder for a question that has not been assigned an id yet.
NO_QUESTION_ID = "No ID"

# Limit on questions collected to the driver. Forms are built by hand, so real ones are far smaller.
MAX_QUESTIONS = 10_000


def form_questions(items: DataFrame) -> DataFrame:
    """Return (item_no, question_id, title, section) for each question.

    The section is forward-filled from the preceding page break. It is the first number in that
    page break's title (a store code), or the common section if there is none.
    """
    section_marker = when(col("is_page_break"), zero_if_null(first_number_in("title")))
    # `item_no` is never null, so this window has a single partition. That is safe because the
    # form definition does not grow with the number of responses.
    window = rows_through_current(
        Window.partitionBy(isnull("item_no")).orderBy("item_no")
    )
    return (
        items.withColumn(
            "section", zero_if_null(last(section_marker, ignorenulls=True).over(window))
        )
        .filter("NOT is_page_break AND question_item IS NOT NULL")
        .select("item_no", "question_item.question.question_id", "title", "section")
    )


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Keep the first question per id in form order, dropping questions without an id."""
    return keep_first(
        where_present(questions, "question_id"), ["question_id"], ["item_no"]
    )


def common_questions(items: DataFrame) -> DataFrame:
    return deduplicate_questions(form_questions(items)).filter(
        col("section") == COMMON_SECTION
    )


def question_id_or_default() -> Column:
    return coalesce("question_id", lit(NO_QUESTION_ID)).alias("question_id")


def get_answered_question_ids(responses: DataFrame) -> DataFrame:
    """Return the distinct question ids that have an entry in any response."""
    question_ids = responses.select(explode("answers.question_id").alias("question_id"))
    return where_present(question_ids, "question_id").distinct()


def without_refetches(responses: DataFrame) -> DataFrame:
    """Drop duplicates caused by repeated fetches, keeping one row per `response_id`."""
    return keep_first(responses, ["response_id"], ["create_time"])


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    submitted_at = local_time(parse_instant("create_time"))
    return without_refetches(responses).withColumn("submitted_at", submitted_at)


def _first_entry_per_question() -> Column:
    ids = col("answers.question_id")
    return F.filter(
        "answers", lambda x, i: array_position(ids, x["question_id"]) == i + 1
    )


def explode_first_entries(responses: DataFrame) -> DataFrame:
    """Explode answers to one row per response and question, keeping the first entry for each."""
    exploded = inline(_first_entry_per_question())
    entries = deduplicate_responses(responses).select(
        "response_id", "submitted_at", exploded
    )
    return entries.withColumns(
        {
            "answer": first_text("text_answers"),
            "value_count": zero_if_null(array_size("text_answers")).cast("long"),
        }
    ).drop("text_answers")


def column_names(questions_df: DataFrame) -> dict[str, str]:
    """Map question ids to column names in form order, using the title or falling back to the id.

    Spark column names are case-insensitive, so names that collide ignoring case get a numeric
    suffix.
    """
    questions = sorted(
        collect_bounded(questions_df, MAX_QUESTIONS, "questions"),
        key=lambda question: (
            question.item_no is None,
            question.item_no,
            question.question_id,
        ),
    )
    name_counts = Counter(["response_id", "submitted_at"])
    names_by_id = {}
    for question in questions:
        name = base_name = question.title or question.question_id
        while name_counts[name.lower()]:
            name_counts[base_name.lower()] += 1
            name = f"{base_name} ({name_counts[base_name.lower()]})"
        name_counts[name.lower()] += 1
        names_by_id[question.question_id] = name
    return names_by_id


def answers_as_columns(responses: DataFrame, names_by_id: dict[str, str]) -> DataFrame:
    """Return one row per response and one column per question in `names_by_id`, without a pivot."""
    entries = transform(
        _first_entry_per_question(),
        lambda x: struct(x["question_id"], first_text(x["text_answers"])),
    )
    df = evaluate_once(
        deduplicate_responses(responses), {"by_id": map_from_entries(entries)}
    )
    answers_by_id = col("by_id")
    columns = (
        answers_by_id[question_id].alias(name)
        for question_id, name in names_by_id.items()
    )
    return df.select("response_id", "submitted_at", *columns)


def form_question_sections(spark: SparkSession, source: Source) -> DataFrame:
    """List the form's questions with their section, either common or store-specific."""
    feeds = open_feeds(spark, source)
    questions = form_questions(feeds.read("form_items"))
    store_sections = feeds.read("stores").withColumnRenamed("store_code", "section")
    return questions.join(store_sections, "section", "left").select(
        "item_no",
        question_id_or_default(),
        "title",
        "section",
        (col("section") == COMMON_SECTION).alias("is_common"),
        "store",
    )


def form_answers_long(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten all responses to one row per answer, with the question's title and section."""
    feeds = open_feeds(spark, source)
    questions = deduplicate_questions(form_questions(feeds.read("form_items")))
    answers = explode_first_entries(feeds.read("form_responses")).join(
        questions, "question_id", "left"
    )
    return answers.select(
        "response_id",
        "question_id",
        "submitted_at",
        "title",
        "section",
        "answer",
        "value_count",
    )


def form_answers_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return one column per answered question, named by title if common and by id otherwise."""
    feeds = open_feeds(spark, source)
    responses = feeds.read("form_responses")
    common_df = common_questions(feeds.read("form_items"))
    answered_df = get_answered_question_ids(responses).join(
        common_df, "question_id", "left"
    )
    return answers_as_columns(responses, column_names(answered_df))
