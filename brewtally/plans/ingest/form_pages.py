"""Ingestion of paginated form responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer, isnotnull, when

from brewtally.functions.answers import first_text
from brewtally.functions.times import local_time, parse_instant
from brewtally.plans.tables.publishing import file_quarantine_table_name
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.sources.form_files import FORMS_FOLDER, scan_pages


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one row per answered question; a response with no answers gets one null-answer row."""
    timestamped = responses.withColumn(
        "submitted_at", local_time(parse_instant("create_time"))
    )
    answer_rows = timestamped.select(
        "file_path",
        "response_no",
        "response_id",
        "submitted_at",
        inline_outer("answers"),
    )
    answer = when(isnotnull("question_id"), first_text("text_answers"))
    return answer_rows.withColumn("answer", answer).drop("text_answers")


def form_page_ingest(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Flatten the JSON pages of form responses and quarantine malformed pages."""
    scan = scan_pages(open_feeds(spark, source).read("inbox_files"))
    Warehouse(spark, destination).overwrite(
        file_quarantine_table_name(FORMS_FOLDER), scan.malformed
    )
    return flatten_responses(scan.responses)
