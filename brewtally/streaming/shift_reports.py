"""The shift reports, kept current as form responses stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewtally.plans.tables.forms import without_refetches
from brewtally.plans.tables.publishing import quarantine_table_name
from brewtally.plans.tables.shift_reports import (
    SHIFT_KEY,
    SHIFT_REPORT_COLUMNS,
    common_field_ids,
    latest_submissions,
    get_plausible_submissions,
    validate_responses,
    with_common_fields,
)
from brewtally.session import run_concurrently
from brewtally.sinks.sliced import KeyedTable, key_slice_expr, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.streaming.runner import TriggerOptions, run_stream

STREAMED_REPORTS = "streamed_shift_reports"


def stream_shift_reports(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert shift reports, keeping the latest submission per staff member and shift.

    The exact `create_time` is stored so that a late-arriving response cannot overwrite a newer one.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    reports_table = KeyedTable(
        warehouse, STREAMED_REPORTS, time_slice_expr(spark, "shift_in_at"), SHIFT_KEY
    )
    quarantine_table = KeyedTable(
        warehouse,
        quarantine_table_name(STREAMED_REPORTS),
        key_slice_expr(spark, "response_id"),
        ["response_id"],
    )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validation = validate_responses(batch_df)
        submissions_df = get_plausible_submissions(
            validation.accepted, feeds.read("stores")
        )
        submissions_df = submissions_df.select(*SHIFT_REPORT_COLUMNS, "create_time")
        run_concurrently(
            spark,
            [
                lambda: reports_table.merge(submissions_df, latest_submissions),
                lambda: quarantine_table.merge(validation.rejected, without_refetches),
            ],
        )

    stream_df = feeds.stream("form_responses", pace.files_per_batch)
    responses_df = with_common_fields(
        stream_df, common_field_ids(feeds.read("form_items"))
    )
    run_stream(responses_df, apply_batch, warehouse, STREAMED_REPORTS, pace)
    return reports_table.read().drop("create_time")
