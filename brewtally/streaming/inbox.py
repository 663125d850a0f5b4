"""Ingest each order file once as it arrives, and record the load results in a ledger."""

from __future__ import annotations

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from brewtally.functions.numbers import parse_whole
from brewtally.operators.joins import stack
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.tables.orders import ORDER_RULES
from brewtally.plans.tables.publishing import (
    file_quarantine_table_name,
    quarantine_table_name,
)
from brewtally.session import discarding_steps, run_concurrently
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.sources.csv_files import ORDER_FILES
from brewtally.streaming.runner import TriggerOptions, run_stream

INBOX_ORDERS = "inbox_orders"
INBOX_LEDGER = "inbox_ledger"

RECORD_RULES = {**ORDER_RULES, "order_id": ColumnRule(parse_whole, required=True)}


def build_ledger_entries(files: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build one ledger entry per file from records flagged with `is_rejected`."""
    accepted_order_time = when(~col("is_rejected"), col("ordered_at"))
    status = when(count("encoding") > 0, "loaded").otherwise("undecodable")
    return (
        stack([files, records_df.select("file_path", "is_rejected", "ordered_at")])
        .groupBy("file_path")
        .agg(
            status.alias("load_status"),
            count_if(~col("is_rejected")).alias("accepted_rows"),
            count_if("is_rejected").alias("rejected_count"),
            F.min(accepted_order_time).alias("first_ordered_at"),
            F.max(accepted_order_time).alias("last_ordered_at"),
        )
    )


def _load(warehouse: Warehouse, files: DataFrame, label: str) -> None:
    scan = ORDER_FILES.scan(files)
    validation = RowValidation(scan.records, RECORD_RULES)
    outputs = {
        INBOX_ORDERS: validation.accepted,
        quarantine_table_name(INBOX_ORDERS): validation.rejected,
        file_quarantine_table_name(INBOX_ORDERS): scan.undecodable,
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.append, *output, label) for output in outputs.items()],
    )
    # Write the ledger last so that it never lists a file whose records have not been written.
    warehouse.append(
        INBOX_LEDGER, build_ledger_entries(scan.files, validation.marked), label
    )


@discarding_steps()
def _load_skipped_files(warehouse: Warehouse, files: DataFrame | None) -> None:
    """Load new files that the stream skips. An interrupted load reuses its label on retry."""
    if files is None or not warehouse.exists(INBOX_LEDGER):
        return
    new_files_df = ORDER_FILES.own_files(files).join(
        warehouse.read(INBOX_LEDGER), "file_path", "left_anti"
    )
    if not new_files_df.isEmpty():
        sweep_count = sum(
            label.startswith("sweep-")
            for label in warehouse.contents(INBOX_LEDGER).slices
        )
        _load(warehouse, new_files_df, f"sweep-{sweep_count}")


def stream_inbox_orders(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Watch the order folder, load each new CSV file exactly once, and return the ledger."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    write_lock = Lock()

    def apply_batch(files: DataFrame, batch_id: int) -> None:
        with write_lock:
            _load(warehouse, files, f"batch-{batch_id}")

    def poll_skipped_files() -> None:
        with write_lock:
            _load_skipped_files(warehouse, feeds.unstreamed_files())

    stream_df = ORDER_FILES.own_files(feeds.stream("inbox_files", pace.files_per_batch))
    run_stream(
        stream_df,
        apply_batch,
        warehouse,
        INBOX_LEDGER,
        pace,
        meanwhile=poll_skipped_files,
    )
    return warehouse.read(INBOX_LEDGER)
