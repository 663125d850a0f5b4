"""Maintain a streaming count of pending bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from brewtally.functions.aggregates import row_count, total
from brewtally.functions.flags import points
from brewtally.functions.times import month_of
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures
from brewtally.plans.incremental.booking_upsert import session_partition_expr
from brewtally.plans.tables.kpis import MONTH_KEY
from brewtally.plans.tables.reservations import (
    BOOKING_KEY,
    enrich_reservations,
    drop_excluded,
    latest_versions,
    validate_reservations,
)
from brewtally.sinks.sliced import KeyedTable, SlicedTable
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.streaming.runner import TriggerOptions, run_stream

STREAMED_BACKLOG = "streamed_backlog"


def stream_pending_backlog(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Update the pending booking count per store and month as booking outcomes arrive.

    Subtotals are stored per bookings partition. Recomputing an affected partition removes the
    contribution of superseded versions, even if they belonged to another month or store.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    state_prefix = f"state/{STREAMED_BACKLOG}"
    bookings_table = KeyedTable(
        warehouse,
        f"{state_prefix}_bookings",
        session_partition_expr(spark),
        BOOKING_KEY,
    )
    subtotals_table = SlicedTable(
        warehouse, f"{state_prefix}_subtotals", "booking_slice"
    )

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        partitions = bookings_table.merge(batch_df, latest_versions)
        subtotals_df = (
            where_present(bookings_table.read(partitions), "month")
            .groupBy(expr(bookings_table.slice_by).alias("booking_slice"), *MONTH_KEY)
            .agg(
                row_count("bookings"),
                total("planned_attendance").alias("pending_count"),
                total(points("planned_attendance")).alias("pending_points"),
            )
        )
        subtotals_table.replace(subtotals_df, partitions)
        backlog_df = align_measures(
            [subtotals_table.read().drop("booking_slice")], MONTH_KEY
        )
        is_settled = col("pending_count") == 0
        warehouse.overwrite(
            STREAMED_BACKLOG, backlog_df.withColumn("settled", is_settled)
        )

    stream_df = feeds.stream("reservations", pace.files_per_batch)
    valid_df = validate_reservations(
        drop_excluded(stream_df, feeds.read("excluded_sessions"))
    ).accepted
    versions_df = enrich_reservations(valid_df, feeds.read("stores")).select(
        *BOOKING_KEY,
        month_of("start_at").alias("month"),
        *"seq store_code planned_attendance pickup_flag".split(),
    )
    run_stream(versions_df, apply_batch, warehouse, STREAMED_BACKLOG, pace)
    return warehouse.read(STREAMED_BACKLOG)
