"""Maintain daily order, visitor and view counts per store from the order and view streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewtally.functions.times import as_date
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures, stack
from brewtally.plans.incremental.kpi_restatement import filter_by_dates
from brewtally.plans.tables.kpis import DAY_KEY, views_per_day, visits_per_day
from brewtally.plans.tables.orders import ORDER_KEY, validate_orders
from brewtally.plans.tables.views import clean_views
from brewtally.policy import KPI_STORES
from brewtally.session import materialize, run_concurrently
from brewtally.sinks.sliced import SlicedTable, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.streaming.orders import OrderState
from brewtally.streaming.runner import TriggerOptions, run_stream

STREAMED_KPIS = "streamed_daily_kpis"


def stream_daily_kpis(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Update the daily KPIs, recomputing only the dates affected by each micro-batch.

    Both feeds run in one query, so they share a checkpoint and the table has a single writer.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    order_state = OrderState(
        warehouse, f"state/{STREAMED_KPIS}_orders", feeds.read("stores")
    )
    view_state = SlicedTable(
        warehouse, f"state/{STREAMED_KPIS}_views", time_slice_expr(spark, "date")
    )
    output_table = SlicedTable(warehouse, STREAMED_KPIS, time_slice_expr(spark, "date"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        orders_df = batch_df.filter("order_id IS NOT NULL").select(
            "seq", "store", *ORDER_KEY
        )
        views_df = views_per_day(batch_df.filter("order_id IS NULL"))
        order_partitions, view_partitions, dates_df = run_concurrently(
            spark,
            [
                lambda: order_state.absorb(orders_df, batch_id),
                lambda: view_state.merge(
                    views_df, lambda df: align_measures([df], DAY_KEY), batch_id
                ),
                lambda: materialize(batch_df.select("date").distinct()),
            ],
        )
        partitions = sorted({*order_partitions, *view_partitions})
        metric_dfs = [
            visits_per_day(
                filter_by_dates(
                    order_state.table.read(partitions), "ordered_at", dates_df
                )
            ),
            filter_by_dates(view_state.read(partitions), "date", dates_df),
        ]
        output_table.restate(
            dates_df,
            align_measures(metric_dfs, DAY_KEY).filter(KPI_STORES.covers()),
            partitions,
        )

    valid_orders_df = validate_orders(
        feeds.stream("drink_orders", pace.files_per_batch)
    ).accepted
    valid_views_df = clean_views(feeds.stream("video_views", pace.files_per_batch)).rows
    stream_dfs = [
        valid_orders_df.select(
            as_date("ordered_at").alias("date"), "seq", "store", *ORDER_KEY
        ),
        valid_views_df.select(*DAY_KEY, "viewing"),
    ]
    run_stream(
        where_present(stack(stream_dfs), "date"),
        apply_batch,
        warehouse,
        STREAMED_KPIS,
        pace,
    )
    return output_table.read()
