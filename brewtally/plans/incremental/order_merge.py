"""Merge incoming order files into the stored orders table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from brewtally.functions.numbers import zero_if_null
from brewtally.operators.joins import skew_safe_join, null_safe_filter_join
from brewtally.operators.sequences import (
    BlockSpec,
    arrival_block,
    is_hot_key,
    with_row_number,
)
from brewtally.plans.ingest.csv_loads import decode_folder
from brewtally.plans.tables.orders import (
    ORDER_COLUMNS,
    ORDER_KEY,
    build_orders,
    clean_orders,
)
from brewtally.plans.tables.publishing import write_quarantine
from brewtally.policy import PUBLISHED_STORES
from brewtally.session import discarding_steps, materialize, run_concurrently
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.csv_files import FILE_ORDER, ORDER_FILES, cast_id_columns

MERGED_ORDERS = "merged_orders"


def find_new_orders(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming orders that are not in the existing table.

    The existing table is first semi-joined to the incoming keys, so it is scanned but never
    shuffled as long as the incoming batch is small enough to broadcast.
    """
    matched = null_safe_filter_join(existing, incoming, ORDER_KEY, "left_semi")
    return null_safe_filter_join(incoming, matched, ORDER_KEY, "left_anti")


def continue_visit_counts(new_orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Number new orders in file and row order, continuing each customer's stored `visit_count`."""
    keys = ["connected_id"]
    prior_orders = skew_safe_join(
        existing, new_orders.select(*keys).distinct(), keys, "left_semi"
    )
    offsets = prior_orders.groupBy(*keys).agg(F.max("visit_count").alias("_so_far"))
    block_key = struct("file_path", arrival_block("row_no"))
    block_spec = BlockSpec(block_key, is_hot_key(new_orders, "connected_id"))
    numbered = with_row_number(new_orders, keys, FILE_ORDER, block_spec, "_added_no")
    visit_count = zero_if_null("_so_far") + col("_added_no")
    return skew_safe_join(numbered, offsets, keys).withColumn(
        "visit_count", visit_count
    )


def read_delivered_orders(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Read and clean the incoming order files, quarantining invalid files and records."""
    scan = decode_folder(warehouse, ORDER_FILES, feeds.read("inbox_files"))
    clean_feed = clean_orders(
        cast_id_columns(scan.records), feeds.read("stores"), FILE_ORDER
    )
    write_quarantine(warehouse, MERGED_ORDERS, clean_feed)
    return materialize(clean_feed.rows)


def append_new_orders(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Append the incoming orders that are not stored yet. Existing files are never rewritten."""
    existing = warehouse.read(MERGED_ORDERS)
    new_orders = materialize(find_new_orders(incoming, existing))
    if not new_orders.isEmpty():
        numbered = continue_visit_counts(new_orders, existing).select(*existing.columns)
        warehouse.append(MERGED_ORDERS, numbered, label=uuid.uuid4().hex)


@discarding_steps()
def order_file_merge(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Merge incoming order files into the stored orders and return the published stores' rows.

    The first run at a destination bootstraps the table from the order feed.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)

    def bootstrap_table() -> None:
        if not warehouse.exists(MERGED_ORDERS):
            null_file_path = lit(None).cast("string").alias("file_path")
            orders = build_orders(feeds).rows.select(*ORDER_COLUMNS, null_file_path)
            warehouse.append(MERGED_ORDERS, orders, label="feed")

    _, incoming = run_concurrently(
        spark, [bootstrap_table, lambda: read_delivered_orders(feeds, warehouse)]
    )
    append_new_orders(warehouse, incoming)
    return warehouse.read(MERGED_ORDERS).filter(PUBLISHED_STORES.covers())
