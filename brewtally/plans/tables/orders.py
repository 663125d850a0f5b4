"""Merge, deduplicate, enrich and number drink orders from the archive and the live tab."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from brewtally.functions.text import replace_sequentially, visit_id
from brewtally.functions.times import as_date, parse_time
from brewtally.operators.dedup import keep_first
from brewtally.operators.joins import stack
from brewtally.operators.sequences import (
    BlockSpec,
    arrival_block,
    find_hot_keys,
    null_safe_isin,
    with_row_number,
)
from brewtally.operators.stores import with_store_code
from brewtally.operators.validation import ColumnRule, RowValidation
from brewtally.plans.tables.publishing import (
    CleanFeed,
    write_with_quarantine,
    report_unmapped_stores,
)
from brewtally.policy import PUBLISHED_STORES
from brewtally.session import discarding_steps, run_concurrently
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds

ORDER_TABLE = "order_table"
ALL_STORE_ORDERS = "clean_orders"

# POS terminals reuse order IDs, so the unique key also includes the customer and the timestamp.
ORDER_KEY = ("order_id", "connected_id", "ordered_at")
ORDER_RULES = {
    "order_id": ColumnRule(required=True),
    "ordered_at": ColumnRule(parse_time),
}
ORDER_COLUMNS = """
    order_id ordered_at store_code store connected_id visit_count customer_group grade
    graduation_year university faculty order_type du_id drink
""".split()

# Replacements, applied in order, that remove the separator between university and campus names.
UNIVERSITY_REPAIRS = ((" /", ""), ("大学 ", "大学"), ("その他 ", "その他"))


def validate_orders(raw_df: DataFrame) -> RowValidation:
    return RowValidation(raw_df, ORDER_RULES)


def enrich_orders(valid_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store_code` and `du_id`, and normalize university names. Preserves the row count."""
    return with_store_code(valid_df, stores).withColumns(
        {
            "du_id": visit_id(as_date("ordered_at"), "connected_id", "store_code"),
            "university": replace_sequentially("university", UNIVERSITY_REPAIRS),
        }
    )


def clean_orders(
    raw_df: DataFrame, stores: DataFrame, arrival_cols: Sequence[str] = ("seq",)
) -> CleanFeed:
    """Validate, deduplicate and enrich orders for all stores, keeping the first occurrence."""
    validation = validate_orders(raw_df)
    orders = enrich_orders(
        keep_first(validation.accepted, ORDER_KEY, arrival_cols), stores
    )
    return CleanFeed(orders, validation, looks_up_stores=True)


def deduplicate_and_number_orders(valid_df: DataFrame, is_hot_key: Column) -> DataFrame:
    """Keep each order's first occurrence and add `visit_count`, its arrival rank per customer.

    Rows without a hot key share one shuffle for both steps. To avoid skew, rows matching
    `is_hot_key` are partitioned by order key for deduplication, then by block for numbering.
    """
    non_skewed_df = valid_df.filter(~is_hot_key).repartition("connected_id")
    return stack(
        with_row_number(
            keep_first(df, ORDER_KEY),
            keys=["connected_id"],
            order=["seq"],
            blocks=BlockSpec(arrival_block(), crowded=lit(is_skewed)),
            name="visit_count",
        )
        for df, is_skewed in [
            (non_skewed_df, False),
            (valid_df.filter(is_hot_key), True),
        ]
    )


def build_orders(feeds: Feeds) -> CleanFeed:
    """Build the cleaned, numbered orders for all stores in the published schema."""
    raw_df = feeds.read("drink_orders")
    validation = validate_orders(raw_df)
    hot_keys = find_hot_keys(raw_df, "connected_id")
    if hot_keys:
        validation.parse_once()
    numbered_df = deduplicate_and_number_orders(
        validation.accepted, null_safe_isin("connected_id", hot_keys)
    )
    orders = enrich_orders(numbered_df, feeds.read("stores")).select(
        "seq", *ORDER_COLUMNS
    )
    return CleanFeed(orders, validation, looks_up_stores=True)


def publish_orders(
    warehouse: Warehouse, feed: CleanFeed, strict: bool = False
) -> DataFrame:
    """Write all orders to an internal table for downstream jobs; publish only regular stores."""
    write_all_orders = partial(
        warehouse.overwrite, ALL_STORE_ORDERS, feed.rows, internal=True
    )
    all_orders = write_with_quarantine(
        warehouse, ORDER_TABLE, feed, strict, write_all_orders
    )
    regular_store_orders = all_orders.filter(PUBLISHED_STORES.covers())
    actions = [
        lambda: warehouse.overwrite(
            ORDER_TABLE, regular_store_orders, dated_by="ordered_at"
        ),
        lambda: report_unmapped_stores(warehouse, ORDER_TABLE, all_orders),
    ]
    return run_concurrently(warehouse.spark, actions)[0]


@discarding_steps()
def order_table(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish the deduplicated, enriched and numbered orders for regular stores."""
    return publish_orders(
        Warehouse(spark, destination), build_orders(open_feeds(spark, source))
    )
